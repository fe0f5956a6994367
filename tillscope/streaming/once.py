"""Deduplication and exactly-once aggregation for a feed with at-least-once delivery."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.functions.sql import named, string
from tillscope.operators.cleaning import get_valid_lines
from tillscope.operators.rollups import Rollup
from tillscope.schemas import INVOICE_LINE


def digest(columns: Iterable[str]) -> str:
    """Return a SQL expression that hashes the columns into a compact, fixed-size state key."""
    return f"sha2(to_json(struct({', '.join(columns)})), 256)"


def valid_lines_with_id(raw_df: DataFrame) -> DataFrame:
    """Return the valid lines with a `line_id` hash shared only by identical raw lines."""
    return get_valid_lines(raw_df.selectExpr("*", f"{digest(INVOICE_LINE)} AS line_id"))


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, before any shuffle.

    Streaming `dropDuplicates` has no map-side phase, so without this step every duplicate of a hot line,
    or every line of a hot customer, would be shuffled to the single task that handles its key.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate, stream_df.schema)


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the first row per `line_id`, no matter how late duplicates arrive, then drop that column."""
    return (
        deduplicate_within_batches(lines_df).dropDuplicates(["line_id"]).drop("line_id")
    )


def build_line_facts(raw_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Build the rollup's fact rows from the valid lines of a raw stream."""
    return deduplicate_within_batches(
        rollup.facts(valid_lines_with_id(raw_df), line_member="line_id")
    )


def running_rollup(facts_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Compute exact running totals and distinct counts, keeping one small state entry per fact."""
    return aggregate_facts(facts_df.dropDuplicates(rollup.identity), rollup)


def aggregate_facts(distinct_facts_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Aggregate deduplicated facts into totals and distinct counts."""
    count_exprs = {
        name: f"count_if(measure = {string(name)})" for name in rollup.distinct
    }
    return distinct_facts_df.groupBy(*rollup.keys).agg(
        *named(**rollup.merged_totals, **count_exprs)
    )
