"""Sort-based exact deduplication of document text.

The normalized bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with its neighbour.

Rows are sorted by a short key (prefix, then digest), with the full content as a tiebreaker. This keeps
range boundaries small regardless of text length and avoids skew from common prefixes. The key never
determines equality. The partition key also includes the ID, which spreads a very large duplicate
group across tasks; runs at batch boundaries are then merged by content.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillscope.functions.sql import named
from tillscope.llm.corpus import (
    Columns,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    map_chunks,
    materialize_result,
)
from tillscope.llm.words import WHITESPACE
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach, get_parallelism

WITHOUT_WHITESPACE = reduce(
    lambda expr, char: f"replace({expr}, chr({ord(char)}))", WHITESPACE, "text"
)
TEXT_LENGTH = "char_length(text)"

_PREFIX_BYTES = 16
_COMPARED_BYTES = 64 << 20
_RUNS_SCHEMA = "doc_id long, run_id long, run_size long, text_sha256 string, at_edge boolean, merit long, content binary"


def exact_groups(
    documents: DataFrame,
    key_expr: str = WITHOUT_WHITESPACE,
    score_expr: str = TEXT_LENGTH,
) -> DataFrame:
    """Return each document's `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalized text.

    `key_expr` (the normalized text) and `score_expr` are SQL expressions over `text`. Each duplicate group keeps
    its highest-scoring document, breaking ties by smallest ID. By default, null, empty and blank texts form
    one group. Rows are first deduplicated by ID, and rows with a null ID are dropped.
    """
    return _build_exact_groups(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), key_expr, score_expr
    )


def drop_exact_duplicates(
    documents: DataFrame,
    key_expr: str = WITHOUT_WHITESPACE,
    score_expr: str = TEXT_LENGTH,
) -> DataFrame:
    """Return the retained row of each group from `exact_groups`, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    return filter_by_doc_ids(
        documents, _build_exact_groups(documents, key_expr, score_expr).filter("kept")
    )


def _build_exact_groups(
    documents: DataFrame, key_expr: str, score_expr: str
) -> DataFrame:
    spark = documents.sparkSession
    sorted_df = (
        documents.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "doc_id", f"binary({key_expr}) AS content", f"bigint({score_expr}) AS merit"
        )
        .selectExpr(
            "*",
            f"substring(content, 1, {_PREFIX_BYTES}) AS prefix",
            "sha2(content, 256) AS digest",
        )
        .repartitionByRange(get_parallelism(spark), "prefix", "digest", "doc_id")
        .sortWithinPartitions("prefix", "digest", "content", desc("merit"), "doc_id")
    )

    def build() -> DataFrame:
        runs = materialize(
            map_chunks(sorted_df, _compare_neighbours, _RUNS_SCHEMA, _COMPARED_BYTES),
            "equal-runs",
        )
        return _merge_runs(runs).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )

    return materialize_result(spark, build, "exact-groups")


def _compare_neighbours(rows: pa.RecordBatch) -> Columns:
    """Label each run of equal content with its first row's ID. That row keeps its content if the run may span batches."""
    ids = rows["doc_id"].to_numpy()
    content = rows["content"]
    digest = rows["digest"]
    is_first = np.append(
        True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    )
    sizes = np.diff(np.flatnonzero(is_first), append=len(ids))
    at_edge = pc.or_(pc.equal(digest, digest[0]), pc.equal(digest, digest[-1]))
    merge_key = pc.if_else(pc.and_(at_edge, pa.array(is_first)), content, None)
    return (
        ids,
        np.repeat(ids[is_first], sizes),
        np.repeat(sizes, sizes),
        digest,
        at_edge,
        rows["merit"],
        merge_key,
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Assign each row its group's retained ID and size. Only runs at batch boundaries are shuffled again."""
    boundary_runs = runs.filter("content IS NOT NULL").select(
        "content", "run_id", "run_size", "merit"
    )
    groups = boundary_runs.groupBy("content").agg(
        *named(
            keep_id="min_by(run_id, struct(-merit, run_id))", group_size="sum(run_size)"
        )
    )
    run_groups = attach(boundary_runs, groups, ["content"]).select(
        "run_id", "keep_id", "group_size"
    )
    joined = (
        runs.filter("at_edge")
        .join(run_groups, "run_id")
        .select("doc_id", "keep_id", "group_size", "text_sha256")
    )
    return joined.union(
        runs.filter("NOT at_edge").select("doc_id", "run_id", "run_size", "text_sha256")
    )
