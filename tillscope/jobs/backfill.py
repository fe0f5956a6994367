"""Backfill month-end score snapshots for every customer."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.snapshots import (
    month_end_scores,
    compute_monthly_running_totals,
)
from tillscope.runtime.filesystem import read_document, write_document
from tillscope.runtime.scratch import materialize, scratch_scope
from tillscope.schemas import CUSTOMER_SEGMENTS, METRICS, SCORES, Schema, to_ddl

log = logging.getLogger(__name__)

HISTORY = "score_history"
HISTORY_SCHEMA: Schema = {
    "snapshot_month": "string",
    **{name: CUSTOMER_SEGMENTS[name] for name in ("CustomerID", *METRICS, *SCORES)},
}


def backfill_scores(
    lines: DataFrame,
    output_dir: str,
    restate: Collection[str] = (),
    months_per_commit: int = 36,
) -> list[str]:
    """Write snapshots for months that are missing or listed in `restate`, and return those months (yyyy-MM).

    Each snapshot overwrites only its own partition. Months are checkpointed after they are
    committed, so an interruption loses at most one batch of `months_per_commit` months.
    """
    spark = lines.sparkSession
    path = f"{output_dir}/{HISTORY}"
    checkpoint_path = f"{path}/_finished_months.json"
    completed_months = set(read_document(spark, checkpoint_path) or []) - set(restate)
    write_document(spark, checkpoint_path, sorted(completed_months))

    with scratch_scope(spark):
        running_totals = materialize(compute_monthly_running_totals(lines), "standings")
        month_dates = {
            month.isoformat()[:7]: month
            for (month,) in running_totals.select("month").distinct().collect()
        }
        pending_months = sorted(month_dates.keys() - completed_months)
        for offset in range(0, len(pending_months), months_per_commit):
            batch_months = pending_months[offset : offset + months_per_commit]
            with scratch_scope(spark):
                snapshots = month_end_scores(
                    running_totals, [month_dates[month] for month in batch_months]
                )
                writer = snapshots.hint("rebalance", "snapshot_month").write.option(
                    "partitionOverwriteMode", "dynamic"
                )
                writer.parquet(path, mode="overwrite", partitionBy="snapshot_month")
            completed_months.update(batch_months)
            write_document(spark, checkpoint_path, sorted(completed_months))
            log.info(
                "Stored the snapshots from %s to %s", batch_months[0], batch_months[-1]
            )
    return pending_months


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the month-end score snapshots."""
    return (
        spark.read.schema(to_ddl(HISTORY_SCHEMA))
        .parquet(f"{output_dir}/{HISTORY}")
        .selectExpr(*HISTORY_SCHEMA)
    )
