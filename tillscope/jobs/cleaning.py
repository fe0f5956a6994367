"""Write cleaned invoice lines for downstream jobs and quarantine dropped lines for review."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.ingest import load_exports
from tillscope.operators.audit import Screening
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.scratch import scratch_scope
from tillscope.schemas import INVOICE_LINE, to_ddl
from tillscope.sources.invoice_csv import EXTRA_COLUMNS

log = logging.getLogger(__name__)

CLEAN_LINES = "clean_lines"
QUARANTINE = "quarantine"


def clean_exports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    outputs: Collection[str] = (CLEAN_LINES, QUARANTINE),
    strict: bool = False,
    keep_extras: bool = False,
    single_line_records: bool = False,
) -> dict[str, int]:
    """Load invoice CSV files, write their `rejects` and pass the lines to `run_cleaning_job`.

    With `keep_extras`, each file's extra columns are included in missing-value checks and deduplication,
    and stored by name in the clean table's `extras` map. A column absent from a file isn't a missing value.
    """
    with scratch_scope(spark):
        raw_lines = load_exports(
            spark,
            input_path,
            output_dir,
            single_line_records=single_line_records,
            keep_extras=keep_extras,
        )
        return run_cleaning_job(
            raw_lines,
            output_dir,
            outputs,
            strict,
            list(EXTRA_COLUMNS) if keep_extras else [],
        )


def run_cleaning_job(
    raw_lines: DataFrame,
    output_dir: str,
    outputs: Collection[str] = (CLEAN_LINES, QUARANTINE),
    strict: bool = False,
    extra_columns: Sequence[str] = (),
) -> dict[str, int]:
    """Clean the lines, overwrite the tables in `outputs` and return the number of rows each rule removed.

    With `strict`, an unparseable date fails the job before anything is written. Any `extra_columns`
    are retained in the clean table and included in missing-value checks and deduplication.
    """
    spark = raw_lines.sparkSession
    with scratch_scope(spark), Screening.of(raw_lines, extra_columns) as screening:
        if strict:
            screening.require_readable_dates()
        writers = {
            CLEAN_LINES: lambda: _with_extras_map(screening.clean()).write,
            QUARANTINE: lambda: screening.quarantine().write.partitionBy("reason"),
        }

        def write_table(name: str) -> None:
            writers[name]().option("partitionOverwriteMode", "static").parquet(
                f"{output_dir}/{name}", mode="overwrite"
            )

        steps, *_ = run_concurrently(
            spark,
            screening.audit().collect,
            *(partial(write_table, name) for name in outputs),
        )
    for step in steps:
        log.info(
            "Cleaning step %s removed %d of %d rows",
            step.step,
            step.rows_removed,
            step.rows_in,
        )
    return {step.step: step.rows_removed for step in steps}


def read_clean_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table of cleaned invoice lines."""
    return spark.read.parquet(f"{output_dir}/{CLEAN_LINES}")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantine table, which may be empty."""
    return spark.read.schema(to_ddl({**INVOICE_LINE, "reason": "string"})).parquet(
        f"{output_dir}/{QUARANTINE}"
    )


def _with_extras_map(df: DataFrame) -> DataFrame:
    if not set(EXTRA_COLUMNS) <= set(df.columns):
        return df
    return df.selectExpr(
        "*", f"map_from_arrays({', '.join(EXTRA_COLUMNS)}) AS extras"
    ).drop(*EXTRA_COLUMNS)
