"""Load a directory of invoice exports into a typed raw table."""

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tillscope.functions.sql import named
from tillscope.runtime.scratch import materialize
from tillscope.schemas import MissingColumnsError
from tillscope.sources import invoice_csv

log = logging.getLogger(__name__)

_INGEST_METRICS = {
    "lines": "count_if(problem IS NULL)",
    "records": "count_if(problem = 'malformed_record')",
    "files": "count_if(problem != 'malformed_record')",
    "incomplete_header": "max(IF(problem = 'missing_columns', rejected_text, NULL))",
}


def load_exports(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    require_columns: bool = True,
    single_line_records: bool = False,
    keep_extras: bool = False,
) -> DataFrame:
    """Parse the CSV once and return its invoice lines. The last two options are passed to `invoice_csv.scan_exports`.

    Rejected files and records are counted in the log and, if `output_dir` is set, written there as `rejects`.
    If missing columns leave no accepted lines, raise `MissingColumnsError` unless `require_columns` is False.
    This prevents a schema change in the exports from overwriting good results with empty ones.
    """
    observation = Observation()
    scan = invoice_csv.scan_exports(spark, input_path, single_line_records, keep_extras)
    scan = materialize(scan.observe(observation, *named(**_INGEST_METRICS)), "exports")
    if output_dir:
        invoice_csv.rejected(scan).write.parquet(
            f"{output_dir}/rejects", mode="overwrite"
        )
    _report_ingest_metrics(observation.get, require_columns)
    return invoice_csv.get_accepted_lines(scan)


def consume_exports(
    spark: SparkSession,
    input_path: str,
    sink: Callable[[DataFrame], DataFrame],
    single_line_records: bool = False,
) -> DataFrame:
    """Like `sink(load_exports(...))`, but without materializing a raw copy. `sink` must read the lines exactly once."""
    observation = Observation()
    scan = invoice_csv.scan_exports(spark, input_path, single_line_records)
    stored = sink(
        invoice_csv.get_accepted_lines(
            scan.observe(observation, *named(**_INGEST_METRICS))
        )
    )
    # Spark prunes empty stages from the plan along with their observed metrics, so recompute them in that case.
    _report_ingest_metrics(
        (
            scan.agg(*named(**_INGEST_METRICS)).first().asDict()
            if stored.isEmpty()
            else observation.get
        ),
        require_columns=True,
    )
    return stored


def _report_ingest_metrics(metrics: Mapping[str, Any], require_columns: bool) -> None:
    level = logging.WARNING if metrics["files"] or metrics["records"] else logging.INFO
    log.log(
        level,
        "Read %(lines)d lines; set aside %(files)d unusable files and %(records)d malformed records",
        metrics,
    )
    if (
        require_columns
        and not metrics["lines"]
        and metrics["incomplete_header"] is not None
    ):
        _, missing = invoice_csv.validate_header(
            metrics["incomplete_header"].split(",")
        )
        raise MissingColumnsError(missing)
