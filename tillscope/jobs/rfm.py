"""RFM job: build customer scores, dashboard data and a quality report from invoice exports."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tillscope.functions.sql import timestamp
from tillscope.jobs.ingest import consume_exports, load_exports
from tillscope.jobs.status import JobStatus
from tillscope.operators import cleaning, customers, dashboard, quality, rfm, sales
from tillscope.operators.purchases import aggregate_purchases
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.scratch import materialize, scratch_scope
from tillscope.schemas import CUSTOMER_SEGMENTS, require_columns
from tillscope.sources import customer_csv, json_reports

log = logging.getLogger(__name__)

JOB_NAME = "rfm"


def run_rfm_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    as_of: datetime | None = None,
    rejects_dir: str | None = None,
    provenance: Mapping[str, Any] | None = None,
    single_line_records: bool = False,
) -> None:
    """Read, clean, score and publish. `as_of` defaults to now; a missing input raises an error.

    `single_line_records` lets multiple tasks read one file. Set it only if no field contains a line break.
    """
    clean = partial(cleaning.clean_lines, columns=sales.SALES_INPUT_COLUMNS)
    with scratch_scope(spark):
        if rejects_dir:
            lines = clean(
                load_exports(
                    spark,
                    input_path,
                    rejects_dir,
                    single_line_records=single_line_records,
                )
            )
        else:
            lines = consume_exports(
                spark, input_path, partial(clean, read_once=True), single_line_records
            )
        publish_results(lines, output_dir, as_of or datetime.now(), provenance)


def publish_results(
    lines: DataFrame,
    output_dir: str,
    as_of: datetime,
    provenance: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite only the scores, dashboard data and quality report in `output_dir`, using the cleaned lines.

    Everything is computed and validated before writing, so a failure rarely leaves partial output. If
    it does, the status file shows it, and a rerun repairs it.
    """
    spark = lines.sparkSession
    require_columns(lines, customers.FEATURE_INPUT_COLUMNS)

    def score_and_validate() -> tuple[DataFrame, Row]:
        scores = rfm.score_features(
            customers.customer_features(lines, purchases), as_of
        ).selectExpr(*CUSTOMER_SEGMENTS)
        return scores, quality.quality_report(scores).first()

    with scratch_scope(spark):
        purchases = materialize(aggregate_purchases(lines), "purchases")
        (scores, report), overview = run_concurrently(
            spark, score_and_validate, lambda: _compute_overview(lines, purchases)
        )
        _log_quality_issues(report)
        with JobStatus(spark, output_dir, JOB_NAME).publishing(
            {"as_of": as_of.isoformat(), **(provenance or {})}
        ):
            run_concurrently(
                spark,
                lambda: customer_csv.write_customers(scores, output_dir),
                lambda: json_reports.write_dashboard(
                    *overview, dashboard.rfm_data(scores), output_dir
                ),
                lambda: json_reports.write_quality_report(spark, report, output_dir),
            )
    log.info(
        "Published %d customers to %s", report.summary_stats.customer_count, output_dir
    )
    log.info("Metrics: %s", report.summary_stats.rfm_summary)
    log.info("Sales: %s", overview[0].asDict())


def restate_results(lines: DataFrame, output_dir: str, as_of: datetime) -> None:
    """Publish point-in-time results from the already cleaned lines dated at or before `as_of`."""
    publish_results(
        lines.filter(f"InvoiceDate <= {timestamp(as_of)}"), output_dir, as_of
    )


def publish_dashboard(lines: DataFrame, output_dir: str, as_of: datetime) -> None:
    """Overwrite only the dashboard data, for refreshes between full runs."""
    spark = lines.sparkSession
    with scratch_scope(spark):
        purchases = materialize(aggregate_purchases(lines), "purchases")
        overview, scores = run_concurrently(
            spark,
            lambda: _compute_overview(lines, purchases),
            lambda: rfm.score_features(
                customers.compute_purchase_features(purchases), as_of
            ),
        )
        json_reports.write_dashboard(*overview, dashboard.rfm_data(scores), output_dir)


def read_segments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published customer scores with the `CUSTOMER_SEGMENTS` schema."""
    return customer_csv.read_csv(
        spark, f"{output_dir}/{customer_csv.SEGMENTS}", CUSTOMER_SEGMENTS
    )


def _compute_overview(
    lines: DataFrame, purchases: DataFrame
) -> tuple[Row, Row, DataFrame]:
    """Return the dashboard's sales summary and time analysis (collected eagerly) and its sales by country."""
    summary, time_analysis = run_concurrently(
        lines.sparkSession,
        lambda: sales.sales_summary(lines, purchases).first(),
        lambda: dashboard.time_analysis(purchases).first(),
    )
    return summary, time_analysis, sales.sales_by_country(purchases)


def _log_quality_issues(report: Row) -> None:
    results = report.validation_results
    issues = {
        "missing columns": results.missing_columns,
        "unexpected types": results.type_issues,
        "missing values": {
            name: count for name, count in results.null_counts.items() if count
        },
    }
    for issue_type, details in issues.items():
        if details:
            log.warning("The customer table has %s: %s", issue_type, details)
