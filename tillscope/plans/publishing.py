"""Queries that run the publishing jobs on the source tables and read back each job's main output."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.sql import named
from tillscope.jobs import rfm as scoring_job
from tillscope.jobs.invoices_to_segments import run_invoices_to_segments
from tillscope.jobs.segment_report import read_report, run_segment_report
from tillscope.jobs.segmentation import run_segmentation_job
from tillscope.operators import cleaning, sales
from tillscope.operators.clustering.model import read_centre_set
from tillscope.operators.dashboard import flatten_dashboard
from tillscope.plans import sales as sales_plans
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_LINES_SQL
from tillscope.plans.clusters import select_cluster_columns
from tillscope.plans.defaults import (
    CENTRE_SET,
    CLUSTER_COUNT,
    HISTORY_AS_OF,
    RESTATED_AS_OF,
)
from tillscope.plans.exports import (
    SCAN_TRANSACTIONS_CSV_SQL,
    export_customers,
    unpack_exports,
)
from tillscope.plans.rfm import RFM_DASHBOARD_ROWS_SQL
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import (
    CLUSTER_COLUMNS,
    CUSTOMER_METRICS,
    CUSTOMER_SEGMENTS,
    METRICS,
    SCORES,
    Schema,
)
from tillscope.sources import customer_csv, json_reports, tables


def rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RFM job on the CSV exports, publish its three outputs and return the customer scores."""
    output_dir = create_scratch_dir(spark, "results")
    scoring_job.run_rfm_job(
        spark, unpack_exports(spark, data_dir), output_dir, HISTORY_AS_OF
    )
    return scoring_job.read_segments(spark, output_dir)


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer CSV, choosing k by the elbow method, and return the published clusters."""
    output_dir = create_scratch_dir(spark, "results")
    run_segmentation_job(spark, export_customers(spark, data_dir), output_dir)
    return select_cluster_columns(_read_clusters(spark, output_dir, CUSTOMER_METRICS))


def invoices_to_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run RFM scoring and then segmentation on the CSV exports and return the clustered customers."""
    output_dir = create_scratch_dir(spark, "results")
    run_invoices_to_segments(
        spark, unpack_exports(spark, data_dir), output_dir, HISTORY_AS_OF, CLUSTER_COUNT
    )
    clustered_customers = _read_clusters(spark, output_dir, CUSTOMER_SEGMENTS)
    return clustered_customers.selectExpr(
        "CustomerID", *METRICS, "RFM_Score", *CLUSTER_COLUMNS
    )


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing report for the standard clusters from the invoice history and return its lines."""
    output_dir = create_scratch_dir(spark, "results")
    centroids = read_centre_set(
        tables.read_table(spark, data_dir, "segment_centres"), CENTRE_SET
    )
    run_segment_report(
        tables.invoice_lines(spark, data_dir), centroids, output_dir, HISTORY_AS_OF
    )
    return read_report(spark, output_dir)


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish results, overwrite them with a restatement as of an earlier date and return the restated scores."""
    output_dir = create_scratch_dir(spark, "results")
    lines = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir), sales.SALES_INPUT_COLUMNS
    )
    scoring_job.publish_results(lines, output_dir, HISTORY_AS_OF)
    scoring_job.restate_results(lines, output_dir, RESTATED_AS_OF)
    return scoring_job.read_segments(spark, output_dir).selectExpr(
        "CustomerID", *METRICS, *SCORES
    )


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard JSON and return it flattened to one row per metric value."""
    output_dir = create_scratch_dir(spark, "results")
    lines = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir), sales.SALES_INPUT_COLUMNS
    )
    scoring_job.publish_dashboard(lines, output_dir, HISTORY_AS_OF)
    return flatten_dashboard(json_reports.read_dashboard(spark, output_dir))


def sink_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return each section's item count, metric value count and total sales."""
    sales_total_expr = (
        "sum(IF(metric IN ('total_sales', 'Sales', 'Monetary'), value, 0))"
    )
    by_section = dashboard(spark, data_dir).groupBy("section")
    return by_section.agg(
        *named(items="count(DISTINCT item)", figures="count(*)", sales=sales_total_expr)
    )


def _read_clusters(
    spark: SparkSession, output_dir: str, customer_schema: Schema
) -> DataFrame:
    return customer_csv.read_csv(
        spark,
        f"{output_dir}/{customer_csv.CLUSTERS}",
        {**customer_schema, **CLUSTER_COLUMNS},
    )


def _published_customers_sql(customers_sql: str) -> str:
    money_exprs = ", ".join(
        f"printf('%.2f', {name})::DOUBLE AS {name}"
        for name in customer_csv.MONEY_COLUMNS
    )
    return f"SELECT * REPLACE ({money_exprs}) FROM ({customers_sql})"


def _dashboard_metrics_sql(
    section: str, source_sql: str, item_expr: str, *key_columns: str
) -> str:
    metric_columns = (
        f"COLUMNS(* EXCLUDE ({', '.join(key_columns)}))"
        if key_columns
        else "COLUMNS(*)"
    )
    return f"""
    SELECT '{section}' AS section, item, metric, value
    FROM (SELECT {item_expr} AS item, {metric_columns}::DOUBLE FROM ({source_sql}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (item))))"""


RFM_JOB_SQL = _published_customers_sql(
    sql.scored_customers(
        sql.clean(sql.raw_lines(f"({SCAN_TRANSACTIONS_CSV_SQL})")), HISTORY_AS_OF
    )
)

_RESTATED_LINES_SQL = (
    f"FROM ({CLEAN_LINES_SQL}) WHERE InvoiceDate <= TIMESTAMP '{RESTATED_AS_OF}'"
)

PUBLISH_RESULTS_SQL = f"""
SELECT CustomerID, Recency, Frequency, Monetary, {sql.SCORE_FIELDS}
FROM ({_published_customers_sql(sql.scored_customers(_RESTATED_LINES_SQL, RESTATED_AS_OF))})"""

DASHBOARD_SQL = " UNION ALL ".join(
    [
        _dashboard_metrics_sql("sales_summary", sales_plans.SALES_SUMMARY_SQL, "'all'"),
        _dashboard_metrics_sql(
            "country_data", sales_plans.SALES_BY_COUNTRY_SQL, "country", "country"
        ),
        _dashboard_metrics_sql(
            "monthly",
            sales_plans.SALES_BY_MONTH_SQL,
            "printf('%04d-%02d', Year, Month)",
            "Year",
            "Month",
        ),
        _dashboard_metrics_sql(
            "daily", sales_plans.SALES_BY_WEEKDAY_SQL, "DayName", "DayOfWeek", "DayName"
        ),
        _dashboard_metrics_sql(
            "hourly", sales_plans.SALES_BY_HOUR_SQL, "Hour::VARCHAR", "Hour"
        ),
        _dashboard_metrics_sql(
            "rfm_data", RFM_DASHBOARD_ROWS_SQL, "CustomerID", "CustomerID"
        ),
    ]
)

SINK_DASHBOARD_JSON_SQL = f"""
SELECT section, count(DISTINCT item) AS items, count(*) AS figures,
       sum(value) FILTER (metric IN ('total_sales', 'Sales', 'Monetary')) AS sales
FROM ({DASHBOARD_SQL}) GROUP BY section"""
