"""Data quality checks for raw invoice lines and an externally supplied customer table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cleaning, customers, quality, rfm
from tillscope.plans import sql_fragments as sql
from tillscope.plans.defaults import HISTORY_AS_OF
from tillscope.plans.rfm import SCORED_CUSTOMERS_SQL
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import CUSTOMER_METRICS, CUSTOMER_SEGMENTS, INVOICE_LINE, METRICS
from tillscope.sources import json_reports, tables

_NUMERIC_INPUTS = {
    "invoice_lines": ("Quantity", "UnitPrice"),
    "customer_metrics": METRICS,
}


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw invoice lines."""
    return quality.null_counts(tables.read_table(spark, data_dir, "invoice_lines"))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric inputs to cleaning and clustering: counts by sign, missing values and min/max."""
    line_ranges, metric_ranges = (
        quality.compute_value_ranges(
            tables.read_table(spark, data_dir, name), name, columns
        )
        for name, columns in _NUMERIC_INPUTS.items()
    )
    return line_ranges.union(metric_ranges)


def validate_table(
    spark: SparkSession, data_dir: str, guard: bool = False
) -> DataFrame:
    """Validate the customer table's columns and types against the scored customer schema."""
    return quality.validate_table(
        tables.read_table(spark, data_dir, "customer_metrics"), guard=guard
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a quality report for the supplied customer table and return its entries."""
    return _published_report_entries(
        tables.read_table(spark, data_dir, "customer_metrics")
    )


def sink_quality_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a quality report for customers scored from the invoice history and return its entries."""
    lines = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir), customers.FEATURE_INPUT_COLUMNS
    )
    return _published_report_entries(
        rfm.score_features(customers.customer_features(lines), HISTORY_AS_OF)
    )


def _published_report_entries(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    output_dir = create_scratch_dir(spark, "quality")
    json_reports.write_quality_report(
        spark, quality.quality_report(df).first(), output_dir
    )
    return quality.flatten_report(json_reports.read_quality_report(spark, output_dir))


_MISSING_SQL = {name: f"({name} IS NULL)" for name in INVOICE_LINE} | {
    "UnitPrice": "coalesce(isnan(UnitPrice), true)"
}

NULL_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{name.lower()}' AS column_name, count(*) AS row_count, count(*) FILTER ({is_missing}) AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_percentage,
       count(*) FILTER ({is_missing} AND {" + ".join(f"{predicate}::INT" for predicate in _MISSING_SQL.values())} = 1)
           AS sole_cause_count
FROM invoice_lines""" for name, is_missing in _MISSING_SQL.items())

VALUE_RANGES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column.lower()}' AS column_name,
       count(*) FILTER (v IS NULL OR isnan(v)) AS missing_count, count(*) FILTER (isinf(v)) AS infinite_count,
       count(*) FILTER (isfinite(v) AND v < 0) AS negative_count, count(*) FILTER (v = 0) AS zero_count,
       count(*) FILTER (isfinite(v) AND v > 0) AS positive_count,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM (SELECT {column}::DOUBLE AS v FROM {table})"""
    for table, columns in _NUMERIC_INPUTS.items()
    for column in columns
)


def _validation_sql(table: str, columns: Iterable[str]) -> str:
    expected_sql = ", ".join(
        f"('{name.lower()}', '{dtype}')"
        for name, dtype in quality.SCORED_CUSTOMER_SCHEMA.items()
    )
    actual_sql = " UNION ALL ".join(f"""
        SELECT '{name.lower()}' AS column_name,
               replace(replace(lower(typeof(first({name}))), 'varchar', 'string'), 'integer', 'int') AS actual_type,
               count(*) FILTER ({name} IS NULL OR typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan')
                   AS null_count
        FROM {table}""" for name in columns)
    return f"""
    SELECT column_name, expected_type, actual_type,
           CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
                WHEN actual_type = expected_type THEN 'ok' ELSE 'wrong_type' END AS status, null_count
    FROM (VALUES {expected_sql}) AS required(column_name, expected_type) FULL JOIN ({actual_sql}) USING (column_name)"""


def _report_sql(source_sql: str, columns: Iterable[str]) -> str:
    statistics = {
        f"{metric.lower()}.{name}": expr
        for metric in METRICS
        for name, expr in (
            ("mean", sql.rounded_mean(sql.finite(metric))),
            ("min", sql.rounded(f"min({sql.finite(metric)})")),
            ("max", sql.rounded(f"max({sql.finite(metric)})")),
        )
    }
    summary_sql = "".join(
        f" UNION ALL SELECT 'rfm_summary', '{item}', {expr}, NULL, NULL FROM checked"
        for item, expr in statistics.items()
    )
    return f"""
    WITH checked AS ({source_sql}), checks AS ({_validation_sql("checked", columns)})
    SELECT 'type_issues' AS section, column_name AS item, NULL::DOUBLE AS value, expected_type, actual_type
    FROM checks WHERE status = 'wrong_type'
    UNION ALL SELECT 'missing_columns', column_name, NULL, NULL, NULL FROM checks WHERE status = 'missing'
    UNION ALL SELECT 'null_counts', column_name, null_count, NULL, NULL FROM checks WHERE status <> 'missing'
    UNION ALL SELECT 'customer_count', 'all', count(*), NULL, NULL FROM checked {summary_sql}"""


VALIDATE_TABLE_SQL = _validation_sql("customer_metrics", CUSTOMER_METRICS)

QUALITY_REPORT_SQL = _report_sql("FROM customer_metrics", CUSTOMER_METRICS)

SINK_QUALITY_JSON_SQL = _report_sql(SCORED_CUSTOMERS_SQL, CUSTOMER_SEGMENTS)
