"""Data quality checks. Each scans its input once and returns a few rows."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillscope.functions.numbers import finite, is_finite, is_missing, percentage
from tillscope.functions.sql import array, named, quoted, string
from tillscope.operators.rfm import RFM_COLUMNS, metric_statistics_exprs
from tillscope.schemas import CUSTOMER_SEGMENTS, METRICS, Schema, require_columns

SCORED_CUSTOMER_SCHEMA: Schema = {name: CUSTOMER_SEGMENTS[name] for name in RFM_COLUMNS}

REPORT_SCHEMA: Schema = {
    "validation_results": """struct<
        missing_columns: array<string>,
        type_issues: map<string, struct<expected: string, actual: string>>,
        null_counts: map<string, bigint>>""",
    "summary_stats": """struct<
        rfm_summary: map<string, map<string, double>>,
        customer_count: bigint>""",
}


class ColumnCheck(NamedTuple):
    """Schema check result for a column in the expected schema, the actual schema or both. `name` is lowercase."""

    name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "extra"
        return "ok" if self.actual_type == self.expected_type else "wrong_type"

    @property
    def null_count(self) -> str:
        """Aggregate expression that counts the column's nulls and NaNs."""
        if self.actual_type is None:
            return "CAST(NULL AS BIGINT)"
        return f"count_if({is_missing(quoted(self.name), self.actual_type)})"


def check_columns(
    df: DataFrame, expected_schema: Schema = SCORED_CUSTOMER_SCHEMA
) -> list[ColumnCheck]:
    """Compare a DataFrame's schema with the expected schema without reading any rows."""
    expected = {name.lower(): dtype for name, dtype in expected_schema.items()}
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    return [
        ColumnCheck(name, expected.get(name), actual.get(name))
        for name in expected | actual
    ]


def validate_table(
    df: DataFrame, expected_schema: Schema = SCORED_CUSTOMER_SCHEMA, guard: bool = False
) -> DataFrame:
    """Report the types, status and null count of each column in the expected or actual schema.

    If `guard` is set, missing columns raise an error instead of being reported.
    """
    if guard:
        require_columns(df, expected_schema)
    return _aggregate_in_one_pass(
        df,
        (
            f"""{string(check.name)} AS column_name,
                {string(check.expected_type)} AS expected_type,
                {string(check.actual_type)} AS actual_type,
                {string(check.status)} AS status,
                {check.null_count} AS null_count"""
            for check in check_columns(df, expected_schema)
        ),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count each column's nulls and NaNs, and the rows where it is the only missing value."""
    missing_conditions = {
        name: is_missing(quoted(name), dtype) for name, dtype in df.dtypes
    }
    missing_per_row = " + ".join(
        f"int({condition})" for condition in missing_conditions.values()
    )
    return _aggregate_in_one_pass(
        df,
        (
            f"""{string(name.lower())} AS column_name,
                count(*) AS row_count,
                count_if({condition}) AS null_count,
                {percentage(f"count_if({condition})", "count(*)")} AS null_percentage,
                count_if({condition} AND {missing_per_row} = 1) AS sole_cause_count"""
            for name, condition in missing_conditions.items()
        ),
    )


def compute_value_ranges(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Profile numeric columns: missing, infinite, negative, zero and positive counts, plus finite min and max."""
    column_exprs = {name.lower(): f"double({quoted(name)})" for name in columns}
    return _aggregate_in_one_pass(
        df,
        (
            f"""{string(table_name)} AS table_name,
                {string(name)} AS column_name,
                count_if({is_missing(expr, "double")}) AS missing_count,
                count_if(NOT {is_finite(expr)} AND NOT isnan({expr})) AS infinite_count,
                count_if({finite(expr)} < 0) AS negative_count,
                count_if({expr} = 0) AS zero_count,
                count_if({finite(expr)} > 0) AS positive_count,
                min({finite(expr)}) AS min_value,
                max({finite(expr)}) AS max_value"""
            for name, expr in column_exprs.items()
        ),
    )


def quality_report(
    customers: DataFrame, expected_schema: Schema = SCORED_CUSTOMER_SCHEMA
) -> DataFrame:
    """Return one nested row with the `validate_table` results and summary statistics for the RFM metrics."""
    checks = check_columns(customers, expected_schema)
    present_columns = {check.name: check for check in checks if check.actual_type}

    missing_columns = array(
        string(check.name) for check in checks if check.status == "missing"
    )
    type_issues = _map_expr(
        (
            check.name,
            f"struct({string(check.expected_type)}, {string(check.actual_type)})",
        )
        for check in checks
        if check.status == "wrong_type"
    )
    null_counts_expr = _map_expr(
        (name, check.null_count) for name, check in present_columns.items()
    )

    def build_summary_expr(metric: str) -> str:
        value_expr = (
            f"try_cast({metric if metric in present_columns else 'NULL'} AS DOUBLE)"
        )
        return _map_expr(metric_statistics_exprs(value_expr).items())

    summaries = _map_expr(
        (metric.lower(), build_summary_expr(metric.lower())) for metric in METRICS
    )
    sections = {
        "validation_results": f"struct({missing_columns}, {type_issues}, {null_counts_expr})",
        "summary_stats": f"struct({summaries}, count(*))",
    }
    return customers.agg(
        *named(
            **{
                name: f"CAST({sections[name]} AS {dtype})"
                for name, dtype in REPORT_SCHEMA.items()
            }
        )
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a quality report to one row per entry, which is easier to compare and alert on."""

    def build_entry_expr(
        section: str,
        item: str,
        value: str = "NULL",
        expected: str = "NULL",
        actual: str = "NULL",
    ) -> str:
        return f"""struct('{section}' AS section, {item} AS item, double({value}) AS value,
            string({expected}) AS expected_type, string({actual}) AS actual_type)"""

    return report.selectExpr("validation_results.*", "summary_stats.*").selectExpr(
        f"""inline(concat(
            transform(missing_columns, name -> {build_entry_expr("missing_columns", "name")}),
            transform(map_entries(type_issues),
                issue -> {build_entry_expr("type_issues", "issue.key", "NULL", "issue.value.expected", "issue.value.actual")}),
            transform(map_entries(null_counts), gap -> {build_entry_expr("null_counts", "gap.key", "gap.value")}),
            flatten(transform(map_entries(rfm_summary), metric -> transform(map_entries(metric.value),
                figure -> {build_entry_expr("rfm_summary", "concat(metric.key, '.', figure.key)", "figure.value")}))),
            array({build_entry_expr("customer_count", "'all'", "customer_count")})))"""
    )


def _map_expr(entries: Iterable[tuple[str, str]]) -> str:
    return "map(" + ", ".join(f"{string(key)}, {value}" for key, value in entries) + ")"


def _aggregate_in_one_pass(df: DataFrame, select_lists: Iterable[str]) -> DataFrame:
    """Evaluate several select lists of aggregates in one scan, and return one row for each."""
    return df.agg(
        *named(findings=array(f"struct({select_list})" for select_list in select_lists))
    ).selectExpr("inline(findings)")
