"""Queries for IQR outlier fences and the rows they filter out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillscope.functions.numbers import round_half_even
from tillscope.operators import cleaning, outliers
from tillscope.operators.cleaning import LINE_COLUMNS
from tillscope.plans import sql_fragments as sql
from tillscope.sources import tables

_FENCE_STAT_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and IQR fences applied sequentially during cleaning, rounded to 6 decimals."""
    price_points = cleaning.prepare_outlier_price_points(
        tables.invoice_lines(spark, data_dir)
    )
    report = outliers.fence_report(
        price_points, outliers.compute_exact_fences(price_points), weight="lines"
    )
    return report.withColumns(
        {name: expr(round_half_even(name, 6)) for name in _FENCE_STAT_COLUMNS}
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with exact counts of the lines outside them."""
    lines = _load_outlier_input(spark, data_dir, [])
    return outliers.fence_report(lines, outliers.compute_approximate_fences(lines))


def iqr_filter(
    spark: SparkSession, data_dir: str, column: str = "Quantity"
) -> DataFrame:
    """Return the invoice lines within the IQR fences of a single column."""
    return outliers.drop_outliers(
        _load_outlier_input(spark, data_dir, LINE_COLUMNS), column
    ).selectExpr(*LINE_COLUMNS)


def iqr_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out IQR outliers sequentially by quantity, price and amount."""
    return cleaning.apply_outlier_filters(
        _load_outlier_input(spark, data_dir, LINE_COLUMNS)
    ).selectExpr(*LINE_COLUMNS)


def product_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-product price quartiles and IQR fences, rounded to 6 decimals, with outlier counts."""
    fences = outliers.product_price_fences(
        _load_outlier_input(spark, data_dir, ["StockCode"])
    )
    return fences.withColumns(
        {name: expr(round_half_even(name, 6)) for name in _FENCE_STAT_COLUMNS}
    )


def outlier_loss_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each customer's activity outlier filtering excludes from scoring."""
    lines = _load_outlier_input(spark, data_dir, ["CustomerID", "InvoiceNo"])
    return outliers.outlier_loss_by_customer(
        lines, outliers.compute_exact_fences(outliers.price_points(lines))
    )


def _load_outlier_input(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return cleaning.prepare_outlier_input(
        tables.invoice_lines(spark, data_dir), columns
    )


def _fence_sql(lines_sql: str, column: str, group_key: str, count_alias: str) -> str:
    return f"""
    SELECT {group_key}, count(*) AS {count_alias}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, coalesce(list(value), []) AS held
    FROM (SELECT *, {column}::DOUBLE AS value FROM ({lines_sql})) GROUP BY ALL"""


def _with_counts_sql(fences_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (held) REPLACE ({", ".join(f"{sql.rounded(name, 6)} AS {name}" for name in _FENCE_STAT_COLUMNS)}),
           len([value FOR value IN held IF value < f.lower_fence - 1e-9]) AS rows_below,
           len([value FOR value IN held IF value > f.upper_fence + 1e-9]) AS rows_above
    FROM ({fences_sql}) f"""


_UNFENCED_SQL = sql.standardized_lines(sql.raw_lines("invoice_lines"))
_OUTLIER_COLUMNS = tuple(outliers.OUTLIER_REASONS)

FENCES_SQL = " UNION ALL ".join(
    _fence_sql(
        sql.remove_outliers(_UNFENCED_SQL, *_OUTLIER_COLUMNS[:index]),
        column,
        f"'{column}' AS column_name",
        "rows_in",
    )
    for index, column in enumerate(_OUTLIER_COLUMNS)
)

# The enclosing query must define FENCES_SQL as a CTE named `fences`.
OUTLIER_REASON_SQL = "CASE {} END".format(
    " ".join(
        f"""WHEN {column} < (SELECT lower_fence - 1e-9 FROM fences WHERE column_name = '{column}')
              OR {column} > (SELECT upper_fence + 1e-9 FROM fences WHERE column_name = '{column}') THEN '{reason}'"""
        for column, reason in outliers.OUTLIER_REASONS.items()
    )
)

IQR_FENCES_SQL = _with_counts_sql(FENCES_SQL)

IQR_FILTER_SQL = sql.remove_outliers(_UNFENCED_SQL, "Quantity")

IQR_CASCADE_SQL = sql.remove_outliers(_UNFENCED_SQL, *_OUTLIER_COLUMNS)

PRODUCT_PRICE_FENCES_SQL = _with_counts_sql(
    _fence_sql(
        sql.valid_lines(sql.raw_lines("invoice_lines")),
        "UnitPrice",
        "StockCode",
        "line_count",
    )
)

OUTLIER_LOSS_BY_CUSTOMER_SQL = f"""
WITH fences AS ({FENCES_SQL})
SELECT CustomerID, count(*) AS lines_before, count(DISTINCT InvoiceNo) AS invoices_before,
       sum(TotalAmount) AS spend_before, count(*) FILTER (kept) AS lines_kept,
       count(DISTINCT InvoiceNo) FILTER (kept) AS invoices_kept,
       coalesce(sum(TotalAmount) FILTER (kept), 0) AS spend_kept,
       100 * coalesce(sum(TotalAmount) FILTER (NOT kept), 0) / sum(TotalAmount) AS lost_percentage
FROM (SELECT *, {OUTLIER_REASON_SQL} IS NULL AS kept FROM ({sql.valid_lines(sql.raw_lines("invoice_lines"))}))
GROUP BY CustomerID"""
