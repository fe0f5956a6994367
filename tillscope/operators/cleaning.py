"""Clean and enrich raw invoice lines for all downstream analyses.

Filters apply in this order: missing values, duplicates, cancellations, unparseable dates,
non-positive quantities or prices, and the three outlier fences.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillscope import schemas
from tillscope.functions import dates, text
from tillscope.functions.numbers import is_finite, is_missing
from tillscope.functions.sql import all_of, named, quoted
from tillscope.operators.outliers import (
    compute_exact_fences,
    price_points,
    within_fences_condition,
)
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach, count_duplicates

IS_CANCELLED = "startswith(InvoiceNo, 'C')"
IS_POSITIVE = "(Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice))"

LINE_COLUMNS = (*schemas.INVOICE_LINE, "TotalAmount", "ProductCategory")
CLEAN_COLUMNS = (
    *schemas.INVOICE_LINE,
    "Year",
    "Month",
    "Day",
    "Hour",
    "DayOfWeek",
    "Weekend",
    "TotalAmount",
    "ProductCategory",
    "ItemsPerTransaction",
    "UniqueItemsPerTransaction",
)


def not_missing_condition(schema: schemas.Schema) -> str:
    """Build a SQL predicate that is true when no column in `schema` is null or NaN."""
    return all_of(
        f"NOT {is_missing(quoted(name), dtype)}" for name, dtype in schema.items()
    )


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.filter(not_missing_condition(dict(df.dtypes)))


def drop_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on all columns."""
    return count_duplicates(lines, cluster_by="InvoiceNo").drop("copies")


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Drop cancellation lines, keeping the original sales."""
    return lines.filter(f"NOT {IS_CANCELLED}")


def filter_positive(lines: DataFrame) -> DataFrame:
    """Keep lines whose quantity and price are both positive."""
    return lines.filter(IS_POSITIVE)


def parse_dates(lines: DataFrame) -> DataFrame:
    """Parse InvoiceDate as a timestamp. Unparseable values become null."""
    return lines.withColumn(
        "InvoiceDate", expr(dates.parse_invoice_date("InvoiceDate"))
    )


def filter_valid_dates(lines: DataFrame, exempt: str = "false") -> DataFrame:
    """Parse InvoiceDate and drop lines that fail to parse, unless they match the `exempt` predicate."""
    # The explode blocks predicate pushdown, which would make Spark parse every date twice.
    parsed = lines.withColumn(
        "InvoiceDate",
        expr(f"explode(array({dates.parse_invoice_date('InvoiceDate')}))"),
    )
    return parsed.filter(f"{exempt} OR InvoiceDate IS NOT NULL")


def normalize_ids(lines: DataFrame) -> DataFrame:
    """Normalize CustomerID to its canonical form."""
    return lines.withColumn(
        "CustomerID", expr(text.normalize_customer_id("CustomerID"))
    )


def normalize_country(lines: DataFrame) -> DataFrame:
    """Normalize Country to its canonical form."""
    return lines.withColumn("Country", expr(text.normalize_country("Country")))


def add_line_amount(lines: DataFrame) -> DataFrame:
    """Add TotalAmount, the unrounded product of quantity and price."""
    return lines.selectExpr("*", "Quantity * UnitPrice AS TotalAmount")


def add_category(
    lines: DataFrame,
    rules: Sequence[tuple[str, str]] = text.DEFAULT_CATEGORY_RULES,
    name: str = "ProductCategory",
) -> DataFrame:
    """Add the category of the first (keyword, category) rule that matches the description."""
    return (
        lines.selectExpr("*", "upper(Description) AS upper_description")
        .withColumn(name, expr(text.categorize_product("upper_description", rules)))
        .drop("upper_description")
    )


def add_calendar(lines: DataFrame) -> DataFrame:
    """Derive Year, Month, Day, Hour, DayOfWeek and Weekend from the parsed InvoiceDate."""
    return lines.select(
        "*",
        *named(
            **dates.calendar_parts("InvoiceDate"), **dates.weekday_parts("InvoiceDate")
        ),
    )


def add_invoice_totals(lines: DataFrame, prepartitioned: bool = False) -> DataFrame:
    """Add the invoice's total quantity and distinct product count to each line.

    Uses an aggregate and a join because a window over InvoiceNo would send a huge invoice to one task.
    Set `prepartitioned` if the lines are already evenly partitioned by InvoiceNo, so neither step shuffles.
    """
    totals = lines.groupBy("InvoiceNo").agg(
        *named(
            ItemsPerTransaction="sum(Quantity)",
            UniqueItemsPerTransaction="count(DISTINCT StockCode)",
        )
    )
    if prepartitioned:
        return lines.join(totals.hint("shuffle_hash"), "InvoiceNo")
    return attach(lines, materialize(totals, "invoices"), ["InvoiceNo"])


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Normalize CustomerID and Country, and add the line amount and product category."""
    return add_category(add_line_amount(normalize_country(normalize_ids(lines))))


def get_valid_lines(raw: DataFrame, exempt: str = "false") -> DataFrame:
    """Apply the row-level rules and enrichment, for feeds and streams. Extra columns pass through.

    Duplicates and outliers are kept, but infinite prices, normally caught by an outlier fence, are dropped.
    Rows matching the `exempt` predicate are never dropped.
    """
    filtered = raw.filter(
        f"{exempt} OR {_valid_sale_condition()} AND {is_finite('UnitPrice')}"
    )
    return enrich_lines(filter_valid_dates(filtered, exempt))


def prepare_outlier_input(
    raw: DataFrame, columns: Sequence[str] = LINE_COLUMNS, read_once: bool = False
) -> DataFrame:
    """Return the enriched lines before outlier filtering, materialized for reuse by later passes.

    InvoiceDate and the columns checked for outliers are always included; list any others in `columns`.
    Extra columns of `raw` listed there are also included in the missing-value and duplicate checks.
    Set `read_once` for input that is expensive to scan, to pre-aggregate all lines instead of probing for hot invoices.
    """
    extra_schema = {
        name: dtype
        for name, dtype in raw.dtypes
        if name in columns and name not in CLEAN_COLUMNS
    }
    lines = enrich_lines(
        _get_deduplicated_sales(
            raw, {**schemas.INVOICE_LINE, **extra_schema}, read_once
        )
    )
    selected_columns = {*columns, "InvoiceDate", "Quantity", "UnitPrice"} - {
        "TotalAmount"
    }
    materialized = materialize(
        lines.selectExpr(
            *(quoted(name) for name in lines.columns if name in selected_columns)
        ),
        "lines",
    )
    return add_line_amount(materialized)


def prepare_outlier_price_points(raw: DataFrame) -> DataFrame:
    """Materialize only the `price_points` needed to compute outlier fences, not the individual lines."""
    return materialize(price_points(_get_deduplicated_sales(raw)), "price-points")


def apply_outlier_filters(lines: DataFrame) -> DataFrame:
    """Drop outliers by quantity, then price, then line amount."""
    return lines.filter(
        within_fences_condition(compute_exact_fences(price_points(lines)))
    )


def clean_lines(
    raw: DataFrame, columns: Sequence[str] = LINE_COLUMNS, read_once: bool = False
) -> DataFrame:
    """Apply all cleaning rules and add calendar columns. See `prepare_outlier_input` for the options."""
    return add_calendar(
        apply_outlier_filters(prepare_outlier_input(raw, columns, read_once))
    )


def clean_transactions(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build the full clean table with all enriched columns, invoice totals and any `extra_columns` of `raw`."""
    lines = add_invoice_totals(clean_lines(raw, [*LINE_COLUMNS, *extra_columns]))
    return lines.selectExpr(*CLEAN_COLUMNS, *map(quoted, extra_columns))


def _get_deduplicated_sales(
    raw: DataFrame,
    schema: schemas.Schema = schemas.INVOICE_LINE,
    read_once: bool = False,
) -> DataFrame:
    lines = schemas.conform_to_schema(raw, schema)
    is_sale = _valid_sale_condition(schema)
    if read_once:
        return filter_valid_dates(
            lines.filter(is_sale)
            .selectExpr("struct(*) AS line")
            .distinct()
            .select("line.*")
        )
    return filter_valid_dates(drop_duplicates(lines).filter(is_sale))


def _valid_sale_condition(schema: schemas.Schema = schemas.INVOICE_LINE) -> str:
    """Build the valid-sale predicate. It treats duplicates identically, so Spark pushes it below any shuffle."""
    return all_of([not_missing_condition(schema), f"NOT {IS_CANCELLED}", IS_POSITIVE])
