"""Standalone queries that apply each cleaning rule and derived column to the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cleaning
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL
from tillscope.sources.tables import invoice_lines


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw invoice lines that contain a null or NaN."""
    return cleaning.drop_missing(invoice_lines(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw invoice lines on all columns."""
    return cleaning.drop_duplicates(invoice_lines(spark, data_dir))


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw invoice lines that are cancellations or have no invoice number."""
    return cleaning.drop_cancelled(invoice_lines(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw invoice lines to those with a positive quantity and unit price."""
    return cleaning.filter_positive(invoice_lines(spark, data_dir))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer IDs in the raw invoice lines."""
    return cleaning.normalize_ids(invoice_lines(spark, data_dir))


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize country names in the raw invoice lines."""
    return cleaning.normalize_country(invoice_lines(spark, data_dir))


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse InvoiceDate in the raw invoice lines as a timestamp; unparseable values become null."""
    return cleaning.parse_dates(invoice_lines(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and hour of each invoice line."""
    calendar_df = cleaning.add_calendar(parse_invoice_date(spark, data_dir))
    return calendar_df.select(
        "InvoiceNo", "InvoiceDate", "Year", "Month", "Day", "Hour"
    )


def weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of week and a weekend flag for each invoice line."""
    calendar_df = cleaning.add_calendar(parse_invoice_date(spark, data_dir))
    return calendar_df.select("InvoiceNo", "InvoiceDate", "DayOfWeek", "Weekend")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the line amount to each raw invoice line."""
    return cleaning.add_line_amount(invoice_lines(spark, data_dir))


def categorize_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standard product category to each raw invoice line."""
    return cleaning.add_category(invoice_lines(spark, data_dir))


def items_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned line with its invoice's total quantity."""
    return _load_lines_with_invoice_totals(spark, data_dir).select(
        "InvoiceNo", "StockCode", "Quantity", "ItemsPerTransaction"
    )


def distinct_items_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned line with its invoice's distinct product count."""
    return _load_lines_with_invoice_totals(spark, data_dir).select(
        "InvoiceNo", "StockCode", "UniqueItemsPerTransaction"
    )


def _load_lines_with_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_invoice_totals(
        cleaning.clean_lines(invoice_lines(spark, data_dir), ["InvoiceNo", "StockCode"])
    )


DROP_MISSING_SQL = f"SELECT * FROM ({RAW_LINES_SQL}) WHERE {sql.IS_COMPLETE}"

DROP_DUPLICATES_SQL = f"SELECT DISTINCT * FROM ({RAW_LINES_SQL})"

DROP_CANCELLED_SQL = f"SELECT * FROM ({RAW_LINES_SQL}) WHERE InvoiceNo NOT LIKE 'C%'"

KEEP_POSITIVE_SQL = f"SELECT * FROM ({RAW_LINES_SQL}) WHERE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)"

NORMALIZE_IDS_SQL = (
    f"SELECT * REPLACE ({sql.CLEAN_CUSTOMER} AS CustomerID) FROM ({RAW_LINES_SQL})"
)

NORMALIZE_COUNTRY_SQL = (
    f"SELECT * REPLACE ({sql.CLEAN_COUNTRY} AS Country) FROM ({RAW_LINES_SQL})"
)

PARSE_INVOICE_DATE_SQL = (
    f"SELECT * REPLACE ({sql.PARSED_DATE} AS InvoiceDate) FROM ({RAW_LINES_SQL})"
)

CALENDAR_PARTS_SQL = (
    f"SELECT InvoiceNo, InvoiceDate, {sql.CALENDAR} FROM ({PARSE_INVOICE_DATE_SQL})"
)

WEEKDAY_WEEKEND_SQL = (
    f"SELECT InvoiceNo, InvoiceDate, {sql.WEEKDAY} FROM ({PARSE_INVOICE_DATE_SQL})"
)

LINE_AMOUNT_SQL = (
    f"SELECT *, Quantity * UnitPrice AS TotalAmount FROM ({RAW_LINES_SQL})"
)

CATEGORIZE_PRODUCT_SQL = (
    f"SELECT *, {sql.CATEGORY} AS ProductCategory FROM ({RAW_LINES_SQL})"
)

ITEMS_PER_INVOICE_SQL = f"SELECT InvoiceNo, StockCode, Quantity, ItemsPerTransaction FROM ({CLEAN_TRANSACTIONS_SQL})"

DISTINCT_ITEMS_PER_INVOICE_SQL = f"""
SELECT InvoiceNo, StockCode, UniqueItemsPerTransaction FROM ({CLEAN_TRANSACTIONS_SQL})"""
