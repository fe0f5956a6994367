"""Queries for the customer profile, the customer features and their individual measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cleaning, customers, rfm
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_LINES_SQL
from tillscope.plans.defaults import HISTORY_AS_OF
from tillscope.sources import tables

_TOTAL_COLUMNS = (
    "Total_Transactions",
    "Total_Amount",
    "Total_Items",
    "Unique_Products",
)
_PURCHASE_SPAN_COLUMNS = ("LastPurchaseDate", "FirstPurchaseDate")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's line count, spend, last purchase, product count, and most frequent weekday and hour."""
    return customers.customer_profile(
        _load_clean_lines(spark, data_dir, customers.PROFILE_INPUT_COLUMNS)
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase totals, most frequent country, first and last purchase, and lifetime."""
    return customers.customer_features(
        _load_clean_lines(spark, data_dir, customers.FEATURE_INPUT_COLUMNS)
    )


def join_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile's activity measures: line count, spend, last purchase date and distinct product count."""
    return customers.compute_customer_measures(
        _load_clean_lines(spark, data_dir, customers.PROFILE_INPUT_COLUMNS)
    )


def join_customer_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile: each customer's measures joined with their most frequent weekday and hour."""
    return customer_profile(spark, data_dir)


def customer_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned invoice lines per customer."""
    return join_customer_measures(spark, data_dir).select(
        "CustomerID", "Total_Transactions"
    )


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend."""
    return join_customer_measures(spark, data_dir).select("CustomerID", "TotalAmount")


def customer_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase date."""
    return join_customer_measures(spark, data_dir).select(
        "CustomerID", "LastPurchaseDate"
    )


def customer_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products purchased by each customer."""
    return join_customer_measures(spark, data_dir).select(
        "CustomerID", "Unique_Products_Purchased"
    )


def favorite_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent purchase weekday by line count."""
    return customers.compute_customer_mode(
        _load_clean_lines(spark, data_dir, ["CustomerID"]), "DayOfWeek"
    )


def favorite_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent purchase hour by line count."""
    return customers.compute_customer_mode(
        _load_clean_lines(spark, data_dir, ["CustomerID"]), "Hour"
    )


def customer_main_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent country by line count."""
    return customers.compute_customer_mode(
        _load_clean_lines(spark, data_dir, ["CustomerID", "Country"]), "Country"
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's invoice count, total spend, total quantity and distinct product count."""
    return customer_features(spark, data_dir).select("CustomerID", *_TOTAL_COLUMNS)


def join_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's totals with their last and first purchase timestamps."""
    return customer_features(spark, data_dir).select(
        "CustomerID", *_TOTAL_COLUMNS, *_PURCHASE_SPAN_COLUMNS
    )


def customer_avg_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average spend per invoice."""
    return _load_purchase_features(spark, data_dir).select(
        "CustomerID", "Avg_Transaction_Value"
    )


def customer_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last and first purchase timestamps."""
    return _load_purchase_features(spark, data_dir).select(
        "CustomerID", *_PURCHASE_SPAN_COLUMNS
    )


def purchase_date_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's last and first purchase dates as strings for export."""
    return rfm.format_purchase_dates(customer_purchase_span(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days between each customer's first and last purchase."""
    return _load_purchase_features(spark, data_dir).select(
        "CustomerID", "Customer_Lifetime_Days"
    )


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days from each customer's last purchase to `HISTORY_AS_OF`."""
    return rfm.rfm_metrics(
        _load_purchase_features(spark, data_dir), HISTORY_AS_OF
    ).select("CustomerID", "Recency")


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value, without scores."""
    metrics_df = rfm.rfm_metrics(
        _load_purchase_features(spark, data_dir), HISTORY_AS_OF
    )
    return metrics_df.select("CustomerID", "Recency", "Frequency", "Monetary")


def _load_clean_lines(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return cleaning.clean_lines(tables.invoice_lines(spark, data_dir), columns)


def _load_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.compute_purchase_features(
        _load_clean_lines(spark, data_dir, customers.PURCHASE_INPUT_COLUMNS)
    )


JOIN_CUSTOMER_MEASURES_SQL = f"""
SELECT CustomerID, count(*) AS Total_Transactions, sum(TotalAmount) AS TotalAmount,
       max(InvoiceDate)::DATE AS LastPurchaseDate, count(DISTINCT StockCode) AS Unique_Products_Purchased
FROM ({CLEAN_LINES_SQL}) GROUP BY CustomerID"""

FAVORITE_WEEKDAY_SQL = sql.mode_per_customer(CLEAN_LINES_SQL, "DayOfWeek")

FAVORITE_HOUR_SQL = sql.mode_per_customer(CLEAN_LINES_SQL, "Hour")

CUSTOMER_MAIN_COUNTRY_SQL = sql.mode_per_customer(CLEAN_LINES_SQL, "Country")

JOIN_CUSTOMER_HABITS_SQL = (
    CUSTOMER_PROFILE_SQL
) = f"""
SELECT * FROM ({JOIN_CUSTOMER_MEASURES_SQL})
LEFT JOIN ({FAVORITE_WEEKDAY_SQL}) USING (CustomerID) LEFT JOIN ({FAVORITE_HOUR_SQL}) USING (CustomerID)"""

CUSTOMER_LINE_COUNT_SQL = (
    f"SELECT CustomerID, Total_Transactions FROM ({JOIN_CUSTOMER_MEASURES_SQL})"
)

CUSTOMER_SPEND_SQL = (
    f"SELECT CustomerID, TotalAmount FROM ({JOIN_CUSTOMER_MEASURES_SQL})"
)

CUSTOMER_LAST_PURCHASE_SQL = (
    f"SELECT CustomerID, LastPurchaseDate FROM ({JOIN_CUSTOMER_MEASURES_SQL})"
)

CUSTOMER_DISTINCT_PRODUCTS_SQL = (
    f"SELECT CustomerID, Unique_Products_Purchased FROM ({JOIN_CUSTOMER_MEASURES_SQL})"
)

CUSTOMER_FEATURES_SQL = sql.features(CLEAN_LINES_SQL)

CUSTOMER_TOTALS_SQL = (
    f"SELECT CustomerID, {', '.join(_TOTAL_COLUMNS)} FROM ({CUSTOMER_FEATURES_SQL})"
)

JOIN_PURCHASE_SPAN_SQL = f"SELECT CustomerID, {', '.join(_TOTAL_COLUMNS + _PURCHASE_SPAN_COLUMNS)} FROM ({CUSTOMER_FEATURES_SQL})"

CUSTOMER_AVG_TRANSACTION_SQL = (
    f"SELECT CustomerID, Avg_Transaction_Value FROM ({CUSTOMER_FEATURES_SQL})"
)

CUSTOMER_PURCHASE_SPAN_SQL = f"SELECT CustomerID, LastPurchaseDate, FirstPurchaseDate FROM ({CUSTOMER_FEATURES_SQL})"

PURCHASE_DATE_STRINGS_SQL = f"""
SELECT CustomerID, LastPurchaseDate::DATE::VARCHAR AS LastPurchaseDate,
       FirstPurchaseDate::DATE::VARCHAR AS FirstPurchaseDate
FROM ({CUSTOMER_FEATURES_SQL})"""

CUSTOMER_LIFETIME_SQL = (
    f"SELECT CustomerID, Customer_Lifetime_Days FROM ({CUSTOMER_FEATURES_SQL})"
)

RFM_METRICS_SQL = f"""
SELECT CustomerID, {sql.days_between("LastPurchaseDate", HISTORY_AS_OF)} AS Recency,
       Total_Transactions AS Frequency, Total_Amount AS Monetary
FROM ({CUSTOMER_FEATURES_SQL})"""

CUSTOMER_RECENCY_SQL = f"SELECT CustomerID, Recency FROM ({RFM_METRICS_SQL})"
