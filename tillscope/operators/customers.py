"""Customer-level aggregates of cleaned invoice lines.

Distinct counts and modes are first grouped by customer *and* value to avoid skew, so even
a customer with a third of all lines is distributed across partitions.
"""

from pyspark.sql import DataFrame

from tillscope.functions.dates import whole_days_between
from tillscope.functions.sql import array, named
from tillscope.operators.purchases import line_count, money_sum_expr
from tillscope.schemas import require_columns

PROFILE_INPUT_COLUMNS = (
    "CustomerID",
    "StockCode",
    "InvoiceDate",
    "TotalAmount",
    "DayOfWeek",
    "Hour",
)
PURCHASE_INPUT_COLUMNS = (
    "CustomerID",
    "InvoiceNo",
    "InvoiceDate",
    "Quantity",
    "TotalAmount",
    "Country",
)
FEATURE_INPUT_COLUMNS = (*PURCHASE_INPUT_COLUMNS, "StockCode")
FEATURE_COLUMNS = (
    "CustomerID",
    "Total_Transactions",
    "Total_Amount",
    "Total_Items",
    "Unique_Products",
    "Country",
    "Avg_Transaction_Value",
    "LastPurchaseDate",
    "FirstPurchaseDate",
    "Customer_Lifetime_Days",
)


def compute_customer_mode(lines: DataFrame, column: str) -> DataFrame:
    """Return the most frequent value of `column` per customer, breaking ties by the lowest value."""
    counts = lines.groupBy("CustomerID", column).agg(*named(lines="count(*)"))
    return counts.groupBy("CustomerID").agg(*named(**{column: _mode_expr(column)}))


def compute_customer_measures(lines: DataFrame) -> DataFrame:
    """Compute line count (as Total_Transactions), spend, last purchase date and distinct products per customer."""
    return lines.groupBy("CustomerID").agg(
        *named(
            Total_Transactions="count(*)",
            TotalAmount="sum(TotalAmount)",
            LastPurchaseDate="date(max(InvoiceDate))",
            Unique_Products_Purchased="count(DISTINCT StockCode)",
        )
    )


def compute_customer_habits(lines: DataFrame) -> DataFrame:
    """Compute each customer's most frequent weekday and hour in a single pass, with one counter per value."""

    def build_mode_expr(column: str, num_values: int) -> str:
        counters = array(f"count_if({column} = {value})" for value in range(num_values))
        return f"int(array_position({counters}, array_max({counters}))) - 1"

    return lines.groupBy("CustomerID").agg(
        *named(
            DayOfWeek=build_mode_expr("DayOfWeek", 7), Hour=build_mode_expr("Hour", 24)
        )
    )


def customer_profile(lines: DataFrame) -> DataFrame:
    """Left-join each customer's activity measures with their most frequent weekday and hour."""
    require_columns(lines, PROFILE_INPUT_COLUMNS)
    return (
        compute_customer_measures(lines)
        .join(compute_customer_habits(lines), "CustomerID", "left")
        .fillna(0, ["DayOfWeek", "Hour"])
    )


def compute_purchase_features(lines: DataFrame) -> DataFrame:
    """Compute all customer features except Unique_Products, which requires StockCode.

    Here Total_Transactions counts invoices, and Country is the customer's most frequent by line count.
    """
    require_columns(lines, PURCHASE_INPUT_COLUMNS)
    country_totals = lines.groupBy("CustomerID", "Country").agg(
        *named(
            lines=line_count(lines),
            amount=money_sum_expr(lines),
            items="sum(Quantity)",
            latest="max(InvoiceDate)",
            earliest="min(InvoiceDate)",
        )
    )
    totals = country_totals.groupBy("CustomerID").agg(
        *named(
            Total_Amount="double(sum(amount))",
            Total_Items="sum(items)",
            Country=_mode_expr("Country"),
            LastPurchaseDate="max(latest)",
            FirstPurchaseDate="min(earliest)",
        )
    )
    return add_derived_features(
        totals.join(
            _count_distinct_per_customer(lines, "InvoiceNo", "Total_Transactions"),
            "CustomerID",
            "left",
        )
    )


def add_derived_features(totals: DataFrame) -> DataFrame:
    """Add the mean invoice value and the number of whole days between the first and last purchase."""
    return totals.selectExpr(
        "*",
        "Total_Amount / Total_Transactions AS Avg_Transaction_Value",
        f"{whole_days_between('FirstPurchaseDate', 'LastPurchaseDate')} AS Customer_Lifetime_Days",
    )


def customer_features(
    lines: DataFrame, purchases: DataFrame | None = None
) -> DataFrame:
    """Compute invoice, unit and product counts, spend, main country, purchase dates and lifetime per customer.

    If `purchases` pre-aggregated from the same lines is provided, `lines` is only used to count distinct products.
    """
    require_columns(lines, FEATURE_INPUT_COLUMNS)
    product_counts = _count_distinct_per_customer(lines, "StockCode", "Unique_Products")
    features = compute_purchase_features(lines if purchases is None else purchases)
    return features.join(product_counts, "CustomerID", "left").selectExpr(
        *FEATURE_COLUMNS
    )


def _count_distinct_per_customer(
    lines: DataFrame, column: str, alias: str
) -> DataFrame:
    """Count distinct values per customer. Left-join the result so Spark can prune it if the count isn't selected."""
    return lines.groupBy("CustomerID").agg(
        *named(**{alias: f"count(DISTINCT {column})"})
    )


def _mode_expr(column: str) -> str:
    return f"min(struct(-lines, {column})).{column}"
