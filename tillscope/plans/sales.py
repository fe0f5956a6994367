"""Sales aggregations over the cleaned invoice history."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import count_store
from tillscope.operators import cleaning, products, sales
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_LINES_SQL
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.sources import tables


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales KPIs: customer, product and invoice counts, total sales and average order value."""
    return sales.sales_summary(
        _load_clean_lines(spark, data_dir, "InvoiceNo", "StockCode", "CustomerID")
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of the per-invoice mean line amounts and the average invoice total."""
    order_values = sales.compute_order_values(
        _load_clean_lines(spark, data_dir, "InvoiceNo")
    )
    return order_values.select("average_order_value", "average_invoice_total")


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, customer count and sales by country."""
    return sales.sales_by_country(
        _load_clean_lines(spark, data_dir, "CustomerID", "Country")
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, sales, customer visits and distinct customers by month."""
    return sales.sales_by_month(_load_clean_lines(spark, data_dir, "CustomerID"))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, sales and customer count by day of the week."""
    return sales.sales_by_weekday(_load_clean_lines(spark, data_dir, "CustomerID"))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, sales and customer count by hour of the day."""
    return sales.sales_by_hour(_load_clean_lines(spark, data_dir, "CustomerID"))


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales measures by country, month and category, including all subtotals."""
    return sales.sales_drilldown(
        _load_clean_lines(
            spark, data_dir, "InvoiceNo", "CustomerID", "Country", "ProductCategory"
        )
    )


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's timestamp, line count, units, distinct product count and total."""
    return sales.invoice_baskets(
        _load_clean_lines(spark, data_dir, "InvoiceNo", "StockCode", "CustomerID")
    )


def recategorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and category, using the keyword rules in `category_rules`."""
    rules = tables.read_table(spark, data_dir, "category_rules")
    return products.sales_by_product_category(
        _load_clean_lines(spark, data_dir, "StockCode", "Description"), rules
    )


def approx_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts at every aggregation level using only sketches stored per country and month."""
    output_dir = create_scratch_dir(spark, "counts")
    count_store.store_sketches(
        _load_clean_lines(spark, data_dir, *sales.SALES_INPUT_COLUMNS), output_dir
    )
    return count_store.read_sketch_counts(spark, output_dir)


def _load_clean_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cleaning.clean_lines(tables.invoice_lines(spark, data_dir), columns)


MEASURES_SQL = """count(*) AS Number_of_Records, sum(TotalAmount) AS Sales,
    count(DISTINCT CustomerID) AS Unique_Customers"""
COUNTRY_MEASURES_SQL = """Country AS country, count(*) AS transaction_count,
    count(DISTINCT CustomerID) AS customer_count, sum(TotalAmount) AS total_sales"""
MONTHLY_MEASURES_SQL = """year(InvoiceDate)::INT AS Year, month(InvoiceDate)::INT AS Month,
    count(*) AS Number_of_Records, sum(TotalAmount) AS Sales,
    count(DISTINCT (InvoiceDate, CustomerID)) AS Unique_Customers, count(DISTINCT CustomerID) AS Distinct_Customers"""

SALES_SUMMARY_SQL = f"""
WITH history AS ({CLEAN_LINES_SQL})
SELECT count(DISTINCT CustomerID) AS total_customers, count(DISTINCT StockCode) AS total_products,
       count(DISTINCT InvoiceNo) AS total_transactions, coalesce(sum(TotalAmount), 0) AS total_sales,
       (SELECT avg(mean) FROM (SELECT avg(TotalAmount) AS mean FROM history GROUP BY InvoiceNo)) AS average_order_value,
       sum(TotalAmount) / count(DISTINCT InvoiceNo) AS average_invoice_total
FROM history"""

AVERAGE_ORDER_VALUE_SQL = (
    f"SELECT average_order_value, average_invoice_total FROM ({SALES_SUMMARY_SQL})"
)

SALES_BY_COUNTRY_SQL = (
    f"SELECT {COUNTRY_MEASURES_SQL} FROM ({CLEAN_LINES_SQL}) GROUP BY ALL"
)

SALES_BY_MONTH_SQL = (
    f"SELECT {MONTHLY_MEASURES_SQL} FROM ({CLEAN_LINES_SQL}) GROUP BY ALL"
)

SALES_BY_WEEKDAY_SQL = f"""
SELECT DayOfWeek, {MEASURES_SQL}, strftime(InvoiceDate, '%a') AS DayName FROM ({CLEAN_LINES_SQL}) GROUP BY ALL"""

SALES_BY_HOUR_SQL = f"SELECT Hour, {MEASURES_SQL} FROM ({CLEAN_LINES_SQL}) GROUP BY ALL"

MONTHLY_LINES_SQL = (
    f"SELECT *, strftime(InvoiceDate, '%Y-%m') AS sales_month FROM ({CLEAN_LINES_SQL})"
)

SALES_DRILLDOWN_SQL = f"""
SELECT coalesce(l.Country, 'All') AS Country, coalesce(l.sales_month, 'All') AS sales_month,
       coalesce(l.ProductCategory, 'All') AS ProductCategory, {MEASURES_SQL},
       count(DISTINCT InvoiceNo) AS Invoices, sum(TotalAmount * Weekend) AS Weekend_Sales
FROM ({MONTHLY_LINES_SQL}) l GROUP BY CUBE (l.Country, l.sales_month, l.ProductCategory) HAVING count(*) > 0"""

INVOICE_BASKETS_SQL = f"""
SELECT InvoiceNo, min(InvoiceDate) AS InvoiceDate, count(DISTINCT CustomerID) AS customer_count,
       count(*) AS line_count, sum(Quantity)::BIGINT AS ItemsPerTransaction,
       count(DISTINCT StockCode) AS UniqueItemsPerTransaction, sum(TotalAmount) AS invoice_total,
       avg(TotalAmount) AS mean_line_amount
FROM ({CLEAN_LINES_SQL}) GROUP BY InvoiceNo"""

RECATEGORIZE_PRODUCTS_SQL = f"""
SELECT StockCode, category, count(*) AS line_count, sum(Quantity)::BIGINT AS units, sum(TotalAmount) AS total_sales
FROM (SELECT *, coalesce((SELECT arg_min(category, rule_no) FROM category_rules
                          WHERE contains({sql.upper("Description")}, {sql.upper("keyword")})), 'Others') AS category
      FROM ({CLEAN_LINES_SQL}))
GROUP BY StockCode, category"""
