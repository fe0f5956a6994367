"""Sales aggregations over clean invoice lines. All distinct counts are exact.

With one distinct count per aggregation, Spark first shuffles by the grouping key *and* the counted
value, so skewed keys such as the largest country or busiest month are spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillscope.functions.dates import day_name, iso_month, month_start
from tillscope.functions.sql import array, named, string
from tillscope.functions.text import DEFAULT_CATEGORIES
from tillscope.operators.purchases import line_count

SALES_INPUT_COLUMNS = ("InvoiceNo", "StockCode", "CustomerID", "Country")
DRILLDOWN_DIMENSIONS = ("Country", "sales_month", "ProductCategory")
ALL = "All"

_LINES_AND_SALES = {"Number_of_Records": "lines", "Sales": "amount"}
# Output columns of each time breakdown, as expressions over the result of `sales_by_period`.
PERIOD_COLUMNS = {
    "monthly": {
        "Year": "year(date_from_unix_date(period))",
        "Month": "month(date_from_unix_date(period))",
        **_LINES_AND_SALES,
        "Unique_Customers": "visits",
        "Distinct_Customers": "customers",
    },
    "daily": {
        "DayOfWeek": "period",
        **_LINES_AND_SALES,
        "Unique_Customers": "customers",
        "DayName": day_name("period"),
    },
    "hourly": {"Hour": "period", **_LINES_AND_SALES, "Unique_Customers": "customers"},
}
_PERIOD_KEY_EXPRS = {
    "monthly": f"unix_date({month_start('InvoiceDate')})",
    "daily": "weekday(InvoiceDate)",
    "hourly": "hour(InvoiceDate)",
}


def compute_order_values(lines: DataFrame) -> DataFrame:
    """Return a single row with the invoice count, total sales and two averages.

    average_order_value is the mean of each invoice's mean line amount, and
    average_invoice_total is total sales divided by the invoice count.
    """
    invoices_df = lines.groupBy("InvoiceNo").agg(
        *named(total="sum(TotalAmount)", lines=line_count(lines))
    )
    return invoices_df.agg(
        *named(
            total_transactions="count(*)",
            total_sales="coalesce(sum(total), 0)",
            average_order_value="avg(total / lines)",
            average_invoice_total="avg(total)",
        )
    )


def sales_summary(lines: DataFrame, purchases: DataFrame | None = None) -> DataFrame:
    """Return a single row with customer and product counts and the `compute_order_values` metrics.

    If the materialized `purchases` for these lines are provided, `lines` is only read to count products.
    """
    purchases = lines if purchases is None else purchases
    return cross_join_single_rows(
        purchases.agg(*named(total_customers="count(DISTINCT CustomerID)")),
        lines.agg(*named(total_products="count(DISTINCT StockCode)")),
        compute_order_values(purchases),
    )


def cross_join_single_rows(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned_df = first_df
    for other_df in other_dfs:
        unioned_df = unioned_df.unionByName(other_df, allowMissingColumns=True)
    return unioned_df.selectExpr(
        *(f"any_value({name}, true) AS {name}" for name in unioned_df.columns)
    )


def sales_by_country(lines: DataFrame) -> DataFrame:
    """Aggregate line count (as transaction_count), distinct customers and sales by each line's country."""
    return lines.groupBy(*named(country="Country")).agg(
        *named(
            transaction_count=line_count(lines),
            customer_count="count(DISTINCT CustomerID)",
            total_sales="sum(TotalAmount)",
        )
    )


def sales_by_period(lines: DataFrame, breakdowns: Sequence[str]) -> DataFrame:
    """Aggregate lines, amount, visits and customers by `breakdown` and `period` in a single scan.

    A visit is a distinct (InvoiceDate, CustomerID) pair.
    """
    visits_df = lines.groupBy("InvoiceDate", "CustomerID").agg(
        *named(lines=line_count(lines), amount="sum(TotalAmount)")
    )
    period_structs = array(
        f"struct({string(name)} AS breakdown, {_PERIOD_KEY_EXPRS[name]} AS period)"
        for name in breakdowns
    )
    by_period = visits_df.selectExpr("*", f"inline({period_structs})").groupBy(
        "breakdown", "period"
    )
    return by_period.agg(
        *named(
            lines="sum(lines)",
            amount="sum(amount)",
            visits="count(*)",
            customers="count(DISTINCT CustomerID)",
        )
    )


def sales_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and customers by month, omitting months with no lines.

    Unique_Customers counts a customer once per visit, Distinct_Customers once per month.
    """
    return sales_by_period(lines, ["monthly"]).select(
        *named(**PERIOD_COLUMNS["monthly"])
    )


def sales_by_weekday(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and distinct customers by day of week, omitting days with no lines."""
    return sales_by_period(lines, ["daily"]).select(*named(**PERIOD_COLUMNS["daily"]))


def sales_by_hour(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and distinct customers by hour of day, omitting hours with no lines."""
    return sales_by_period(lines, ["hourly"]).select(*named(**PERIOD_COLUMNS["hourly"]))


def expand_for_subtotals(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row for every grouping set of a cube, with 'All' in the rolled-up dimensions."""
    for dimension in dimensions:
        df = df.withColumn(
            dimension, expr(f"explode(array({dimension}, {string(ALL)}))")
        )
    return df


def sales_drilldown(lines: DataFrame) -> DataFrame:
    """Build a sales cube over country, month and category, including all subtotals."""
    base_totals_df = lines.groupBy(
        "Country", *named(month=month_start("InvoiceDate")), "ProductCategory"
    ).agg(
        *named(
            lines="count(*)",
            amount="sum(TotalAmount)",
            weekend="sum(IF(Weekend = 1, TotalAmount, 0))",
        )
    )
    expanded_df = expand_for_subtotals(
        base_totals_df.selectExpr("*", f"{iso_month('month')} AS sales_month"),
        DRILLDOWN_DIMENSIONS,
    )
    return (
        expanded_df.unionByName(
            _compute_additive_distinct_counts(lines), allowMissingColumns=True
        )
        .groupBy(*DRILLDOWN_DIMENSIONS)
        .agg(
            *named(
                Number_of_Records="sum(lines)",
                Sales="sum(amount)",
                Unique_Customers="sum(customers)",
                Invoices="sum(invoices)",
                Weekend_Sales="sum(weekend)",
            )
        )
    )


def _compute_additive_distinct_counts(lines: DataFrame) -> DataFrame:
    """Compute partial customer and invoice counts that sum to the distinct counts of each cube cell.

    There are few categories, so those of each customer or invoice are encoded as a bitmask. The
    subtotals then expand each invoice into four rows, rather than each line into eight.
    """
    category_names = array(map(string, DEFAULT_CATEGORIES))
    invoices_df = lines.groupBy(
        "Country", *named(month=month_start("InvoiceDate")), "CustomerID", "InvoiceNo"
    ).agg(
        *named(
            bought=f"bit_or(shiftleft(1, array_position({category_names}, ProductCategory) - 1))"
        )
    )
    unpivoted_df = invoices_df.selectExpr(
        "Country",
        f"{iso_month('month')} AS sales_month",
        "bought",
        "stack(2, true, CustomerID, false, InvoiceNo) AS (is_customer, member)",
    )
    categories_expr = f"array_append(filter({category_names}, (name, bit) -> getbit(bought, bit) = 1), {string(ALL)})"
    return (
        expand_for_subtotals(unpivoted_df, ["Country", "sales_month"])
        .groupBy("Country", "sales_month", "is_customer", "member")
        .agg(*named(bought="bit_or(bought)"))
        .groupBy("Country", "sales_month", "bought")
        .agg(
            *named(
                customers="count_if(is_customer)", invoices="count_if(NOT is_customer)"
            )
        )
        .selectExpr(
            "* EXCEPT (bought)", f"explode({categories_expr}) AS ProductCategory"
        )
    )


def sales_by_customer_group(
    lines: DataFrame, customer_groups: DataFrame, group_column: str
) -> DataFrame:
    """Aggregate sales by month, category and `group_column` of a table with one row per customer.

    Lines are pre-aggregated by customer, month and category to avoid skew in the join.
    """
    purchases_df = lines.groupBy(
        "CustomerID", *named(month=month_start("InvoiceDate")), "ProductCategory"
    ).agg(*named(lines="count(*)", amount="sum(TotalAmount)"))
    return (
        purchases_df.join(
            customer_groups.select("CustomerID", group_column), "CustomerID"
        )
        .groupBy(
            group_column, *named(sales_month=iso_month("month")), "ProductCategory"
        )
        .agg(
            *named(
                Number_of_Records="sum(lines)",
                Sales="sum(amount)",
                Unique_Customers="count(*)",
            )
        )
    )


def invoice_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its timestamp, amounts, and customer, line, unit and product counts."""
    basket_metrics_df = lines.groupBy("InvoiceNo").agg(
        *named(
            line_count="count(*)",
            ItemsPerTransaction="sum(Quantity)",
            UniqueItemsPerTransaction="count(DISTINCT StockCode)",
            invoice_total="sum(TotalAmount)",
            mean_line_amount="sum(TotalAmount) / count(*)",
        )
    )
    invoice_headers_df = lines.groupBy("InvoiceNo").agg(
        *named(
            InvoiceDate="min(InvoiceDate)", customer_count="count(DISTINCT CustomerID)"
        )
    )
    return invoice_headers_df.join(basket_metrics_df, "InvoiceNo")
