"""Monthly cohort retention analysis."""

from pyspark.sql import DataFrame

from tillscope.functions.numbers import percentage
from tillscope.functions.sql import named
from tillscope.runtime.scratch import materialize


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention, reactivations and spend by first-purchase month and months since then.

    Each cohort extends to the latest month in the data. A customer counts as reactivated when they buy
    after an inactive month. Lines are pre-aggregated, so each customer's window has one row per active month.
    """
    customer_window = "OVER (PARTITION BY CustomerID ORDER BY month)"
    activity = (
        lines.groupBy(
            "CustomerID",
            *named(month="12 * year(InvoiceDate) + month(InvoiceDate) - 1"),
        )
        .agg(*named(amount="sum(TotalAmount)"))
        .selectExpr(
            "*",
            f"min(month) {customer_window} AS cohort",
            f"month - lag(month) {customer_window} AS months_apart",
        )
        .groupBy("cohort", "month")
        .agg(
            *named(
                active="count(*)",
                reactivated="count_if(months_apart > 1)",
                amount="sum(amount)",
            )
        )
    )
    activity = materialize(activity, "cohort-months")
    latest_month = activity.selectExpr("coalesce(max(month), 0)").first()[0]
    month_spine = activity.filter("month = cohort").selectExpr(
        "cohort",
        "active AS cohort_size",
        f"explode(sequence(cohort, {latest_month})) AS month",
    )
    return (
        month_spine.join(activity, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            *named(
                cohort_month="format_string('%04d-%02d', cohort DIV 12, cohort % 12 + 1)",
                months_since="month - cohort",
                cohort_size="cohort_size",
                active_customers="active",
                reactivated_customers="reactivated",
                retention_percentage=percentage("active", "cohort_size"),
                Sales="amount",
                spend_per_customer="sum(amount) OVER (PARTITION BY cohort ORDER BY month) / cohort_size",
            )
        )
    )
