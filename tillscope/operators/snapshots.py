"""Point-in-time RFM scores, computed without rescanning the invoice lines for each snapshot."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillscope.functions.dates import iso_month, month_start, whole_days_between
from tillscope.functions.numbers import as_money, percentage
from tillscope.functions.sql import array, named, string, timestamp
from tillscope.operators.scoring import score, score_within
from tillscope.operators.segments import apply_rules
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.scratch import materialize
from tillscope.schemas import METRICS, SCORES

SNAPSHOT_INPUT_COLUMNS = ("CustomerID", "InvoiceNo", "InvoiceDate", "TotalAmount")
NOT_YET_CUSTOMER = "Not Yet Customer"


def compute_monthly_running_totals(lines: DataFrame) -> DataFrame:
    """Compute each customer's running totals at the end of every month with a purchase.

    Each row is valid from `month` until `next_month`. An invoice is counted in the month of its
    first line. The windows run over monthly aggregates, so a customer's line count cannot skew them.
    """
    invoices_df = lines.groupBy(
        "CustomerID", "InvoiceNo", *named(month=month_start("InvoiceDate"))
    ).agg(*named(amount=f"sum({as_money('TotalAmount')})", latest="max(InvoiceDate)"))
    monthly_totals_df = (
        invoices_df.selectExpr(
            "*", "month = min(month) OVER (PARTITION BY CustomerID, InvoiceNo) AS opens"
        )
        .groupBy("CustomerID", "month")
        .agg(
            *named(
                invoices="count_if(opens)", amount="sum(amount)", latest="max(latest)"
            )
        )
    )
    customer_window = "OVER (PARTITION BY CustomerID ORDER BY month)"
    return monthly_totals_df.selectExpr(
        "CustomerID",
        "CAST(month AS TIMESTAMP_NTZ) AS month",
        f"CAST(lead(month) {customer_window} AS TIMESTAMP_NTZ) AS next_month",
        "latest",
        f"sum(invoices) {customer_window} AS Frequency",
        f"double(sum(amount) {customer_window}) AS Monetary",
    )


def month_end_scores(running_totals: DataFrame, months: Sequence[date]) -> DataFrame:
    """Score customers at the end of each given month, computing bin edges separately per month."""
    month_starts = array(
        timestamp(datetime(month.year, month.month, 1)) for month in months
    )
    validity_predicate = (
        "start -> start >= month AND (next_month IS NULL OR start < next_month)"
    )
    metrics_df = running_totals.selectExpr(
        "*", f"explode(filter({month_starts}, {validity_predicate})) AS snapshot"
    ).selectExpr(
        f"{iso_month('snapshot')} AS snapshot_month",
        "CustomerID",
        f"{whole_days_between('latest', '(snapshot + INTERVAL 1 MONTH)')} AS Recency",
        "Frequency",
        "Monetary",
    )
    scored_df = score_within(materialize(metrics_df, "snapshots"), "snapshot_month")
    return scored_df.selectExpr("snapshot_month", "CustomerID", *METRICS, *SCORES)


def segment_migration(
    lines: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Summarize segment transitions from `start` to `end`, with customer counts and spend in that period."""
    is_before_start = f"InvoiceDate < {timestamp(start)}"
    invoices_df = (
        lines.filter(f"InvoiceDate < {timestamp(end)}")
        .groupBy("CustomerID", "InvoiceNo")
        .agg(
            *named(
                from_latest=f"max(IF({is_before_start}, InvoiceDate, NULL))",
                from_amount=f"sum(IF({is_before_start}, {as_money('TotalAmount')}, NULL))",
                to_latest="max(InvoiceDate)",
                to_amount=f"sum({as_money('TotalAmount')})",
                spend=f"sum(IF({is_before_start}, 0, TotalAmount))",
            )
        )
    )

    def metrics_struct_expr(prefix: str, as_of: datetime) -> str:
        return f"""struct(
            {whole_days_between(f"max({prefix}_latest)", timestamp(as_of))} AS Recency,
            nullif(count({prefix}_latest), 0) AS Frequency,
            double(sum({prefix}_amount)) AS Monetary)"""

    customers_df = materialize(
        invoices_df.groupBy("CustomerID").agg(
            *named(
                from_metrics=metrics_struct_expr("from", start),
                to_metrics=metrics_struct_expr("to", end),
                spend="sum(spend)",
            )
        ),
        "customers",
    )
    start_segments_df, end_segments_df = run_concurrently(
        lines.sparkSession,
        lambda: apply_rules(
            score(customers_df.selectExpr("CustomerID", "from_metrics.*")), rules
        ),
        lambda: apply_rules(
            score(customers_df.selectExpr("CustomerID", "spend", "to_metrics.*")), rules
        ),
    )
    from_segment_expr = f"IF(Frequency IS NULL, {string(NOT_YET_CUSTOMER)}, segment_name) AS from_segment"
    transitions_df = (
        end_segments_df.join(
            start_segments_df.selectExpr("CustomerID", from_segment_expr), "CustomerID"
        )
        .groupBy("from_segment", *named(to_segment="segment_name"))
        .agg(*named(customer_count="count(*)", spend_between="sum(spend)"))
    )
    return transitions_df.selectExpr(
        "from_segment",
        "to_segment",
        "customer_count",
        f"{percentage('customer_count', 'sum(customer_count) OVER (PARTITION BY from_segment)')} AS percentage",
        "spend_between",
    )
