"""Recency, frequency and monetary (RFM) metrics per customer, and their summary statistics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillscope.functions.dates import iso_date, whole_days_between
from tillscope.functions.numbers import (
    exact_mean,
    exact_sum,
    finite,
    is_finite,
    percentage,
    round_half_even,
)
from tillscope.functions.sql import array, double, named, string, timestamp
from tillscope.operators import cleaning, customers
from tillscope.operators.scoring import score
from tillscope.runtime.frames import create_local_dataframe
from tillscope.runtime.scratch import materialize, materialize_with_cleanup
from tillscope.runtime.skew import attach
from tillscope.schemas import METRICS, SCORES

RFM_COLUMNS = (
    "CustomerID",
    *METRICS,
    *SCORES,
    "LastPurchaseDate",
    "FirstPurchaseDate",
    "Customer_Lifetime_Days",
    "Avg_Transaction_Value",
    "Country",
)
UNKNOWN_COUNTRY = "Unknown"


def rfm_metrics(features: DataFrame, as_of: datetime) -> DataFrame:
    """Rename invoice count to Frequency and total spend to Monetary, and add Recency at `as_of`."""
    renamed_df = features.withColumnsRenamed(
        {"Total_Transactions": "Frequency", "Total_Amount": "Monetary"}
    )
    return renamed_df.selectExpr(
        "*", f"{whole_days_between('LastPurchaseDate', timestamp(as_of))} AS Recency"
    )


def format_purchase_dates(features: DataFrame) -> DataFrame:
    """Format the first and last purchase timestamps as yyyy-MM-dd."""
    return features.withColumns(
        {
            name: expr(iso_date(name))
            for name in ("LastPurchaseDate", "FirstPurchaseDate")
        }
    )


def score_features(
    features: DataFrame, as_of: datetime, higher_is_better: bool = False
) -> DataFrame:
    """Add RFM metrics and scores to customer features. Metrics are materialized, so rereads are cheap."""
    metrics_df = materialize(rfm_metrics(features, as_of), "customers")
    return format_purchase_dates(score(metrics_df, higher_is_better=higher_is_better))


def compute_rfm_from_raw(raw_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Compute and materialize `rfm_metrics` from raw invoice lines, keeping no line-level intermediates."""

    def build_metrics() -> DataFrame:
        return rfm_metrics(
            customers.compute_purchase_features(
                cleaning.clean_lines(raw_lines, customers.PURCHASE_INPUT_COLUMNS)
            ),
            as_of,
        )

    return materialize_with_cleanup(raw_lines.sparkSession, build_metrics, "customers")


def rfm_scores(
    raw_lines: DataFrame, as_of: datetime | None = None, higher_is_better: bool = False
) -> DataFrame:
    """Compute one row of RFM scores per customer from raw invoice lines. `as_of` defaults to now."""
    scores_df = score(
        compute_rfm_from_raw(raw_lines, as_of or datetime.now()),
        higher_is_better=higher_is_better,
    )
    return format_purchase_dates(scores_df).selectExpr(*RFM_COLUMNS)


def rfm_from_orders(
    orders: DataFrame, customer: DataFrame, nation: DataFrame, as_of: datetime
) -> DataFrame:
    """Score customers from warehouse tables, using all dated orders with a positive, finite total."""
    valid_orders_df = orders.filter(
        f"o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice > 0 AND {is_finite('o_totalprice')}"
    )
    metrics_df = valid_orders_df.groupBy(*named(CustomerID="bigint(o_custkey)")).agg(
        *named(
            Recency=whole_days_between(
                "CAST(max(o_orderdate) AS TIMESTAMP_NTZ)", timestamp(as_of)
            ),
            Frequency="count(*)",
            Monetary=exact_sum("o_totalprice"),
        )
    )
    customer_nations_df = customer.selectExpr(
        "bigint(c_custkey) AS CustomerID", "c_nationkey AS n_nationkey"
    )
    countries_df = attach(
        customer_nations_df, nation.select("n_nationkey", "n_name"), ["n_nationkey"]
    )
    return (
        score(materialize(metrics_df, "customers"))
        .join(countries_df, "CustomerID", "left")
        .selectExpr(
            "CustomerID",
            f"coalesce(n_name, {string(UNKNOWN_COUNTRY)}) AS Country",
            *METRICS,
            *SCORES,
        )
    )


def metric_statistics_exprs(metric: str) -> dict[str, str]:
    """Build mean, min and max expressions over a metric's finite values, rounded to 2 decimals."""
    value_expr = finite(metric)
    return {
        "mean": round_half_even(exact_mean(value_expr)),
        "min": round_half_even(f"min({value_expr})"),
        "max": round_half_even(f"max({value_expr})"),
    }


def rfm_summary(metrics: DataFrame) -> DataFrame:
    """Return one row per metric with its mean, minimum, maximum and customer count."""

    def summary_struct_expr(metric: str) -> str:
        fields = ", ".join(
            f"{expression} AS {name}_value"
            for name, expression in metric_statistics_exprs(metric).items()
        )
        return (
            f"struct({string(metric)} AS metric, {fields}, count(*) AS customer_count)"
        )

    return metrics.agg(
        *named(summary=array(map(summary_struct_expr, METRICS)))
    ).selectExpr("inline(summary)")


def rfm_distributions(metrics: DataFrame, bins: int = 16) -> DataFrame:
    """Compute an equal-width histogram of each metric's finite values, including empty bins."""
    bounds = metrics.selectExpr(
        *(
            f"array(double(min({finite(metric)})), double(max({finite(metric)})))"
            for metric in METRICS
        )
    ).first()
    edges_by_metric = {
        metric: (
            [low + step * (high - low) / bins for step in range(bins + 1)]
            if low is not None
            else []
        )
        for metric, (low, high) in zip(METRICS, bounds)
    }

    def metric_bin_exprs(metric: str) -> str:
        edges_below_terms = "".join(
            f" + int({double(edge)} < {metric})"
            for edge in edges_by_metric[metric][1:-1]
        )
        return f"{string(metric)}, IF({is_finite(metric)}, 1{edges_below_terms}, NULL)"

    counts_df = (
        metrics.selectExpr(
            f"stack({len(METRICS)}, {', '.join(map(metric_bin_exprs, METRICS))}) AS (metric, bin_no)"
        )
        .groupBy("metric", "bin_no")
        .agg(*named(customers="count(*)"))
    )
    all_bins_df = create_local_dataframe(
        metrics.sparkSession,
        [
            (metric, bin_no, edges[bin_no - 1], edges[bin_no])
            for metric, edges in edges_by_metric.items()
            for bin_no in range(1, len(edges))
        ],
        "metric string, bin_no int, lower_edge double, upper_edge double",
    )
    return all_bins_df.join(counts_df, ["metric", "bin_no"], "left").selectExpr(
        *all_bins_df.columns,
        "coalesce(customers, 0) AS customer_count",
        f"{percentage('coalesce(customers, 0)', 'sum(customers) OVER (PARTITION BY metric)')} AS percentage",
    )
