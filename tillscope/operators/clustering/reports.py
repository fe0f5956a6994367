"""Segmentation reports: cluster means, distribution, quartiles and feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillscope.functions.numbers import percentage
from tillscope.functions.sql import named
from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.quantiles import compute_grouped_quantiles
from tillscope.operators.rfm import metric_statistics_exprs
from tillscope.operators.scoring import unpivot_metrics
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import METRICS


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Return the customer count (as CustomerID) and the mean of each raw metric per cluster."""
    mean_exprs = {metric: metric_statistics_exprs(metric)["mean"] for metric in METRICS}
    return clustered.groupBy("Cluster", "Cluster_Type").agg(
        *named(CustomerID="count(*)", **mean_exprs)
    )


def segment_distribution(clustered: DataFrame) -> DataFrame:
    """Return the customer count and percentage per cluster type. There are at most six types."""
    type_counts = clustered.groupBy("Cluster_Type").agg(
        *named(customer_count="count(*)")
    )
    return (
        type_counts.agg(
            *named(
                types="collect_list(struct(Cluster_Type, customer_count))",
                total="sum(customer_count)",
            )
        )
        .selectExpr("inline(types)", "total")
        .selectExpr(
            "Cluster_Type",
            "customer_count",
            f"{percentage('customer_count', 'total')} AS percentage",
        )
    )


def heatmap_cells(customers: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the centroid value and the quartiles of the members' raw values per cluster and metric."""
    quartiles = compute_grouped_quantiles(
        unpivot_metrics(model.locate(customers), "Cluster").withColumnRenamed(
            "metric", "feature"
        ),
        ["Cluster", "feature"],
        "value",
        {"member_q1": 0.25, "member_median": 0.5, "member_q3": 0.75},
    )
    centroids = create_local_dataframe(
        customers.sparkSession,
        [
            (cluster, *cell)
            for cluster, centre in model.original_centres.items()
            for cell in zip(METRICS, centre)
        ],
        "Cluster int, feature string, value double",
    )
    return (
        centroids.join(broadcast(quartiles), ["Cluster", "feature"], "left")
        .fillna(0, "value_count")
        .withColumnRenamed("value_count", "member_count")
    )


def feature_importance(customers: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the ratio of between-cluster variance to total variance for each imputed metric."""
    cluster_stats = (
        unpivot_metrics(model.locate(model.scaling.impute(customers)), "Cluster")
        .groupBy(*named(feature="metric"), "Cluster")
        .agg(
            *named(
                size="count(*)",
                mean="avg(value)",
                spread="var_pop(value)",
                low="min(value)",
                high="max(value)",
            )
        )
    )
    overall_mean = "sum(size * mean) OVER (PARTITION BY feature) / sum(size) OVER (PARTITION BY feature)"
    variances = (
        cluster_stats.selectExpr("*", f"mean - {overall_mean} AS deviation")
        .groupBy("feature")
        .agg(
            *named(
                inside="sum(size * spread) / sum(size)",
                among="IF(min(low) = max(high), 0, sum(size * deviation * deviation) / sum(size))",
            )
        )
    )
    return variances.selectExpr(
        "feature",
        "inside + among AS total_variance",
        "among AS between_variance",
        "try_divide(among, inside + among) AS importance",
    )


def score_crosstab(scored_and_clustered: DataFrame) -> DataFrame:
    """Count customers per cluster and RFM score code, with percentages of the cluster and code totals."""
    counts = (
        scored_and_clustered.groupBy("Cluster", "Cluster_Type", "RFM_Score")
        .agg(
            *named(
                score_code="coalesce(string(RFM_Score), 'unscored')",
                customer_count="count(*)",
            )
        )
        .drop("RFM_Score")
    )
    percentage_exprs = {
        f"percentage_of_{name}": percentage(
            "customer_count", f"sum(customer_count) OVER (PARTITION BY {column})"
        )
        for name, column in (("cluster", "Cluster"), ("code", "score_code"))
    }
    return counts.select("*", *named(**percentage_exprs))
