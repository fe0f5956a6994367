"""Cluster assignment and reporting queries based on analyst-defined centroids."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.numbers import finite
from tillscope.operators import cleaning, customers, rfm, sales, scoring
from tillscope.operators.clustering import centre_sets, reports
from tillscope.operators.clustering.centre_sets import TRAITS, Z_SCORES
from tillscope.operators.clustering.model import ClusterModel, read_centre_set
from tillscope.operators.clustering.personas import ACTIONS
from tillscope.operators.clustering.scaling import Scaling, fit_scaling
from tillscope.plans import sql_fragments as sql
from tillscope.plans.customers import RFM_METRICS_SQL
from tillscope.plans.defaults import CENTRE_SET, HISTORY_AS_OF
from tillscope.plans.sales import MEASURES_SQL, MONTHLY_LINES_SQL
from tillscope.plans.scoring import METRICS_SQL, SCORE_CUSTOMER_METRICS_SQL
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.scratch import materialize, create_scratch_dir
from tillscope.schemas import (
    CLUSTER_COLUMNS,
    CLUSTER_SUMMARY,
    CUSTOMER_METRICS,
    METRICS,
)
from tillscope.sources import customer_csv, tables


def build_standard_model(metrics_df: DataFrame, data_dir: str) -> ClusterModel:
    """Build a model from the standard centroids, with scaling fitted on the given customer metrics."""
    spark = metrics_df.sparkSession
    scaling, centroids = run_concurrently(
        spark,
        lambda: fit_scaling(metrics_df),
        lambda: read_centre_set(
            tables.read_table(spark, data_dir, "segment_centres"), CENTRE_SET
        ),
    )
    return ClusterModel(scaling, centroids)


def select_cluster_columns(clustered_df: DataFrame) -> DataFrame:
    """Select the customer ID, RFM metrics (null where not finite) and the five cluster columns."""
    metric_exprs = (f"{finite(metric)} AS {metric}" for metric in METRICS)
    return clustered_df.selectExpr("CustomerID", *metric_exprs, *CLUSTER_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and infinite customer metrics with the median."""
    metrics_df = tables.customer_metrics(spark, data_dir)
    return fit_scaling(metrics_df).impute(metrics_df)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's imputed metrics and their robust-scaled values."""
    metrics_df = tables.customer_metrics(spark, data_dir)
    scaling = fit_scaling(metrics_df)
    return scaling.transform(scaling.impute(metrics_df))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest standard centroid and export the full table as CSV."""
    clustered_df = _load_clustered_customers(spark, data_dir)
    _export_clusters(clustered_df)
    return select_cluster_columns(clustered_df)


def sink_clusters_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cluster assignments to CSV and read back all input columns, then the five cluster columns."""
    return customer_csv.read_csv(
        spark,
        _export_clusters(_load_clustered_customers(spark, data_dir)),
        {**CUSTOMER_METRICS, **CLUSTER_COLUMNS},
    )


def attach_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each customer's ID, cluster, cluster type and centroid."""
    return _load_clustered_customers(spark, data_dir).select(
        "CustomerID", *CLUSTER_COLUMNS
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back each cluster's size and mean metrics, computed from the supplied customer table."""
    return _round_trip_summary(_load_clustered_customers(spark, data_dir))


def sink_cluster_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back each cluster's size and mean metrics, computed from the invoice history."""
    metrics_df = rfm.compute_rfm_from_raw(
        tables.invoice_lines(spark, data_dir), HISTORY_AS_OF
    )
    return _round_trip_summary(
        build_standard_model(metrics_df, data_dir).assign(metrics_df)
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers per cluster type."""
    return reports.segment_distribution(_load_clustered_customers(spark, data_dir))


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a marketing action for each customer based on their cluster's persona."""
    metrics_df = tables.customer_metrics(spark, data_dir)
    return build_standard_model(metrics_df, data_dir).recommend_actions(metrics_df)


def cluster_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid value, member count and member quartiles per cluster and metric."""
    metrics_df = tables.customer_metrics(spark, data_dir)
    return reports.heatmap_cells(metrics_df, build_standard_model(metrics_df, data_dir))


def segment_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's importance as the ratio of between-cluster variance to total variance."""
    metrics_df = tables.customer_metrics(spark, data_dir)
    return reports.feature_importance(
        metrics_df, build_standard_model(metrics_df, data_dir)
    )


def cluster_score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate customers by cluster and RFM score code."""
    metrics_df = tables.customer_metrics(spark, data_dir)
    model, scores_df = run_concurrently(
        spark,
        lambda: build_standard_model(metrics_df, data_dir),
        lambda: scoring.score(metrics_df),
    )
    return reports.score_crosstab(model.assign(scores_df))


def sales_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales in the invoice history by cluster type, month and product category."""
    lines_df = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir),
        [*customers.PURCHASE_INPUT_COLUMNS, "ProductCategory"],
    )
    metrics_df = materialize(
        rfm.rfm_metrics(customers.compute_purchase_features(lines_df), HISTORY_AS_OF),
        "customers",
    )
    return sales.sales_by_customer_group(
        lines_df,
        build_standard_model(metrics_df, data_dir).assign(metrics_df),
        "Cluster_Type",
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, size, percentage and inertia of each cluster in every centroid set."""
    return _select_cluster_descriptions(
        spark, data_dir, "Cluster_Type", "size", "percentage", "inertia"
    )


def cluster_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, z-scores, traits and persona of each cluster in every centroid set."""
    return _select_cluster_descriptions(
        spark, data_dir, "size", "percentage", *Z_SCORES, *TRAITS, "persona"
    )


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centroid in original units (days, invoices and currency), with its cluster size."""
    return _select_cluster_descriptions(spark, data_dir, *METRICS, "size")


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's type, persona and size; the type and persona may disagree."""
    return _select_cluster_descriptions(
        spark, data_dir, "Cluster_Type", "persona", "size"
    )


def cluster_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centroid's z-scores within its set, with its cluster size."""
    return _select_cluster_descriptions(spark, data_dir, *Z_SCORES, "size")


def cluster_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traits that distinguish each centroid within its set, with its cluster size."""
    return _select_cluster_descriptions(spark, data_dir, *TRAITS, "size")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each centroid set."""
    return centre_sets.compute_silhouette_scores(
        *_load_clustering_inputs(spark, data_dir)
    )


def _load_clustered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = tables.customer_metrics(spark, data_dir)
    return build_standard_model(metrics_df, data_dir).assign(metrics_df)


def _export_clusters(clustered_df: DataFrame) -> str:
    return customer_csv.write_clusters(
        clustered_df, create_scratch_dir(clustered_df.sparkSession, "clusters")
    )


def _round_trip_summary(clustered_df: DataFrame) -> DataFrame:
    spark = clustered_df.sparkSession
    summary_df = reports.cluster_summary(clustered_df)
    path = customer_csv.write_cluster_summary(
        summary_df, create_scratch_dir(spark, "summary")
    )
    return customer_csv.read_csv(spark, path, CLUSTER_SUMMARY)


def _load_clustering_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaling, DataFrame]:
    metrics_df = tables.customer_metrics(spark, data_dir)
    return (
        metrics_df,
        fit_scaling(metrics_df),
        tables.read_table(spark, data_dir, "segment_centres"),
    )


def _select_cluster_descriptions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    descriptions_df = centre_sets.describe_clusters(
        *_load_clustering_inputs(spark, data_dir)
    )
    return descriptions_df.selectExpr("centre_set", "Cluster", *columns)


ROBUST_SCALE_SQL = f"""
SELECT CustomerID, filled_recency AS Recency, filled_frequency AS Frequency, filled_monetary AS Monetary,
       scaled_recency, scaled_frequency, scaled_monetary
FROM ({sql.scaled(METRICS_SQL)})"""

IMPUTE_MEDIAN_SQL = (
    f"SELECT CustomerID, Recency, Frequency, Monetary FROM ({ROBUST_SCALE_SQL})"
)

MEMBERS_SQL = sql.with_nearest_centroid(METRICS_SQL, CENTRE_SET)

ASSIGN_CLUSTERS_SQL = (
    f"SELECT CustomerID, {', '.join([*METRICS, *CLUSTER_COLUMNS])} FROM ({MEMBERS_SQL})"
)

ATTACH_CLUSTER_PROFILE_SQL = (
    f"SELECT CustomerID, {', '.join(CLUSTER_COLUMNS)} FROM ({MEMBERS_SQL})"
)

SINK_CLUSTERS_CSV_SQL = f"""
SELECT {", ".join(f"{name}::{dtype} AS {name}" for name, dtype in {**CUSTOMER_METRICS, **CLUSTER_COLUMNS}.items())}
FROM customer_metrics JOIN ({ATTACH_CLUSTER_PROFILE_SQL}) USING (CustomerID)"""


def _summary_sql(members_sql: str) -> str:
    means_sql = ", ".join(
        f"{sql.rounded_mean(metric)} AS {metric}" for metric in METRICS
    )
    return f"SELECT Cluster, Cluster_Type, count(*) AS CustomerID, {means_sql} FROM ({members_sql}) GROUP BY ALL"


CLUSTER_SUMMARY_SQL = _summary_sql(MEMBERS_SQL)

SINK_CLUSTER_SUMMARY_CSV_SQL = _summary_sql(
    sql.with_nearest_centroid(RFM_METRICS_SQL, CENTRE_SET)
)

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT Cluster_Type, count(*) AS customer_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM ({MEMBERS_SQL}) GROUP BY Cluster_Type"""

CLUSTER_SIZES_SQL = f"""
SELECT centre_set, Cluster, c.Cluster_Type, count(CustomerID) AS size,
       100 * size / (SELECT count(*) FROM customer_metrics) AS percentage, coalesce(sum(squared_distance), 0) AS inertia
FROM ({sql.LABELED_CENTROIDS}) c LEFT JOIN ({sql.with_nearest_centroid(METRICS_SQL)}) USING (centre_set, Cluster)
GROUP BY centre_set, Cluster, c.Cluster_Type"""

CLUSTER_PERSONAS_SQL = f"""
WITH standardized AS (
    SELECT centre_set, Cluster, (c.r - mean_r) / nullif(stddev_samp(c.r) OVER w, 0) AS r,
           (c.f - mean_f) / nullif(stddev_samp(c.f) OVER w, 0) AS f,
           (c.m - mean_m) / nullif(stddev_samp(c.m) OVER w, 0) AS m
    FROM ({sql.LABELED_CENTROIDS}) c WINDOW w AS (PARTITION BY centre_set))
SELECT centre_set, Cluster, size, percentage, r AS z_recency, f AS z_frequency, m AS z_monetary,
       CASE WHEN r > 0.5 THEN 'less recent' WHEN r < -0.5 THEN 'recent' END AS recency_trait,
       CASE WHEN f > 0.5 THEN 'high' WHEN f < -0.5 THEN 'low' END AS frequency_trait,
       CASE WHEN m > 0.5 THEN 'high' WHEN m < -0.5 THEN 'low' END AS spend_trait,
       CASE WHEN r < -0.5 AND f > 0.5 AND m > 0.5 THEN 'Best Customers'
            WHEN r < 0 AND f > 0 AND m > 0 THEN 'Loyal Customers'
            WHEN r < -0.5 AND f < 0 AND m > 0 THEN 'Big Spenders'
            WHEN r > 0.5 AND f > 0 AND m > 0 THEN 'Lost Valuable Customers'
            WHEN r > 0.5 AND f < 0 AND m < 0 THEN 'Lost Customers'
            WHEN r < 0 AND f < 0 AND m < 0 THEN 'New/Low-Value Customers' END AS persona
FROM standardized JOIN ({CLUSTER_SIZES_SQL}) USING (centre_set, Cluster)"""

CLUSTER_ZSCORES_SQL = f"SELECT centre_set, Cluster, {', '.join(Z_SCORES)}, size FROM ({CLUSTER_PERSONAS_SQL})"

CLUSTER_TRAITS_SQL = f"SELECT centre_set, Cluster, {', '.join(TRAITS)}, size FROM ({CLUSTER_PERSONAS_SQL})"

LABEL_CLUSTERS_SQL = f"""
SELECT centre_set, Cluster, Cluster_Type, persona, size
FROM ({CLUSTER_PERSONAS_SQL}) JOIN ({sql.LABELED_CENTROIDS}) USING (centre_set, Cluster)"""

CLUSTER_CENTRES_SQL = f"""
WITH scaling AS (SELECT DISTINCT COLUMNS('^(iqr|median)_') FROM ({sql.scaled(METRICS_SQL)}))
SELECT centre_set, Cluster, (SELECT r * iqr_recency + median_recency FROM scaling) AS Recency,
       (SELECT f * iqr_frequency + median_frequency FROM scaling) AS Frequency,
       (SELECT m * iqr_monetary + median_monetary FROM scaling) AS Monetary, size
FROM ({sql.LABELED_CENTROIDS}) JOIN ({CLUSTER_SIZES_SQL}) USING (centre_set, Cluster)"""

SEGMENT_ACTIONS_SQL = f"""
WITH members AS MATERIALIZED (SELECT CustomerID, Cluster FROM ({MEMBERS_SQL})),
personas AS MATERIALIZED (SELECT Cluster, persona FROM ({CLUSTER_PERSONAS_SQL}) WHERE centre_set = '{CENTRE_SET}')
SELECT CustomerID, Cluster, persona,
       CASE persona {" ".join(f"WHEN '{persona}' THEN '{action}'" for persona, action in ACTIONS.items())} END AS action
FROM members JOIN personas USING (Cluster)"""

CLUSTER_HEATMAP_CELLS_SQL = (
    f"WITH members AS ({MEMBERS_SQL}), centres AS ({CLUSTER_CENTRES_SQL})"
    + " UNION ALL ".join(
        f"""
SELECT Cluster, '{metric}' AS feature, centres.{metric} AS value, count(members.{metric}) AS member_count,
       quantile_cont(members.{metric}::DOUBLE, 0.25) AS member_q1, median(members.{metric}::DOUBLE) AS member_median,
       quantile_cont(members.{metric}::DOUBLE, 0.75) AS member_q3
FROM centres LEFT JOIN members USING (Cluster) WHERE centres.centre_set = '{CENTRE_SET}' GROUP BY ALL"""
        for metric in METRICS
    )
)

SEGMENT_FEATURE_IMPORTANCE_SQL = f"WITH members AS ({MEMBERS_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{metric}' AS feature, var_pop(value) AS total_variance, var_pop(cluster_mean) AS between_variance,
       between_variance / nullif(total_variance, 0) AS importance
FROM (SELECT filled_{metric} AS value, avg(value) OVER (PARTITION BY Cluster) AS cluster_mean FROM members)"""
    for metric in METRICS
)

CLUSTER_SCORE_CROSSTAB_SQL = f"""
SELECT *, 100 * customer_count / sum(customer_count) OVER (PARTITION BY Cluster) AS percentage_of_cluster,
       100 * customer_count / sum(customer_count) OVER (PARTITION BY score_code) AS percentage_of_code
FROM (SELECT Cluster, Cluster_Type, coalesce(RFM_Score::VARCHAR, 'unscored') AS score_code, count(*) AS customer_count
      FROM ({MEMBERS_SQL}) JOIN ({SCORE_CUSTOMER_METRICS_SQL}) USING (CustomerID) GROUP BY ALL)"""

SALES_BY_CLUSTER_SQL = f"""
SELECT Cluster_Type, sales_month, ProductCategory, {MEASURES_SQL}
FROM ({MONTHLY_LINES_SQL}) JOIN ({sql.with_nearest_centroid(RFM_METRICS_SQL, CENTRE_SET)}) USING (CustomerID) GROUP BY ALL"""
