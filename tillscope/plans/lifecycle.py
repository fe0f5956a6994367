"""Customer lifecycle queries: retention, cancellations, cluster transitions and drift from the baseline."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.cluster_history import ClusterHistory
from tillscope.operators import cancellations, cleaning, cohorts
from tillscope.operators.drift import compute_drift_by_batch
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_LINES_SQL
from tillscope.plans.clusters import build_standard_model
from tillscope.plans.defaults import CENTRE_SET, METRICS_MEASURED_AT
from tillscope.plans.scoring import METRICS_SQL
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import METRICS
from tillscope.sources import tables


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, reactivations and spend by monthly cohort and months since first purchase."""
    return cohorts.cohort_retention(
        cleaning.clean_lines(tables.invoice_lines(spark, data_dir), ["CustomerID"])
    )


def net_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and invoice count after netting cancellations against the sales they reverse."""
    return cancellations.net_cancellations(tables.invoice_lines(spark, data_dir))


def cluster_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all weekly batches and return the stored SCD Type 2 history of each customer's standard cluster."""
    history = ClusterHistory(spark, create_scratch_dir(spark, "history"))
    metrics_df = tables.customer_metrics(spark, data_dir)
    history.start(
        metrics_df, build_standard_model(metrics_df, data_dir), METRICS_MEASURED_AT
    )
    history.apply_updates(tables.customer_updates(spark, data_dir))
    return history.read()


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly batch's drift (PSI) from the baseline, per metric and for the standard cluster assignment."""
    baseline_df = tables.customer_metrics(spark, data_dir)
    updates_df = (
        tables.customer_updates(spark, data_dir)
        .select("update_id", "batch_no", *METRICS)
        .distinct()
    )
    return compute_drift_by_batch(
        baseline_df, updates_df, build_standard_model(baseline_df, data_dir)
    )


COHORT_RETENTION_SQL = f"""
WITH bought AS (
    SELECT CustomerID, date_trunc('month', InvoiceDate)::DATE AS month, sum(TotalAmount) AS amount
    FROM ({CLEAN_LINES_SQL}) GROUP BY ALL),
followed AS (
    SELECT CustomerID, cohort,
           unnest(generate_series(cohort, (SELECT max(month) FROM bought), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT CustomerID, min(month) AS cohort FROM bought GROUP BY ALL)),
paired AS (
    SELECT *, lag(amount) OVER (PARTITION BY CustomerID ORDER BY month) AS amount_before
    FROM followed LEFT JOIN bought USING (CustomerID, month)),
cells AS (
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month)::INT AS months_since,
           count(*) AS cohort_size, count(amount) AS active_customers,
           count(amount) FILTER (month > cohort AND amount_before IS NULL) AS reactivated_customers,
           100 * count(amount) / count(*) AS retention_percentage, coalesce(sum(amount), 0) AS Sales
    FROM paired GROUP BY cohort, month)
SELECT *, sum(Sales) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS spend_per_customer
FROM cells"""


def _with_frozen_cluster_sql(records_sql: str) -> str:
    squared_distance_sql = " + ".join(
        f"((coalesce({sql.finite(metric)}, fill_{metric}) - median_{metric}) / iqr_{metric} - {metric[0]}) ^ 2"
        for metric in map(str.lower, METRICS)
    )
    fill_values_sql = ", ".join(
        f"median({metric}::DOUBLE) AS fill_{metric}" for metric in METRICS
    )
    return f"""
    WITH frozen AS (SELECT COLUMNS('^(iqr|median)_'), {fill_values_sql} FROM ({sql.scaled(METRICS_SQL)}) GROUP BY ALL)
    SELECT given.*, Cluster, Cluster_Type FROM (SELECT *, row_number() OVER () AS record_no FROM ({records_sql})) given
    JOIN ({sql.LABELED_CENTROIDS}) ON centre_set = '{CENTRE_SET}' JOIN frozen ON true
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY {squared_distance_sql}, Cluster) = 1"""


_COUNTED_RECORDS_SQL = f"""
FROM (SELECT *, TIMESTAMP '{METRICS_MEASURED_AT}' AS measured_at FROM customer_metrics
      UNION ALL BY NAME FROM customer_updates)
WHERE customerid IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid, measured_at ORDER BY update_id DESC NULLS LAST) = 1"""

CLUSTER_HISTORY_JOB_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY measured_at)
              - row_number() OVER (PARTITION BY customerid, Cluster ORDER BY measured_at) AS others_before
    FROM ({_with_frozen_cluster_sql(_COUNTED_RECORDS_SQL)})),
runs AS (
    SELECT customerid, Cluster, Cluster_Type, others_before, min(measured_at) AS valid_from, count(*) AS record_count
    FROM numbered GROUP BY ALL)
SELECT customerid AS CustomerID, valid_from, lead(valid_from) OVER w AS valid_to, Cluster, Cluster_Type,
       lag(Cluster) OVER w AS previous_cluster, record_count
FROM runs WINDOW w AS (PARTITION BY customerid ORDER BY valid_from)"""


def _metric_bins_sql(metric: str) -> str:
    quantiles_sql = f"SELECT quantile_cont({sql.finite(metric)}::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) FROM customer_metrics"
    return f"""
    SELECT batch_no, '{metric}' AS feature, range(5) AS classes,
           CASE WHEN {sql.finite(metric)} IS NULL THEN 0 WHEN q[1] = q[5] THEN 2
                ELSE 1 + len([edge FOR edge IN ({sql.edges("q")})[2:4] IF edge < {metric}]) END AS class
    FROM (SELECT *, ({quantiles_sql}) AS q FROM records)"""


_BATCHES_AND_BASE_SQL = (
    "SELECT DISTINCT * FROM customer_updates UNION ALL BY NAME FROM customer_metrics"
)

SEGMENT_DRIFT_SQL = f"""
WITH records AS ({_with_frozen_cluster_sql(_BATCHES_AND_BASE_SQL)}),
classified AS (
    {" UNION ALL ".join(map(_metric_bins_sql, METRICS))} UNION ALL
    SELECT batch_no, 'Cluster',
           (SELECT list(cluster_no) FROM segment_centres WHERE centre_set = '{CENTRE_SET}'), Cluster
    FROM records),
shares AS (
    SELECT batch_no, feature, listed, count(*) AS record_count,
           (count(*) FILTER (class = listed) + 0.5) / (count(*) + 0.5 * max(len(classes))) AS share
    FROM (SELECT *, unnest(classes) AS listed FROM classified) GROUP BY ALL)
SELECT later.batch_no, feature, later.record_count,
       sum((later.share - base.share) * ln(later.share / base.share)) AS drift_index
FROM shares later JOIN shares base USING (feature, listed)
WHERE later.batch_no IS NOT NULL AND base.batch_no IS NULL GROUP BY ALL"""
