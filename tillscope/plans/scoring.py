"""Queries that score a precomputed customer metrics table with missing values and many ties."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import rfm, scoring
from tillscope.plans import sql_fragments as sql
from tillscope.schemas import METRICS, SCORES
from tillscope.sources.tables import customer_metrics


def score_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by quartile, falling back to equal-width bins when quartile edges are not distinct."""
    return scoring.score(customer_metrics(spark, data_dir)).select(
        "CustomerID", *SCORES
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quartiles; at most 1 in 10,000 per edge can differ from exact scoring."""
    return scoring.score_approximately(customer_metrics(spark, data_dir)).select(
        "CustomerID", *SCORES
    )


def quartile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by quartile, even when duplicate edges leave a score unused."""
    return scoring.score(customer_metrics(spark, data_dir), "quartile").select(
        "CustomerID", *SCORES
    )


def equal_width_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using four equal-width bins between each metric's minimum and maximum."""
    return scoring.score(customer_metrics(spark, data_dir), "equal_width").select(
        "CustomerID", *SCORES
    )


def adaptive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and value range for each metric and score."""
    return scoring.score_ranges(scoring.score(customer_metrics(spark, data_dir)))


def score_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score bin edges and binning method for each metric."""
    return scoring.score_edges(customer_metrics(spark, data_dir))


def rfm_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 16-bin histogram of each metric for the distribution charts."""
    return rfm.rfm_distributions(customer_metrics(spark, data_dir))


METRICS_SQL = """
SELECT customerid AS CustomerID, recency AS Recency, frequency AS Frequency, monetary AS Monetary
FROM customer_metrics"""

_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, {sql.finite(metric)}::DOUBLE AS value FROM customer_metrics"
    for metric in METRICS
)

SCORE_CUSTOMER_METRICS_SQL = (
    f"SELECT CustomerID, {sql.SCORE_FIELDS} FROM ({sql.with_scores(METRICS_SQL)})"
)

QUARTILE_SCORE_SQL = f"SELECT CustomerID, {sql.SCORE_FIELDS} FROM ({sql.with_scores(METRICS_SQL, use_quartiles='true')})"

EQUAL_WIDTH_SCORE_SQL = f"SELECT CustomerID, {sql.SCORE_FIELDS} FROM ({sql.with_scores(METRICS_SQL, use_quartiles='false')})"

ADAPTIVE_SCORE_SQL = f"WITH scores AS ({sql.with_scores(METRICS_SQL)}) " + " UNION ALL ".join(
    f"""
SELECT '{metric}' AS metric, {score} AS score, count(*) AS customer_count,
       min({metric})::DOUBLE AS min_value, max({metric})::DOUBLE AS max_value
FROM scores WHERE {score} IS NOT NULL GROUP BY {score}"""
    for metric, score in zip(METRICS, SCORES)
)

SCORE_EDGES_SQL = f"""
WITH quantiles AS (
    SELECT metric, count(value) AS value_count, quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]) AS q
    FROM unnest({list(METRICS)}) AS metrics(metric) LEFT JOIN ({_VALUES_SQL}) USING (metric) GROUP BY metric)
SELECT metric, value_count, IF(value_count > 0, IF(list_unique(q) = 5, 'quartile', 'equal_width'), NULL) AS method,
       edges[1] AS edge_0, edges[2] AS edge_1, edges[3] AS edge_2, edges[4] AS edge_3, edges[5] AS edge_4
FROM (SELECT *, {sql.edges("q")} AS edges FROM quantiles)"""

RFM_DISTRIBUTIONS_SQL = f"""
WITH ranges AS (
    SELECT metric, min(value) AS low, max(value) AS high, list(value) AS held
    FROM ({_VALUES_SQL}) WHERE value IS NOT NULL GROUP BY metric),
bins AS (
    SELECT metric, held, bin_no::INT AS bin_no, low + (bin_no - 1) * (high - low) / 16 AS lower_edge,
           low + bin_no * (high - low) / 16 AS upper_edge
    FROM (SELECT *, unnest(range(1, 17)) AS bin_no FROM ranges))
SELECT metric, bin_no, lower_edge, upper_edge,
       len([v FOR v IN held IF (bin_no = 1 OR v > lower_edge) AND (bin_no = 16 OR v <= upper_edge)]) AS customer_count,
       100 * customer_count / len(held) AS percentage
FROM bins"""
