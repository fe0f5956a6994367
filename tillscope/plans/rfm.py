"""Queries for customer RFM scores, score summaries and score-based segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.audiences import publish_audiences
from tillscope.operators import (
    cleaning,
    customers,
    dashboard,
    rfm,
    scoring,
    segments,
    snapshots,
)
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_LINES_SQL
from tillscope.plans.defaults import (
    HISTORY_AS_OF,
    MIGRATION_END,
    MIGRATION_START,
    ORDERS_AS_OF,
)
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import METRICS, SCORES
from tillscope.sources import tables


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Score each customer in the invoice history from 1 (best) to 4 on recency, frequency and monetary value."""
    return rfm.rfm_scores(tables.invoice_lines(spark, data_dir), as_of)


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's R, F and M scores and the combined RFM code."""
    return rfm_scores(spark, data_dir).select("CustomerID", *SCORES)


def rfm_dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-customer metrics and scores plotted on the dashboard."""
    return dashboard.rfm_data(rfm_scores(spark, data_dir))


def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer relative to other customers with the same primary country."""
    metrics = rfm.compute_rfm_from_raw(
        tables.invoice_lines(spark, data_dir), HISTORY_AS_OF
    )
    return scoring.score_within(metrics, "Country").select(
        "CustomerID", "Country", *METRICS, *SCORES
    )


def rfm_from_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from the warehouse order tables instead of an invoice export."""
    orders, customer, nation = (
        tables.read_table(spark, data_dir, name)
        for name in ("orders", "customer", "nation")
    )
    return rfm.rfm_from_orders(orders, customer, nation, ORDERS_AS_OF)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and the mean, minimum and maximum of each RFM metric."""
    lines = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir), customers.PURCHASE_INPUT_COLUMNS
    )
    return rfm.rfm_summary(
        rfm.rfm_metrics(customers.compute_purchase_features(lines), HISTORY_AS_OF)
    )


def score_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers grouped by each pair of RFM scores."""
    return segments.score_pair_summary(rfm_scores(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five standard RFM segments."""
    return segments.segment_summary(rfm_scores(spark, data_dir))


def apply_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments using `segment_rules`, publish the audience lists and return the assignments."""
    rules = tables.read_table(spark, data_dir, "segment_rules")
    return publish_audiences(
        rfm_scores(spark, data_dir), rules, create_scratch_dir(spark, "campaigns")
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer segment transitions over six months, with the spend during that period."""
    lines = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir), snapshots.SNAPSHOT_INPUT_COLUMNS
    )
    rules = tables.read_table(spark, data_dir, "segment_rules")
    return snapshots.segment_migration(lines, rules, MIGRATION_START, MIGRATION_END)


SCORED_CUSTOMERS_SQL = sql.scored_customers(CLEAN_LINES_SQL, HISTORY_AS_OF)

RFM_SCORES_SQL = f"SELECT {', '.join(rfm.RFM_COLUMNS)} FROM ({SCORED_CUSTOMERS_SQL})"

RFM_CODE_SQL = f"SELECT CustomerID, {sql.SCORE_FIELDS} FROM ({SCORED_CUSTOMERS_SQL})"

RFM_DASHBOARD_ROWS_SQL = (
    f"SELECT {', '.join(dashboard.RFM_DATA_SCHEMA)} FROM ({SCORED_CUSTOMERS_SQL})"
)

RFM_SCORES_BY_COUNTRY_SQL = sql.with_scores(
    f"SELECT CustomerID, Country, Recency, Frequency, Monetary FROM ({SCORED_CUSTOMERS_SQL})",
    "PARTITION BY Country",
)

RFM_FROM_ORDER_TABLES_SQL = sql.with_scores(f"""
SELECT o_custkey AS CustomerID, coalesce(n_name, 'Unknown') AS Country,
       {sql.days_between("max(o_orderdate)", ORDERS_AS_OF)} AS Recency, count(*) AS Frequency,
       {sql.money_sum("o_totalprice")} AS Monetary
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice > 0 AND isfinite(o_totalprice)
GROUP BY o_custkey, n_name""")

RFM_SUMMARY_SQL = f"WITH customers AS ({SCORED_CUSTOMERS_SQL}) " + " UNION ALL ".join(
    f"""
SELECT '{metric}' AS metric, {sql.rounded_mean(metric)} AS mean_value, {sql.rounded(f"min({metric})")} AS min_value,
       {sql.rounded(f"max({metric})")} AS max_value, count(*) AS customer_count
FROM customers""" for metric in METRICS
)

_GROUP_MEASURES_SQL = f"""count(*) AS customer_count,
    {sql.rounded_mean("Recency")} AS recency_mean, min(Recency) AS recency_min, max(Recency) AS recency_max,
    {sql.rounded_mean("Frequency")} AS frequency_mean, min(Frequency) AS frequency_min,
    max(Frequency) AS frequency_max, {sql.rounded_mean("Monetary")} AS monetary_mean,
    {sql.rounded("min(Monetary)")} AS monetary_min, {sql.rounded("max(Monetary)")} AS monetary_max"""

SCORE_PAIR_SUMMARY_SQL = f"WITH customers AS ({SCORED_CUSTOMERS_SQL}) " + " UNION ALL ".join(
    f"""
SELECT '{first}{second}' AS pair, 'Group_' || {first}_score || '_' || {second}_score AS group_name, {_GROUP_MEASURES_SQL}
FROM customers GROUP BY group_name""" for first, second in segments.SCORE_PAIRS
)

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT CASE R_score WHEN 4 THEN IF(M_score = 4, 'Champions', 'Loyal Customers')
                    WHEN 3 THEN IF(M_score = 4, 'At Risk Customers', 'Cannot Lose Them')
                    ELSE 'Lost Customers' END AS RFM_Segment, {_GROUP_MEASURES_SQL}
FROM ({SCORED_CUSTOMERS_SQL}) GROUP BY RFM_Segment"""

APPLY_SEGMENT_RULES_SQL = f"""
SELECT CustomerID, RFM_Score, Monetary, rule_no, segment_name FROM ({sql.with_segment(SCORED_CUSTOMERS_SQL)})"""


def _segments_at_sql(as_of: datetime) -> str:
    return sql.with_segment(
        sql.scored_customers(
            f"FROM history WHERE InvoiceDate < TIMESTAMP '{as_of}'", as_of
        )
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH history AS ({CLEAN_LINES_SQL}),
spent AS (
    SELECT CustomerID, sum(TotalAmount) AS amount FROM history
    WHERE InvoiceDate >= TIMESTAMP '{MIGRATION_START}' AND InvoiceDate < TIMESTAMP '{MIGRATION_END}'
    GROUP BY CustomerID),
moves AS (
    SELECT coalesce(earlier.segment_name, 'Not Yet Customer') AS from_segment, later.segment_name AS to_segment,
           count(*) AS customer_count, coalesce(sum(amount), 0) AS spend_between
    FROM ({_segments_at_sql(MIGRATION_END)}) later
    LEFT JOIN ({_segments_at_sql(MIGRATION_START)}) earlier USING (CustomerID)
    LEFT JOIN spent USING (CustomerID)
    GROUP BY ALL)
SELECT from_segment, to_segment, customer_count,
       100 * customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS percentage, spend_between
FROM moves"""
