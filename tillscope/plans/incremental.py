"""Queries for stored tables that are built once and then updated incrementally."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import backfill
from tillscope.jobs.rescoring import merge_scores
from tillscope.jobs.weekly_loads import (
    CUSTOMER_FEATURES,
    MONTHLY_SALES,
    DerivedTable,
    InvoiceStore,
)
from tillscope.operators import cleaning, rfm, snapshots
from tillscope.plans import sql_fragments as sql
from tillscope.plans.cleaning import CLEAN_LINES_SQL, RAW_LINES_SQL
from tillscope.plans.defaults import FEED_AS_OF, HISTORY_AS_OF
from tillscope.plans.rfm import SCORED_CUSTOMERS_SQL
from tillscope.plans.sales import MONTHLY_MEASURES_SQL
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import INVOICE_LINE
from tillscope.sources import tables


def merge_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly batches into the deduplicated invoice history and return row counts per batch."""
    return _build_up_to_date_store(spark, data_dir).batch_counts()


def upsert_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer features after upserting all weekly batches."""
    return _build_up_to_date_store(spark, data_dir, CUSTOMER_FEATURES).table(
        CUSTOMER_FEATURES
    )


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly sales after merging all weekly batches."""
    return _build_up_to_date_store(spark, data_dir, MONTHLY_SALES).table(MONTHLY_SALES)


def rfm_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers on the combined history and feed, and return the changes to the stored RFM scores."""
    history_df = tables.invoice_lines(spark, data_dir)
    all_lines_df = history_df.union(
        tables.invoice_feed(spark, data_dir).selectExpr(*INVOICE_LINE)
    )
    old_scores_df, new_scores_df = run_concurrently(
        spark,
        lambda: rfm.rfm_scores(history_df, HISTORY_AS_OF),
        lambda: rfm.rfm_scores(all_lines_df, FEED_AS_OF),
    )
    scores_dir = create_scratch_dir(spark, "scores")
    merge_scores(old_scores_df, scores_dir)
    return merge_scores(new_scores_df, scores_dir)


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of each customer's RFM scores and return the stored history."""
    output_dir = create_scratch_dir(spark, "backfill")
    lines_df = cleaning.clean_lines(
        tables.invoice_lines(spark, data_dir), snapshots.SNAPSHOT_INPUT_COLUMNS
    )
    backfill.backfill_scores(lines_df, output_dir)
    return backfill.read_history(spark, output_dir)


def _build_up_to_date_store(
    spark: SparkSession, data_dir: str, *derived_tables: DerivedTable
) -> InvoiceStore:
    store = InvoiceStore(spark, create_scratch_dir(spark, "store"), derived_tables)
    store.load_history(tables.invoice_lines(spark, data_dir))
    store.merge_feed(tables.invoice_feed(spark, data_dir))
    return store


# Each distinct raw line with the batch it first appeared in; batch_no is null for lines already in the history.
_FIRST_SEEN_SQL = f"""
SELECT {sql.LINE_FIELDS}, IF(count(*) = count(batch_no), min(batch_no), NULL) AS batch_no
FROM ({sql.raw_lines("invoice_feed", ", batch_no")} UNION ALL BY NAME {RAW_LINES_SQL}) GROUP BY ALL"""

MERGE_INVOICE_FEED_SQL = f"""
WITH stored AS ({_FIRST_SEEN_SQL}),
counts AS (
    SELECT batch_no, count(*) AS rows_received,
           (SELECT count(*) FROM stored WHERE stored.batch_no = feed.batch_no) AS rows_inserted,
           (SELECT count(*) FROM stored WHERE coalesce(stored.batch_no <= feed.batch_no, true)) AS table_rows
    FROM invoice_feed feed GROUP BY batch_no)
SELECT batch_no, rows_received, rows_inserted, rows_received - rows_inserted AS rows_skipped, table_rows FROM counts"""

UPSERT_CUSTOMER_FEATURES_SQL = f"""
WITH stored AS ({sql.valid_lines(_FIRST_SEEN_SQL)})
SELECT * FROM ({sql.features("FROM stored")})
JOIN (SELECT CustomerID, max(batch_no) AS last_batch FROM stored GROUP BY CustomerID) USING (CustomerID)"""

REFRESH_MONTHLY_SALES_SQL = f"""
SELECT {MONTHLY_MEASURES_SQL}, max(batch_no) AS last_batch FROM ({sql.valid_lines(_FIRST_SEEN_SQL)}) GROUP BY ALL"""

_ALL_LINES_SQL = f"{RAW_LINES_SQL} UNION ALL {sql.raw_lines('invoice_feed')}"
_RESCORED_SQL = sql.scored_customers(sql.clean(_ALL_LINES_SQL), FEED_AS_OF)

RFM_REFRESH_CHANGES_SQL = f"""
SELECT CustomerID, earlier.RFM_Score AS old_score, later.RFM_Score AS new_score,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
            WHEN old_score = new_score THEN 'same' ELSE 'changed' END AS change_type
FROM ({SCORED_CUSTOMERS_SQL}) earlier FULL JOIN ({_RESCORED_SQL}) later USING (CustomerID)"""

RFM_MONTHLY_BACKFILL_SQL = sql.with_scores(
    f"""
WITH history AS ({CLEAN_LINES_SQL}),
months AS (
    SELECT DISTINCT strftime(InvoiceDate, '%Y-%m') AS snapshot_month,
           date_trunc('month', InvoiceDate)::TIMESTAMP + INTERVAL 1 MONTH AS as_of
    FROM history)
SELECT snapshot_month, CustomerID, {sql.days_between("max(InvoiceDate)", "as_of")} AS Recency,
       count(DISTINCT InvoiceNo) AS Frequency, {sql.money_sum("TotalAmount")} AS Monetary
FROM months JOIN history ON InvoiceDate < as_of GROUP BY snapshot_month, as_of, CustomerID""",
    "PARTITION BY snapshot_month",
)
