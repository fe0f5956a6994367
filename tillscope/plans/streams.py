"""Streaming jobs replayed over the retail tables. Each returns its output after the final batch."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.dates import epoch_seconds
from tillscope.operators import cleaning, outliers
from tillscope.operators.clustering.model import ClusterModel
from tillscope.plans import sql_fragments as sql
from tillscope.plans.clusters import MEMBERS_SQL, build_standard_model
from tillscope.plans.defaults import FEED_AS_OF
from tillscope.plans.exports import SCAN_TRANSACTIONS_CSV_SQL
from tillscope.plans.outliers import FENCES_SQL, OUTLIER_REASON_SQL
from tillscope.plans.sales import COUNTRY_MEASURES_SQL, MEASURES_SQL
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import METRICS
from tillscope.sources import deliveries, tables
from tillscope.streaming import baskets, clusters, lines, sales
from tillscope.streaming.queries import await_queries
from tillscope.streaming.replay import DEFAULT_NUM_BATCHES, split_into_batches, replay


def stream_invoice_files(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Ingest valid invoice lines exactly once from CSV files arriving in a landing directory."""
    landing_dir = create_scratch_dir(spark, "landing")
    output_dir = create_scratch_dir(spark, "stream")
    for batch_df in split_into_batches(
        tables.invoice_files(spark, data_dir), "file_id", num_batches
    ):
        deliveries.unpack_deliveries(batch_df, landing_dir)
        await_queries(lines.ingest_exports(spark, landing_dir, output_dir))
    return lines.read_ingested(spark, output_dir)


def stream_clean_lines(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the feed's valid lines, flagging outliers with fences computed from historical data."""
    fences = outliers.compute_exact_fences(
        cleaning.prepare_outlier_price_points(tables.invoice_lines(spark, data_dir))
    )
    output_dir = create_scratch_dir(spark, "stream")
    replay(
        _load_feed_batches(spark, data_dir, num_batches),
        lambda feed: lines.flag_outliers(feed, fences, output_dir),
    )
    return lines.read_flagged(spark, output_dir)


def stream_customer_metrics(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally compute each customer's recency, frequency and monetary value from the feed."""
    output_dir = create_scratch_dir(spark, "stream")
    replay(
        _load_feed_batches(spark, data_dir, num_batches),
        lambda feed: sales.track_customers(feed, output_dir),
    )
    return sales.read_customer_metrics(spark, output_dir, FEED_AS_OF)


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Aggregate hourly sales from feed rows that arrive at most 48 hours late."""
    output_dir = create_scratch_dir(spark, "stream")
    replay(
        _load_feed_batches(spark, data_dir, num_batches),
        lambda feed: sales.track_hours(feed, output_dir),
    )
    return sales.read_hourly_sales(spark, output_dir)


def stream_sales_by_country(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally compute the dashboard's per-country metrics from the feed."""
    output_dir = create_scratch_dir(spark, "stream")
    replay(
        _load_feed_batches(spark, data_dir, num_batches),
        lambda feed: sales.track_countries(feed, output_dir),
    )
    return sales.read_country_metrics(spark, output_dir)


def stream_invoice_baskets(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Aggregate feed lines that arrive at different times into one basket per invoice."""
    output_dir = create_scratch_dir(spark, "stream")
    replay(
        _load_feed_batches(spark, data_dir, num_batches),
        lambda feed: baskets.track_baskets(feed, output_dir),
    )
    return baskets.read_baskets(spark, output_dir)


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Assign each incoming customer to a cluster using the frozen standard model."""
    output_dir = create_scratch_dir(spark, "stream")
    model, batches = _load_model_and_batches(spark, data_dir, num_batches)
    replay(
        batches,
        lambda customers: clusters.start_cluster_assignment(
            customers, model, output_dir
        ),
    )
    return clusters.read_assignments(spark, output_dir)


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, num_batches: int = 3, half_life: float = 50_000
) -> DataFrame:
    """Update the standard model's centroids from incoming customers, decaying the weight of older data."""
    output_dir = create_scratch_dir(spark, "stream")
    model, batches = _load_model_and_batches(spark, data_dir, num_batches)
    replay(
        batches,
        lambda customers: clusters.start_centroid_updates(
            customers, model, output_dir, half_life
        ),
    )
    return clusters.read_centroids(spark, output_dir)


def _load_feed_batches(
    spark: SparkSession, data_dir: str, num_batches: int
) -> list[DataFrame]:
    return split_into_batches(
        tables.invoice_feed(spark, data_dir), epoch_seconds("received_at"), num_batches
    )


def _load_model_and_batches(
    spark: SparkSession, data_dir: str, num_batches: int
) -> tuple[ClusterModel, list[DataFrame]]:
    metrics = tables.customer_metrics(spark, data_dir).selectExpr(
        "CustomerID", *METRICS
    )
    return build_standard_model(metrics, data_dir), split_into_batches(
        metrics, "hash(CustomerID)", num_batches
    )


_VALID_FEED_SQL = sql.valid_lines(sql.raw_lines("invoice_feed"))

STREAM_INVOICE_FILES_SQL = sql.valid_lines(
    sql.raw_lines(f"({SCAN_TRANSACTIONS_CSV_SQL})")
)

STREAM_CLEAN_LINES_SQL = f"""
WITH fences AS ({FENCES_SQL})
SELECT * EXCLUDE (ProductCategory), coalesce({OUTLIER_REASON_SQL}, 'kept') AS status FROM ({_VALID_FEED_SQL})"""

STREAM_CUSTOMER_METRICS_SQL = f"""
SELECT CustomerID, {sql.days_between("max(InvoiceDate)", FEED_AS_OF)} AS Recency,
       count(DISTINCT InvoiceNo) AS Frequency, sum(TotalAmount) AS Monetary,
       min(InvoiceDate) AS FirstPurchaseDate, max(InvoiceDate) AS LastPurchaseDate
FROM ({_VALID_FEED_SQL}) GROUP BY CustomerID"""

_ON_TIME_SQL = f"{sql.raw_lines('invoice_feed')} WHERE received_at <= {sql.PARSED_DATE} + INTERVAL 48 HOUR"

STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', InvoiceDate) AS hour_start, {MEASURES_SQL} FROM ({sql.valid_lines(_ON_TIME_SQL)}) GROUP BY ALL"""

STREAM_SALES_BY_COUNTRY_SQL = (
    f"SELECT {COUNTRY_MEASURES_SQL} FROM ({_VALID_FEED_SQL}) GROUP BY ALL"
)

_FIRST_ARRIVALS_SQL = (
    f"{sql.raw_lines('invoice_feed', ', min(received_at) AS arrival')} GROUP BY ALL"
)

STREAM_INVOICE_BASKETS_SQL = f"""
SELECT InvoiceNo, count(*) AS line_count, sum(Quantity)::BIGINT AS ItemsPerTransaction,
       count(DISTINCT StockCode) AS UniqueItemsPerTransaction, sum(TotalAmount) AS invoice_total,
       min(arrival) AS first_received, max(arrival) AS last_received
FROM ({sql.valid_lines(_FIRST_ARRIVALS_SQL)}) GROUP BY InvoiceNo"""

STREAM_ASSIGN_CLUSTERS_SQL = f"""
SELECT CustomerID, Cluster, Cluster_Type, sqrt(squared_distance) AS distance,
       Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL AS imputed
FROM ({MEMBERS_SQL})"""
