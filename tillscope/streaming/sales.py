"""Streaming sales metrics by customer, country and hour. All distinct counts are exact."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.dates import hour_start, parse_invoice_date, whole_days_between
from tillscope.functions.sql import timestamp
from tillscope.operators.dashboard import COUNTRY_SCHEMA
from tillscope.operators.rollups import Rollup
from tillscope.runtime.filesystem import read_document, require_path, write_document
from tillscope.runtime.scratch import cached
from tillscope.schemas import to_ddl
from tillscope.sources.keyed_table import KeyedTable, customer_partition_expr
from tillscope.streaming.once import aggregate_facts, build_line_facts, running_rollup
from tillscope.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    start_append_query,
    start,
    start_upsert_query,
)

_CUSTOMER_ROLLUP = Rollup(
    keys={"CustomerID": "CustomerID"},
    totals={
        "Monetary": ("sum", "TotalAmount"),
        "FirstPurchaseDate": ("min", "InvoiceDate"),
        "LastPurchaseDate": ("max", "InvoiceDate"),
    },
    distinct={"Frequency": "InvoiceNo"},
)
_COUNTRY_ROLLUP = Rollup(
    keys={"country": "Country"},
    totals={"transaction_count": ("sum", "1L"), "total_sales": ("sum", "TotalAmount")},
    distinct={"customer_count": "CustomerID"},
)
_HOURLY_ROLLUP = Rollup(
    keys={"hour_start": hour_start("InvoiceDate")},
    totals={"Number_of_Records": ("sum", "1L"), "Sales": ("sum", "TotalAmount")},
    distinct={"Unique_Customers": "CustomerID"},
)


def track_customers(
    feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert each customer's invoice count, spend, and first and last purchase dates as lines arrive."""
    metrics_df = running_rollup(
        build_line_facts(feed, _CUSTOMER_ROLLUP), _CUSTOMER_ROLLUP
    )
    return [
        start_upsert_query(
            metrics_df, _customer_table(feed.sparkSession, output_dir), trigger
        )
    ]


def read_customer_metrics(
    spark: SparkSession, output_dir: str, as_of: datetime
) -> DataFrame:
    """Read the current customer metrics. Recency is computed on read because it changes even without new data."""
    recency_expr = (
        f"{whole_days_between('LastPurchaseDate', timestamp(as_of))} AS Recency"
    )
    metrics_df = _customer_table(spark, output_dir).read()
    return metrics_df.selectExpr(
        "CustomerID", recency_expr, "Frequency", *_CUSTOMER_ROLLUP.totals
    )


def track_countries(
    feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Publish a full JSON snapshot of the country metrics after every micro-batch.

    Writes alternate between two directories; `country_data.json` points to the complete one, so reads are never partial.
    """
    path = f"{output_dir}/country_data"
    metrics_df = running_rollup(
        build_line_facts(feed, _COUNTRY_ROLLUP), _COUNTRY_ROLLUP
    ).selectExpr(*COUNTRY_SCHEMA)

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        pointer_a = {"folder": "country_data/a"}
        pointer_b = {"folder": "country_data/b"}
        next_pointer = (
            pointer_b
            if read_document(spark, f"{path}.json") == pointer_a
            else pointer_a
        )
        batch_df.write.json(f"{output_dir}/{next_pointer['folder']}", mode="overwrite")
        write_document(spark, f"{path}.json", next_pointer)

    return [
        start(
            feed.sparkSession,
            metrics_df.writeStream.outputMode("complete").foreachBatch(
                publish_snapshot
            ),
            path,
            trigger,
        )
    ]


def read_country_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the most recently published country metrics."""
    pointer_path = f"{output_dir}/country_data.json"
    require_path(spark, pointer_path)
    return spark.read.json(
        f"{output_dir}/{read_document(spark, pointer_path)['folder']}",
        to_ddl(COUNTRY_SCHEMA),
    )


def track_hours(
    feed: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    allowed_lateness: timedelta = timedelta(hours=48),
) -> list[StreamingQuery]:
    """Update hourly sales from on-time rows, and append late rows to `late_rows`.

    Lateness is computed per row as received_at minus InvoiceDate, so it is independent of
    micro-batch boundaries. The query is stateless and needs no watermark: hourly facts are stored
    partitioned by day, and each micro-batch recomputes the affected hours from only those
    partitions. On-time rows are therefore counted no matter how far out of order they are processed.
    """
    lateness_expr = f"received_at - {parse_invoice_date('InvoiceDate')}"
    is_late = f"{lateness_expr} > INTERVAL {allowed_lateness // timedelta(microseconds=1)} MICROSECONDS"
    facts_df = build_line_facts(feed.filter(f"NOT ({is_late})"), _HOURLY_ROLLUP)

    def upsert_hourly_sales(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        facts_table = KeyedTable(
            spark,
            f"{output_dir}/hourly_facts",
            _HOURLY_ROLLUP.identity,
            "unix_date(date(hour_start))",
        )
        with cached(batch_df.distinct()) as distinct_df:
            facts_table.upsert(distinct_df, batch_id)
            hourly_df = aggregate_facts(
                facts_table.lookup(distinct_df, ["hour_start"], before=batch_id + 1),
                _HOURLY_ROLLUP,
            )
            _hourly_table(spark, output_dir).upsert(hourly_df, batch_id)

    return [
        start(
            feed.sparkSession,
            facts_df.writeStream.foreachBatch(upsert_hourly_sales),
            f"{output_dir}/hourly_sales",
            trigger,
        ),
        start_append_query(feed.filter(is_late), f"{output_dir}/late_rows", trigger),
    ]


def read_hourly_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current hourly sales, including hours that may still receive data."""
    return _hourly_table(spark, output_dir).read()


def _customer_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/customers", ["CustomerID"], customer_partition_expr()
    )


def _hourly_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/hourly_sales", ["hour_start"], "year(hour_start)"
    )
