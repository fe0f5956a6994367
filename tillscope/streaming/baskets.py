"""Aggregate invoice lines into baskets across micro-batches. Invoices accept new lines indefinitely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.sql import named
from tillscope.runtime.scratch import cached
from tillscope.sources.keyed_table import KeyedTable
from tillscope.streaming.once import valid_lines_with_id
from tillscope.streaming.queries import AVAILABLE_NOW, Trigger, start

# Co-locate invoices whose numbers differ only in the last three characters. Invoice numbers are sequential,
# so a small micro-batch affects few partitions and the rest are pruned. Each affected partition adds a
# directory to write, list and read, so the partition count must not grow with the number of invoices.
_INVOICE_PARTITION_EXPR = "pmod(xxhash64(left(InvoiceNo, length(InvoiceNo) - 3)), 32)"


def track_baskets(
    feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert the basket for every invoice affected by a micro-batch.

    A duplicate received earlier but processed later lowers its line's arrival time, and may also
    lower the invoice's latest arrival time. A running maximum cannot decrease, so the state holds each
    line's earliest arrival and affected invoices are re-aggregated from their stored lines.
    """
    arrivals_df = (
        valid_lines_with_id(feed)
        .groupBy("InvoiceNo", "line_id", "StockCode", "Quantity", "TotalAmount")
        .agg(*named(arrival="min(received_at)"))
    )

    def upsert_baskets(batch_df: DataFrame, batch_id: int) -> None:
        lines_table = KeyedTable(
            batch_df.sparkSession,
            f"{output_dir}/basket_lines",
            ["InvoiceNo", "line_id"],
            _INVOICE_PARTITION_EXPR,
        )
        with cached(batch_df):
            lines_table.upsert(batch_df, batch_id)
            baskets_df = _aggregate_baskets(lines_table.lookup(batch_df, ["InvoiceNo"]))
            _basket_table(batch_df.sparkSession, output_dir).upsert(
                baskets_df, batch_id
            )

    writer = arrivals_df.writeStream.outputMode("update").foreachBatch(upsert_baskets)
    return [start(feed.sparkSession, writer, f"{output_dir}/baskets", trigger)]


def read_baskets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the basket table."""
    return _basket_table(spark, output_dir).read()


def _aggregate_baskets(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("InvoiceNo").agg(
        *named(
            line_count="count(*)",
            ItemsPerTransaction="sum(Quantity)",
            UniqueItemsPerTransaction="count(DISTINCT StockCode)",
            invoice_total="sum(TotalAmount)",
            first_received="min(arrival)",
            last_received="max(arrival)",
        )
    )


def _basket_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/baskets", ["InvoiceNo"], _INVOICE_PARTITION_EXPR
    )
