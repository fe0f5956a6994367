"""Shared helpers for streaming sources, state store configuration and query lifecycle."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.runtime.skew import get_parallelism
from tillscope.schemas import Schema, to_ddl
from tillscope.sources.keyed_table import KeyedTable

# Keyword arguments for `DataStreamWriter.trigger`. Pass {"processingTime": "1 minute"} to keep the query running.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STREAM_DEFAULTS = {
    # A line can be redelivered after any delay, so state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_parquet(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    max_bytes_per_trigger: int = 1 << 34,
) -> DataFrame:
    """Stream new Parquet files from a directory in micro-batches of bounded size."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(input_dir)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, output_path: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing to `<output_path>_checkpoint`."""
    with _with_default_settings(
        spark,
        {
            **_STREAM_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        },
    ):
        return (
            writer.option("checkpointLocation", f"{output_path}_checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_append_query(
    stream_df: DataFrame, path: str, trigger: Trigger, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return start(stream_df.sparkSession, writer, path, trigger)


def start_upsert_query(
    stream_df: DataFrame, table: KeyedTable, trigger: Trigger
) -> StreamingQuery:
    """Upsert each micro-batch's changed rows, using the batch ID as the table version."""
    return start(
        table.spark,
        stream_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.path,
        trigger,
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the user has not configured. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
