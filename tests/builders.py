"""Builders for small test DataFrames. All invoices, customers and countries are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cleaning
from tillscope.operators.clustering.scaling import MetricScale, Scaling
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import FEED_MESSAGE, INVOICE_LINE, METRICS, Schema, to_ddl

HEADER = ",".join(INVOICE_LINE)
IDENTITY_SCALING = Scaling(
    tuple(MetricScale(metric, 0.0, 0.0, 1.0) for metric in METRICS)
)


def line(**overrides: Any) -> dict[str, Any]:
    """Build a raw invoice line from valid defaults and the given overrides."""
    defaults = ["100", "A", "mug", 1, "3/7/2024 9:05", 1.0, "1", "Lorsk"]
    return dict(zip(INVOICE_LINE, defaults)) | overrides


def make_message(
    received_at: datetime = datetime(2024, 3, 7, 10),
    batch_no: int = 1,
    **overrides: Any
) -> dict[str, Any]:
    """Build a feed message with `line(**overrides)` as its payload."""
    return {
        "message_id": 0,
        "batch_no": batch_no,
        "received_at": received_at,
        **line(**overrides),
    }


def table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [[record.get(name) for name in schema] for record in records],
        to_ddl(schema),
    )


def make_raw_lines(spark: SparkSession, *lines: Mapping[str, Any]) -> DataFrame:
    return table(spark, lines, INVOICE_LINE)


def feed(spark: SparkSession, *messages: Mapping[str, Any]) -> DataFrame:
    return table(spark, messages, FEED_MESSAGE).coalesce(1)


def sold(spark: SparkSession, *lines: Mapping[str, Any]) -> DataFrame:
    """Build invoice lines with the cleaned schema, without removing duplicates or outliers."""
    return cleaning.add_calendar(
        cleaning.get_valid_lines(make_raw_lines(spark, *lines))
    )


def make_metrics(
    spark: SparkSession, points: Iterable[Sequence[float | None]]
) -> DataFrame:
    """Build customer metrics from (recency, frequency, monetary) points, with ids starting at 0."""
    rows = [(customer_id, *point) for customer_id, point in enumerate(points)]
    return create_local_dataframe(
        spark, rows, "CustomerID int, Recency double, Frequency double, Monetary double"
    )


def column(df: DataFrame, name: str, order_by: str | None = None) -> list[Any]:
    """Collect a column's values as a list, optionally sorted by the `order_by` column."""
    return (
        (df.orderBy(order_by) if order_by else df)
        .select(name)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
