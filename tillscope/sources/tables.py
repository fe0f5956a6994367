"""Readers for the retail Parquet tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillscope import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history."""
    return schemas.conform_to_schema(
        read_table(spark, data_dir, "invoice_lines"), schemas.INVOICE_LINE
    )


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines received after the historical load, with their load number and arrival time."""
    return schemas.conform_to_schema(
        read_table(spark, data_dir, "invoice_feed"), schemas.FEED_MESSAGE
    )


def invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV exports, one complete file per row."""
    return schemas.conform_to_schema(
        read_table(spark, data_dir, "invoice_files"), schemas.DELIVERY
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the precomputed, unscored customer metrics."""
    return schemas.conform_to_schema(
        read_table(spark, data_dir, "customer_metrics"), schemas.CUSTOMER_METRICS
    )


def customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental records for new and existing customers, with their load number and effective time."""
    return schemas.conform_to_schema(
        read_table(spark, data_dir, "customer_updates"), schemas.CUSTOMER_UPDATE
    )
