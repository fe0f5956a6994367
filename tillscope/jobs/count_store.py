"""Persist sketches to serve the dashboard's distinct counts without rescanning invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.sketches import estimate_counts, sales_sketches

SKETCHES = "sales_sketches"


def store_sketches(lines: DataFrame, output_dir: str) -> None:
    """Write bounded-size sketches for each country and month, overwriting any existing ones."""
    sales_sketches(lines).write.parquet(f"{output_dir}/{SKETCHES}", mode="overwrite")


def read_sketch_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Estimate counts by country, by month, by both and overall, using only the stored sketches."""
    return estimate_counts(spark.read.parquet(f"{output_dir}/{SKETCHES}"))
