"""Publish per-segment customer lists for campaigns."""

from pyspark.sql import DataFrame

from tillscope.operators.segments import apply_rules


def publish_audiences(
    scores: DataFrame, rules: DataFrame, output_dir: str
) -> DataFrame:
    """Write one `audiences/segment=<name>` partition per segment and return the table.

    The whole table is overwritten, which removes the partitions of segments that are now empty.
    """
    path = f"{output_dir}/audiences"
    audiences = apply_rules(scores, rules).select(
        "CustomerID", "RFM_Score", "Monetary", "rule_no", "segment_name"
    )
    # Partition paths can't represent every value (e.g. the empty string), so also keep the name as a data column.
    writer = (
        audiences.selectExpr("*", "segment_name AS segment")
        .hint("rebalance", "segment")
        .write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="segment"
    )
    return (
        scores.sparkSession.read.schema(audiences.schema).parquet(path).drop("segment")
    )
