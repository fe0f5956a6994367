"""Publish the segment report for marketing: cluster descriptions and the matching customer lists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.sql import string
from tillscope.jobs.status import JobStatus
from tillscope.operators import cleaning, customers, rfm
from tillscope.operators.clustering.model import Centres, ClusterModel
from tillscope.operators.clustering.narrative import (
    ACTIONS_HEADING,
    describe_segmentation,
)
from tillscope.operators.clustering.scaling import fit_scaling
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.filesystem import write_text
from tillscope.runtime.scratch import scratch_scope
from tillscope.schemas import CUSTOMER_SEGMENTS
from tillscope.sources import customer_csv

JOB_NAME = "segment_report"
REPORT = "cluster_report.txt"


def run_segment_report(
    raw_lines: DataFrame, centres: Centres, output_dir: str, as_of: datetime
) -> None:
    """Score the customers in `raw_lines`, assign them to clusters, and overwrite both customer lists and the report.

    `centres` are in scaled feature space, and the scaling is fitted on these customers.
    """
    spark = raw_lines.sparkSession
    with scratch_scope(spark):
        features = customers.customer_features(
            cleaning.clean_lines(raw_lines, customers.FEATURE_INPUT_COLUMNS)
        )
        scores = rfm.score_features(features, as_of).select(*CUSTOMER_SEGMENTS)
        model = ClusterModel(fit_scaling(scores), centres)
        clustered = model.assign(scores)
        report = describe_segmentation(
            model, dict(clustered.groupBy("Cluster").count().collect())
        )
        with JobStatus(spark, output_dir, JOB_NAME).publishing(
            {"as_of": as_of.isoformat()}
        ):
            run_concurrently(
                spark,
                lambda: customer_csv.write_customers(scores, output_dir),
                lambda: customer_csv.write_clusters(clustered, output_dir),
                lambda: write_text(spark, f"{output_dir}/{REPORT}", report),
            )


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines of each cluster's paragraph, numbered from 1, with persona explanations stripped."""
    paragraphs = spark.read.text(f"{output_dir}/{REPORT}", lineSep="\n\n")
    lines = paragraphs.filter(
        f"NOT startswith(value, {string(ACTIONS_HEADING)})"
    ).selectExpr(
        "int(split_part(value, ' ', 2)) AS Cluster",
        r"posexplode(split(value, '\n')) AS (place, line)",
    )
    line_expr = "IF(startswith(line, '\u2192'), substring_index(line, ':', 1), line)"
    return lines.selectExpr("Cluster", "place + 1 AS line_no", f"{line_expr} AS line")
