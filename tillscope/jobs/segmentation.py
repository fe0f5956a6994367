"""Segmentation job: fit k-means on a customer CSV and publish the clusters and their summary."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tillscope import schemas
from tillscope.jobs.status import JobStatus
from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.clustering.narrative import describe_segmentation
from tillscope.operators.clustering.reports import cluster_summary
from tillscope.operators.clustering.segmentation import (
    ElbowRule,
    Segmentation,
    fit_segmentation,
)
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.scratch import materialize, scratch_scope
from tillscope.runtime.skew import ensure_min_partitions
from tillscope.sources import customer_csv, json_reports

log = logging.getLogger(__name__)

JOB_NAME = "segmentation"


def run_segmentation_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    k: int | None = None,
    rule: ElbowRule = "flattest",
    provenance: Mapping[str, Any] | None = None,
    single_line_records: bool = False,
) -> Segmentation:
    """Fit, report and publish, overwriting previous outputs. If `k` is None, the elbow rule selects it.

    `single_line_records` lets multiple tasks read one file. Set it only if no field contains a line break.
    """
    with scratch_scope(spark):
        customers = _load_customers(spark, input_path, single_line_records)
        segmentation = fit_segmentation(customers, k, rule=rule)
        for candidate_k, inertia in segmentation.inertias.items():
            log.info("Inertia with k = %d: %.2f", candidate_k, inertia)
        log.info("Chosen k: %d", len(segmentation.model.centres))
        _publish(
            customers,
            segmentation.model,
            output_dir,
            {"k": k, "rule": rule, **(provenance or {})},
        )
    return segmentation


def apply_saved_model(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model_dir: str,
    single_line_records: bool = False,
) -> None:
    """Publish the segmentation outputs using a saved model, so that clusters stay comparable across runs."""
    model = json_reports.load_model(spark, model_dir)
    with scratch_scope(spark):
        _publish(
            _load_customers(spark, input_path, single_line_records),
            model,
            output_dir,
            {"model": model_dir},
        )


def _load_customers(
    spark: SparkSession, path: str, single_line_records: bool
) -> DataFrame:
    """Load customers with metrics cast to double, keeping the original record in `given` to publish unchanged."""
    records = customer_csv.read_csv(spark, path, None, single_line_records).drop(
        *schemas.CLUSTER_COLUMNS
    )
    schemas.require_columns(records, ["CustomerID", *schemas.METRICS])
    metric_exprs = (
        f"try_cast({metric} AS DOUBLE) AS {metric}" for metric in schemas.METRICS
    )
    return materialize(
        ensure_min_partitions(records).selectExpr(
            "CustomerID", *metric_exprs, "struct(*) AS given"
        ),
        "customers",
    )


def _publish(
    customers: DataFrame,
    model: ClusterModel,
    output_dir: str,
    inputs: Mapping[str, Any],
) -> None:
    spark = customers.sparkSession
    clustered = model.assign(customers)
    with JobStatus(spark, output_dir, JOB_NAME).publishing(inputs):
        summary_path, *_ = run_concurrently(
            spark,
            lambda: customer_csv.write_cluster_summary(
                cluster_summary(clustered), output_dir
            ),
            lambda: customer_csv.write_clusters(
                clustered.select("given.*", *schemas.CLUSTER_COLUMNS), output_dir
            ),
            lambda: json_reports.save_model(spark, model, output_dir),
        )
    _log_cluster_summary(
        model,
        customer_csv.read_csv(spark, summary_path, schemas.CLUSTER_SUMMARY).collect(),
    )


def _log_cluster_summary(model: ClusterModel, summary: Sequence[Row]) -> None:
    total = sum(cluster.CustomerID for cluster in summary)
    counts_by_type: Counter[str] = Counter()
    for _, cluster_type, size, *_ in summary:
        counts_by_type[cluster_type] += size
    log.info(
        "The clusters:\n%s",
        describe_segmentation(model, {row.Cluster: row.CustomerID for row in summary}),
    )
    for cluster_type, size in counts_by_type.most_common():
        log.info(
            "Type %s has %d customers (%.1f%%)", cluster_type, size, 100 * size / total
        )
