"""Run the RFM and segmentation jobs in sequence, from invoice exports to clustered customers."""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from tillscope.jobs import rfm, segmentation
from tillscope.jobs.status import JobStatus
from tillscope.operators.clustering.segmentation import ElbowRule
from tillscope.runtime.filesystem import fingerprint_files, require_path
from tillscope.sources.customer_csv import SEGMENTS

log = logging.getLogger(__name__)


def run_invoices_to_segments(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    as_of: datetime | None = None,
    k: int | None = None,
    rule: ElbowRule = "flattest",
) -> list[str]:
    """Run the stages that haven't completed for these inputs, and return their names.

    A stage is skipped if it already completed with the same files and settings. Without `as_of`,
    scores from earlier the same day are reused. Rescoring always triggers reclustering.
    """
    require_path(spark, input_path)
    now = datetime.now()
    scoring_inputs = {
        "files": fingerprint_files(spark, input_path),
        "requested": (as_of or now.date()).isoformat(),
    }
    scoring_status = JobStatus(spark, output_dir, rfm.JOB_NAME)
    executed_stages = []
    if not scoring_status.finished_run(scoring_inputs):
        rfm.run_rfm_job(
            spark, input_path, output_dir, as_of or now, provenance=scoring_inputs
        )
        executed_stages.append(rfm.JOB_NAME)

    clustering_inputs = {
        "scoring_run": scoring_status.finished_run(scoring_inputs),
        "k": k,
        "rule": rule,
    }
    if not JobStatus(spark, output_dir, segmentation.JOB_NAME).finished_run(
        clustering_inputs
    ):
        segmentation.run_segmentation_job(
            spark, f"{output_dir}/{SEGMENTS}", output_dir, k, rule, clustering_inputs
        )
        executed_stages.append(segmentation.JOB_NAME)
    log.info(
        "Stages run: %s",
        ", ".join(executed_stages) or "none, the outputs are up to date",
    )
    return executed_stages
