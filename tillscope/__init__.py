"""Retail customer analytics on Spark: invoice cleaning, customer scoring and segmentation."""

import sys

from pyspark import cloudpickle

from tillscope.jobs.ingest import load_exports
from tillscope.jobs.invoices_to_segments import run_invoices_to_segments
from tillscope.jobs.rfm import publish_results, run_rfm_job
from tillscope.jobs.segmentation import run_segmentation_job
from tillscope.operators.cleaning import clean_lines, clean_transactions
from tillscope.operators.customers import customer_features, customer_profile
from tillscope.operators.rfm import rfm_scores, rfm_summary
from tillscope.runtime.scratch import scratch_scope
from tillscope.runtime.session import build_session

__version__ = "0.1.0"
__all__ = [
    "build_session",
    "clean_lines",
    "clean_transactions",
    "customer_features",
    "customer_profile",
    "load_exports",
    "publish_results",
    "rfm_scores",
    "rfm_summary",
    "run_invoices_to_segments",
    "run_rfm_job",
    "run_segmentation_job",
    "scratch_scope",
]

# Pickle the Arrow helpers by value so that they are serialized with each task. Executors need
# numpy and pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
