"""Retail customer analytics on Spark: clean invoices, score customers, find segments."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import SparkSession

from tillscope.jobs.backfill import backfill_scores
from tillscope.jobs.cleaning import clean_exports
from tillscope.jobs.cluster_history import ClusterHistory
from tillscope.jobs.ingest import load_exports
from tillscope.jobs.invoices_to_segments import run_invoices_to_segments
from tillscope.jobs.rfm import run_rfm_job
from tillscope.jobs.segment_report import run_segment_report
from tillscope.jobs.segmentation import apply_saved_model, run_segmentation_job
from tillscope.jobs.weekly_loads import CUSTOMER_FEATURES, MONTHLY_SALES, InvoiceStore
from tillscope.operators.audit import UnreadableDateError
from tillscope.operators.clustering.segmentation import ElbowRule
from tillscope.runtime.filesystem import require_path
from tillscope.runtime.session import build_session
from tillscope.schemas import FEED_MESSAGE, MissingColumnsError
from tillscope.sources.json_reports import load_model
from tillscope.streaming import baskets, lines, sales
from tillscope.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    await_queries,
    watch_parquet,
)

log = logging.getLogger(__name__)

_LIVE_TABLES = {
    "customers": sales.track_customers,
    "countries": sales.track_countries,
    "hours": sales.track_hours,
    "baskets": baskets.track_baskets,
}

_OPTIONS = {
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time that recency is measured from (default: now)",
    },
    "--rejects": {
        "metavar": "FOLDER",
        "help": "where to list unusable files and malformed records",
    },
    "--k": {
        "type": int,
        "help": "the number of clusters (default: chosen from the elbow curve)",
    },
    "--rule": {
        "choices": get_args(ElbowRule),
        "default": "flattest",
        "help": "how the elbow curve picks k",
    },
    "--model": {
        "metavar": "FOLDER",
        "required": True,
        "help": "the output folder of an earlier segmentation",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on an unreadable date instead of dropping the line",
    },
    "--keep-extras": {
        "action": "store_true",
        "help": "keep the files' other columns, and let them count in cleaning",
    },
    "--single-line-records": {
        "action": "store_true",
        "help": "no field holds a line break, so files may be split",
    },
    "--base": {
        "help": "Parquet table of customers, as they stood at --as-of, to start a new history from"
    },
    "--restate": {
        "nargs": "+",
        "default": [],
        "metavar": "YYYY-MM",
        "help": "finished months to write again",
    },
    "--history": {"help": "Parquet table of raw lines to start a new store from"},
    "--table": {
        "choices": list(_LIVE_TABLES),
        "required": True,
        "help": "the table to keep current",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute' (default: catch up and stop)",
    },
}


def _rfm(spark: SparkSession, args: argparse.Namespace) -> None:
    """From invoice CSV to customer scores, dashboard data and a quality report."""
    run_rfm_job(
        spark,
        args.input,
        args.output,
        args.as_of,
        args.rejects,
        single_line_records=args.single_line_records,
    )


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """From a customer CSV to k-means clusters and their summary."""
    run_segmentation_job(
        spark,
        args.input,
        args.output,
        args.k,
        args.rule,
        single_line_records=args.single_line_records,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Both of the above in a row, skipping a stage that is already finished."""
    run_invoices_to_segments(
        spark, args.input, args.output, args.as_of, args.k, args.rule
    )


def _assign(spark: SparkSession, args: argparse.Namespace) -> None:
    """From a customer CSV to clusters by a saved model, without refitting."""
    apply_saved_model(
        spark, args.input, args.output, args.model, args.single_line_records
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """From invoice CSV to the clean line table, the quarantine and the rejects."""
    options = {
        "keep_extras": args.keep_extras,
        "single_line_records": args.single_line_records,
    }
    clean_exports(spark, args.input, args.output, strict=args.strict, **options)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """From invoice CSV to ordered customer lists and a readable report on the centres of a saved model."""
    centroids = load_model(spark, args.model).centres
    run_segment_report(
        load_exports(spark, args.input),
        centroids,
        args.output,
        args.as_of or datetime.now(),
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply Parquet loads of customer records to the stored history of who was in which cluster."""
    history = ClusterHistory(spark, args.output)
    if args.base:
        history.start(
            spark.read.parquet(args.base),
            load_model(spark, args.model),
            args.as_of or datetime.now(),
        )
    history.apply_updates(spark.read.parquet(args.input))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """From the clean line table to every customer's scores at each month's end."""
    backfill_scores(spark.read.parquet(args.input), args.output, args.restate)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet feed's weekly loads into the stored history, features and monthly sales."""
    store = InvoiceStore(spark, args.output, [CUSTOMER_FEATURES, MONTHLY_SALES])
    if args.history:
        store.load_history(spark.read.parquet(args.history))
    store.merge_feed(spark.read.parquet(args.input))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the invoice CSV files that land in a folder into a table of valid lines."""
    await_queries(
        lines.ingest_exports(spark, args.input, args.output, _build_trigger(args))
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet feed files that land in a folder."""
    await_queries(
        _LIVE_TABLES[args.table](
            watch_parquet(spark, args.input, FEED_MESSAGE),
            args.output,
            _build_trigger(args),
        )
    )


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each taking an input path and an output directory."""
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable[[SparkSession, argparse.Namespace], None],
        *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)

    add_command("rfm", _rfm, "--as-of", "--rejects", "--single-line-records")
    add_command("segment", _segment, "--k", "--rule", "--single-line-records")
    add_command("run", _run, "--as-of", "--k", "--rule")
    add_command("assign", _assign, "--model", "--single-line-records")
    add_command("clean", _clean, "--strict", "--keep-extras", "--single-line-records")
    add_command("report", _report, "--model", "--as-of")
    add_command("history", _history, "--model", "--base", "--as-of")
    add_command("backfill", _backfill, "--restate")
    add_command("merge", _merge, "--history")
    add_command("ingest", _ingest, "--every")
    add_command("live", _live, "--table", "--every")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. On an input error, log a message without a stack trace and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    spark = build_session()
    try:
        require_path(spark, args.input)
        args.job(spark, args)
    except (FileNotFoundError, MissingColumnsError, UnreadableDateError) as error:
        log.error("%s", error)
        return 1
    return 0
