"""Tests for streaming jobs under restarts, replayed micro-batches and out-of-order data."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests import kmeans_laws as laws
from tests.builders import (
    HEADER,
    IDENTITY_SCALING,
    column,
    feed,
    make_message,
    make_metrics,
    rows,
)
from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.outliers import Fence
from tillscope.plans.streams import stream_kmeans_update
from tillscope.schemas import FEED_MESSAGE, SCALED_METRICS
from tillscope.sources.invoice_csv import watch_files
from tillscope.streaming import baskets, clusters, lines, sales
from tillscope.streaming.queries import await_queries, watch_parquet
from tillscope.streaming.replay import split_into_batches, replay

SOLD_AT = datetime(2024, 3, 7, 9, 5)


def test_split_into_batches_emits_each_row_once_in_order(spark):
    batches = [
        column(batch, "id")
        for batch in split_into_batches(spark.range(100), "greatest(id, 60)", waves=4)
    ]
    assert sum(batches, []) == list(range(100))


def test_micro_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path)

    def process_batch(*messages):
        feed(spark, *messages).write.parquet(landing_dir, mode="append")
        await_queries(
            sales.track_customers(
                watch_parquet(spark, landing_dir, FEED_MESSAGE), output_dir
            )
        )

    process_batch(make_message(), make_message())
    process_batch(make_message(), make_message(StockCode="B", CustomerID="1.0"))
    for commit_file in (tmp_path / "customers_checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    process_batch(make_message(InvoiceNo="99", InvoiceDate="1/1/2020 0:00"))
    assert rows(
        sales.read_customer_metrics(spark, output_dir, datetime(2024, 3, 9))
    ) == [("1", 1, 2, 3.0, datetime(2020, 1, 1), SOLD_AT)]


def test_hourly_sales_quarantine_late_rows_and_tolerate_future_dates(spark, tmp_path):
    cutoff = SOLD_AT + timedelta(hours=48)
    after_cutoff = cutoff + timedelta(seconds=1)
    batches = [
        feed(
            spark,
            make_message(SOLD_AT),
            make_message(SOLD_AT, InvoiceDate="1/1/2030 0:00"),
        ),
        feed(spark, make_message(SOLD_AT + timedelta(hours=1), CustomerID="2")),
        feed(
            spark,
            make_message(cutoff),
            make_message(cutoff, StockCode="B"),
            make_message(after_cutoff, StockCode="C"),
        ),
    ]
    replay(batches, lambda stream: sales.track_hours(stream, str(tmp_path)))
    assert rows(sales.read_hourly_sales(spark, str(tmp_path))) == [
        (datetime(2024, 3, 7, 9), 3, 3.0, 2),
        (datetime(2030, 1, 1), 1, 1.0, 1),
    ]
    assert column(spark.read.parquet(f"{tmp_path}/late_rows"), "StockCode") == ["C"]


def test_on_time_row_read_two_weeks_out_of_order_is_counted_without_streaming_state(
    spark, tmp_path
):
    def make_sale(day, **overrides):
        return make_message(
            datetime(2024, 3, day, 10), InvoiceDate=f"3/{day}/2024 9:05", **overrides
        )

    queries = []

    def start_job(stream):
        queries[:] = sales.track_hours(stream, str(tmp_path))
        return queries

    replay(
        [
            feed(spark, make_sale(7), make_sale(20)),
            feed(spark, make_sale(21)),
            feed(spark, make_sale(7), make_sale(7, StockCode="B")),
        ],
        start_job,
    )
    assert rows(sales.read_hourly_sales(spark, str(tmp_path))) == [
        (datetime(2024, 3, day, 9), line_count, line_count, 1)
        for day, line_count in ((7, 2), (20, 1), (21, 1))
    ]
    assert queries[0].lastProgress["stateOperators"] == []


def test_country_snapshot_stays_readable_when_next_is_written(spark, tmp_path):
    snapshots = []

    def run_job(stream):
        await_queries(sales.track_countries(stream, str(tmp_path)))
        snapshots.append(sales.read_country_metrics(spark, str(tmp_path)))
        return []

    replay(
        [feed(spark, make_message()), feed(spark, make_message(StockCode="B"))], run_job
    )
    assert [column(snapshot, "transaction_count") for snapshot in snapshots] == [
        [1],
        [2],
    ]


def test_out_of_order_duplicate_with_earlier_timestamp_corrects_basket(spark, tmp_path):
    days = [SOLD_AT + timedelta(days=day) for day in range(4)]
    batches = [
        feed(
            spark,
            make_message(days[3]),
            make_message(days[1], StockCode="B", Quantity=2),
            make_message(days[1], InvoiceNo="101"),
        ),
        feed(
            spark,
            make_message(days[0]),
            make_message(days[2], StockCode="B", Quantity=2),
        ),
    ]
    replay(batches, lambda stream: baskets.track_baskets(stream, str(tmp_path)))
    assert rows(baskets.read_baskets(spark, str(tmp_path))) == [
        ("100", 2, 3, 2, 3.0, days[0], days[1]),
        ("101", 1, 1, 1, 1.0, days[1], days[1]),
    ]


def test_lines_identical_only_after_cleaning_are_not_deduplicated(spark, tmp_path):
    batches = [
        feed(spark, make_message(), make_message(Quantity=9)),
        feed(spark, make_message(), make_message(Country="lorsk ")),
    ]
    replay(
        batches,
        lambda stream: lines.flag_outliers(
            stream, [Fence("Quantity", 1, 2)], str(tmp_path)
        ),
    )
    assert rows(lines.read_flagged(spark, str(tmp_path)), "Country", "status") == [
        ("LORSK", "kept"),
        ("LORSK", "kept"),
        ("LORSK", "quantity_outlier"),
    ]


def test_ingest_deduplicates_redelivered_file_and_records_rejects(spark, tmp_path):
    landing_dir = tmp_path / "watched"
    landing_dir.mkdir()
    # Synthetic exports, including a deliberately malformed record and file.
    export = f"{HEADER}\n100,A,mug,1,3/7/2024 9:05,1.0,1,Lorsk\nbroken record\n"
    for batch in (
        {"a.csv": export},
        {"b.csv": export, "c.csv": "Country\nLorsk"},
        {"d.csv": ""},
    ):
        for name, content in batch.items():
            (landing_dir / name).write_text(content)
        await_queries(lines.ingest_exports(spark, str(landing_dir), str(tmp_path)))
    assert column(lines.read_ingested(spark, str(tmp_path)), "InvoiceNo") == ["100"]
    reject_reasons = column(
        lines.read_rejected(spark, str(tmp_path)), "problem", "source_file"
    )
    assert reject_reasons == [
        "malformed_record",
        "malformed_record",
        "missing_columns",
        "empty",
    ]


def test_restart_reuses_original_model(spark, tmp_path):
    models = iter(
        [
            ClusterModel(IDENTITY_SCALING, {0: (0, 0, 0)}),
            ClusterModel(IDENTITY_SCALING, {1: (9, 9, 9)}),
        ]
    )
    batches = [make_metrics(spark, [(3, 4, 0)]), make_metrics(spark, [(None, 0, 1)])]
    replay(
        batches,
        lambda stream: clusters.start_cluster_assignment(
            stream, next(models), str(tmp_path)
        ),
    )
    assignments = clusters.read_assignments(spark, str(tmp_path))
    assert rows(assignments, "Cluster", "distance", "imputed") == [
        (0, 1, True),
        (0, 5, False),
    ]


def test_centroid_updates_decay_weight_of_older_customers(spark, tmp_path):
    model = ClusterModel(IDENTITY_SCALING, {0: (0, 0, 0), 5: (100, 0, 0)})
    batches = [
        make_metrics(spark, [(2, 0, 0), (4, 0, 0)]),
        make_metrics(spark, [(9, 0, 0), (9, 0, 0)]),
    ]
    replay(
        batches,
        lambda stream: clusters.start_centroid_updates(
            stream, model, str(tmp_path), half_life=2
        ),
    )
    assert rows(
        clusters.read_centroids(spark, str(tmp_path)),
        "Cluster",
        "Recency",
        "weight",
        "customers_seen",
    ) == [
        (0, 7, 3, 4),
        (5, 100, 0, 0),
    ]


def test_centroids_preserve_weighted_mean_without_decay(spark, small_dir):
    points = laws.scale(laws.read_customers(small_dir))
    centroids = (
        stream_kmeans_update(spark, small_dir, half_life=np.inf).toArrow().to_pandas()
    )
    assert centroids["customers_seen"].sum() == len(points)
    assert list(centroids["weight"] @ centroids[list(SCALED_METRICS)]) == pytest.approx(
        points.sum(axis=0)
    )


def test_basket_partition_count_is_bounded(spark, tmp_path):
    invoice_numbers = [str(1000 * i) for i in range(100, 300)]
    batch = feed(
        spark, *(make_message(InvoiceNo=invoice_no) for invoice_no in invoice_numbers)
    )
    replay([batch], lambda stream: baskets.track_baskets(stream, str(tmp_path)))
    assert rows(
        baskets.read_baskets(spark, str(tmp_path)), "InvoiceNo", "line_count"
    ) == [(invoice_no, 1) for invoice_no in invoice_numbers]
    assert 1 < len(list(tmp_path.glob("basket_lines/version=0/part=*"))) <= 32


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("watched")
    file_count = 40 * spark.sparkContext.defaultParallelism
    batch_counts = []
    for i in range(file_count):
        (landing_dir / f"{i}.csv").write_text(HEADER)
    writer = watch_files(spark, str(landing_dir)).writeStream.foreachBatch(
        lambda batch_df, _: batch_counts.append(batch_df.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path_factory.mktemp("checkpoint"))
    )
    await_queries([query])

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert sum(batch_counts) == file_count
    assert 0 < sum(stage.numTasks for stage in stages if stage) < file_count / 4
