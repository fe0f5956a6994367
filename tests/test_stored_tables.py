"""Tests for keyed tables and for merging weekly loads into the invoice store."""

import math
import shutil
from datetime import datetime

import pytest

from tests.builders import feed, line, make_message, make_raw_lines, rows
from tests.faults import stopping_at
from tests.scalable_plans import written_plans
from tillscope.jobs import weekly_loads
from tillscope.jobs.weekly_loads import CUSTOMER_FEATURES, MONTHLY_SALES, InvoiceStore
from tillscope.runtime import skew
from tillscope.runtime.frames import create_local_dataframe
from tillscope.sources.keyed_table import KeyedTable


def test_read_returns_latest_committed_row_version_across_upserts(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["key"])

    def make_df(*pairs):
        return create_local_dataframe(spark, pairs, "key string, value int").coalesce(1)

    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_df(("a", 0), ("b", 0), ("c", 0)), 0)
    table.upsert(make_df(("a", 1)), 1, deleted_keys=make_df(("b", None)))
    table.upsert(make_df(("abandoned", 2)), 2)
    table.upsert(make_df(("d", 2), ("e", 2), ("f", 2)), 2)
    table.upsert(make_df(("b", 3)), 3)
    assert rows(table.read()) == [
        ("a", 1),
        ("b", 3),
        ("c", 0),
        ("d", 2),
        ("e", 2),
        ("f", 2),
    ]
    assert rows(table.read(before=2)) == [("a", 1), ("c", 0)]
    assert rows(table.lookup(make_df(("a", None)), ["key"])) == [("a", 1)]
    assert not any("version=1" in name for name in table.read().inputFiles())

    (tmp_path / "table/manifests/version=3").unlink()
    assert rows(table.read(), "key") == [("a",), ("c",), ("d",), ("e",), ("f",)]

    assert not any("version=0" in directory for directory in table.live_folders())
    shutil.rmtree(tmp_path / "table/version=0")
    assert (table.next_version(), table.read().count()) == (3, 5)


def corrupt_files(base_dir, pattern):
    """Corrupt the matching Parquet files so that any job that reads them fails."""
    files = list(base_dir.glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"corrupted")


def test_small_upsert_does_not_scan_or_rewrite_full_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], part="id DIV 100")
    table.upsert(spark.range(0).selectExpr("id", "0 AS value"), 0)
    assert rows(table.read()) == []
    table.upsert(spark.range(300).selectExpr("id", "1 AS value"), 1)
    corrupt_files(tmp_path, "version=1/part=[02]")
    for version in (2, 3, 4):
        table.upsert(
            spark.range(100 + version, 101 + version).selectExpr(
                "id", f"{version} AS value"
            ),
            version,
        )
    assert rows(table.lookup(spark.range(101, 105), ["id"])) == [
        (101, 1),
        (102, 2),
        (103, 3),
        (104, 4),
    ]
    assert spark.read.parquet(f"{tmp_path}/version=4").count() == 3


def test_small_load_prunes_unaffected_month_partitions(spark, tmp_path):
    store = InvoiceStore(spark, str(tmp_path), [MONTHLY_SALES])
    store.load_history(make_raw_lines(spark, line(), line(InvoiceDate="5/1/2024 9:00")))
    corrupt_files(tmp_path, "*/*/part=202405")
    store.merge_feed(feed(spark, make_message(), make_message(StockCode="B")))
    assert rows(store.batch_counts()) == [(1, 2, 1, 1, 3)]


def test_merge_deduplicates_lines_and_distinguishes_null_from_nan(spark, tmp_path):
    store = InvoiceStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.merge_feed(feed(spark, make_message()))
    store.load_history(make_raw_lines(spark, line(), line(), line(UnitPrice=None)))
    batch = [
        make_message(),
        make_message(UnitPrice=None),
        make_message(UnitPrice=math.nan),
        make_message(UnitPrice=math.nan),
    ]
    for _ in range(2):
        store.merge_feed(feed(spark, *batch))
    assert rows(store.batch_counts()) == [(1, 4, 1, 3, 3)]

    store.merge_feed(
        feed(
            spark,
            *batch,
            make_message(Country="lorsk"),
            make_message(batch_no=2, UnitPrice=math.nan),
        )
    )
    assert rows(store.batch_counts()) == [(1, 9, 2, 7, 4), (2, 1, 0, 1, 4)]

    store.merge_feed(
        feed(spark, make_message(batch_no=2, StockCode="as many rows, but others"))
    )
    assert rows(store.batch_counts()) == [(1, 9, 2, 7, 4), (2, 2, 1, 1, 5)]
    assert store.lines().count() == 5
    with pytest.raises(ValueError, match="maintains"):
        InvoiceStore(spark, str(tmp_path), [MONTHLY_SALES]).ledger()


def test_retrying_uncommitted_batch_does_not_double_count(spark, tmp_path):
    store = InvoiceStore(spark, str(tmp_path), [CUSTOMER_FEATURES, MONTHLY_SALES])
    unchanged_line = line(CustomerID="2", InvoiceDate="5/1/2024 9:00")
    store.load_history(
        make_raw_lines(
            spark, line(), line(StockCode="B"), line(Country="Wexmere"), unchanged_line
        )
    )
    feed_df = feed(
        spark,
        make_message(batch_no=1, Country="Wexmere", StockCode="C"),
        make_message(
            batch_no=2, Country="Wexmere", InvoiceNo="99", InvoiceDate="1/2/2024 8:00"
        ),
        make_message(batch_no=2, CustomerID="3"),
        make_message(batch_no=3, CustomerID="2", Quantity=-1),
        make_message(batch_no=3, **unchanged_line),
    )

    def read_features():
        columns = [
            "CustomerID",
            "Total_Transactions",
            "Total_Amount",
            "Unique_Products",
            "Country",
            "last_batch",
        ]
        return rows(store.table(CUSTOMER_FEATURES), *columns)

    with stopping_at(
        weekly_loads,
        "write_document",
        lambda *args: args[-1]["steps"][-1]["batch_no"] == 2,
    ):
        store.merge_feed(feed_df)
    assert read_features() == [
        ("1", 1, 4.0, 3, "LORSK", 1),
        ("2", 1, 1.0, 1, "LORSK", None),
    ]

    store.merge_feed(feed_df)
    assert read_features() == [
        ("1", 2, 5.0, 3, "WEXMERE", 2),
        ("2", 1, 1.0, 1, "LORSK", None),
        ("3", 1, 1.0, 1, "LORSK", 2),
    ]
    assert rows(store.table(CUSTOMER_FEATURES), "FirstPurchaseDate")[0] == (
        datetime(2024, 1, 2, 8),
    )
    assert rows(store.table(MONTHLY_SALES)) == [
        (2024, 1, 1, 1.0, 1, 1, 2),
        (2024, 3, 5, 5.0, 2, 2, 2),
        (2024, 5, 1, 1.0, 1, 1, None),
    ]


def test_history_aggregates_shuffle_once_without_sorting_by_customer(spark, tmp_path):
    store = InvoiceStore(spark, str(tmp_path), [CUSTOMER_FEATURES])
    with written_plans() as plans:
        store.load_history(
            make_raw_lines(spark, line(), line(StockCode="B"), line(Country="Abra"))
        )
    _, aggregates_plan, customers_plan = plans
    assert aggregates_plan.count("Exchange") == 1
    assert customers_plan.rfind("HashAggregate") > customers_plan.rfind("SortAggregate")
    assert rows(
        store.table(CUSTOMER_FEATURES), "Total_Items", "Unique_Products", "Country"
    ) == [(3, 2, "LORSK")]


def test_load_too_large_to_broadcast_uses_hash_join(
    spark, tmp_path, monkeypatch, session_settings
):
    store = InvoiceStore(spark, str(tmp_path))
    prices = [1.0, None, math.nan, 0.0]
    store.load_history(
        make_raw_lines(spark, *(line(UnitPrice=price) for price in prices))
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 200)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        store.merge_feed(
            feed(
                spark,
                *(
                    make_message(UnitPrice=price)
                    for price in [*prices[:3], -0.0, *range(2, 22)]
                ),
            )
        )
    assert rows(store.batch_counts()) == [(1, 24, 20, 4, 24)]
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_history_is_partitioned_by_month_with_one_shuffle(spark, tmp_path):
    store = InvoiceStore(spark, str(tmp_path))
    with written_plans() as plans:
        store.load_history(
            make_raw_lines(spark, line(), line(), line(InvoiceDate="5/1/2024 9:00"))
        )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert sorted(path.name for path in tmp_path.glob("lines/*/part=*")) == [
        "part=202403",
        "part=202405",
    ]
    assert store.lines().count() == 2
