"""Tests for skew handling, scratch storage and JSON document I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import column, rows
from tests.comparison import assert_same_rows
from tillscope.runtime import filesystem, scratch, skew
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.frames import create_local_dataframe

ROWS = 90_000


@pytest.fixture
def skewed(spark, monkeypatch, session_settings):
    """Return a DataFrame where a third of the rows are identical and another third share a second hot key."""
    monkeypatch.setattr(skew, "MIN_PROBED_BYTES", 0)
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = "CASE id % 3 WHEN 0 THEN 'copies' WHEN 1 THEN 'large' ELSE string(id DIV 30) END AS key"
    return spark.range(ROWS, numPartitions=8).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS value"
    )


def largest_partition_fraction(df):
    partition_sizes = column(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_hot_keys(skewed):
    is_hot_key = skew.hot_key_condition(skewed, ["key"])
    assert rows(skewed.filter(is_hot_key).select("key").distinct()) == [
        ("copies",),
        ("large",),
    ]
    assert skew.hot_key_condition(skewed.filter(f"NOT {is_hot_key}"), ["key"]) is None


def test_count_duplicates_avoids_partition_skew(skewed):
    counts_df = skew.count_duplicates(skewed, cluster_by="key")
    assert_same_rows(
        counts_df,
        skewed.groupBy("key", "value").count().withColumnRenamed("count", "copies"),
    )
    assert largest_partition_fraction(counts_df) < 0.15


def test_key_aggregates_are_added_to_every_row_without_partition_skew(skewed):
    result_df = skew.with_key_aggregates(skewed, "key", count="count(*)")
    assert_same_rows(result_df, skewed.join(skewed.groupBy("key").count(), "key"))
    assert largest_partition_fraction(result_df.filter("count > 0")) < 0.15


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_lookup_join_preserves_all_rows_without_partition_skew(
    skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    lookup_df = skewed.filter("key != '7'").groupBy("key").count()
    joined_df = skew.attach(skewed, lookup_df, ["key"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert largest_partition_fraction(joined_df) < 0.15


def test_semi_join_matches_null_and_nan_keys(spark):
    left_df = create_local_dataframe(
        spark,
        [(1, None), (2, float("nan")), (3, 0.0), (4, 5.0)],
        "number int, price double",
    )
    right_df = create_local_dataframe(
        spark, [(None,), (float("nan"),), (-0.0,), (-0.0,)], "price double"
    )
    assert rows(skew.semi_join(left_df, right_df, ["price"]), "number") == [
        (1,),
        (2,),
        (3,),
    ]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "full chunk": 10, "two chunks": 20, "huge": 1003}
    repeated_df = skew.repeat_rows(
        create_local_dataframe(spark, counts.items(), "name string, times bigint"),
        "times",
        chunk=10,
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == {
        name: count for name, count in counts.items() if count
    }
    assert largest_partition_fraction(repeated_df) < 0.2


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    unscoped_dir = Path(scratch.create_scratch_dir(spark, "lasting"))
    with scratch.scratch_scope(spark):
        scoped_dirs = run_concurrently(
            spark, *[lambda: Path(scratch.create_scratch_dir(spark, "scoped"))] * 2
        )
        assert all(
            path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            for path in scoped_dirs
        )
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists()
    assert not any(path.exists() for path in scoped_dirs)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(scratch.materialize(spark.range(10), "step"))
        return intermediate_dfs[0].selectExpr("sum(id) AS total")

    assert rows(scratch.materialize_with_cleanup(spark, build_result, "outcome")) == [
        (45,)
    ]
    assert not filesystem.exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_write_document_overwrites_existing_file(spark, tmp_path):
    path = f"{tmp_path}/new folder/note.json"
    assert filesystem.read_document(spark, path) is None
    for document in ({"text": "é" * 1000}, {"number": 0.1 + 0.2}):
        filesystem.write_document(spark, path, document)
        assert filesystem.read_document(spark, path) == document
