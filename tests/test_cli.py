"""Tests for the CLI on a synthetic export."""

import pytest

from tests.builders import HEADER, column, feed, make_message
from tillscope.cli import main
from tillscope.sources.customer_csv import read_csv
from tillscope.streaming.sales import read_country_metrics


@pytest.fixture
def exports(tmp_path):
    records = [f"{i},A,mug,{i},{i}/7/2024 9:05,1.5,{i},Lorsk" for i in (1, 2, 3)]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/export.csv").write_text(
        "\n".join([HEADER, *records, "4,A,mug,1,someday,1.5,4,Lorsk"])
    )
    return str(tmp_path / "exports")


def test_scoring_and_clustering_commands(spark, exports, tmp_path):
    assert main(["rfm", exports, str(tmp_path), "--as-of", "2024-03-08"]) == 0
    assert (
        main(["segment", f"{tmp_path}/customer_segments", str(tmp_path), "--k", "3"])
        == 0
    )
    clustered_df = read_csv(spark, f"{tmp_path}/customer_clusters")
    assert column(clustered_df, "RFM_Score", "Cluster") == ["131", "233", "434"]

    (tmp_path / "others.csv").write_text(
        "CustomerID,Recency,Frequency,Monetary,Home (town)\n007,900,1,0.125,Lorsk"
    )
    assert (
        main(
            [
                "assign",
                f"{tmp_path}/others.csv",
                f"{tmp_path}/later",
                "--model",
                str(tmp_path),
            ]
        )
        == 0
    )
    assigned_row = read_csv(spark, f"{tmp_path}/later/customer_clusters").first()
    assert assigned_row[:6] == ("007", "900", "1", "0.125", "Lorsk", "2")

    assert (
        main(
            [
                "report",
                exports,
                f"{tmp_path}/report",
                "--model",
                str(tmp_path),
                "--as-of",
                "2024-03-08",
            ]
        )
        == 0
    )
    assert (tmp_path / "report/cluster_report.txt").read_text(encoding="utf-8").count(
        "(1 customers, 33.3%"
    ) == 3


def test_clean_and_backfill_commands(spark, exports, tmp_path):
    assert main(["clean", exports, str(tmp_path)]) == 0
    assert main(["backfill", f"{tmp_path}/clean_lines", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/score_history").count() == 6


def test_feed_commands(spark, tmp_path):
    feed(spark, make_message()).write.parquet(f"{tmp_path}/feed")
    assert (
        main(["live", f"{tmp_path}/feed", str(tmp_path), "--table", "countries"]) == 0
    )
    assert column(read_country_metrics(spark, str(tmp_path)), "country") == ["LORSK"]
    assert main(["merge", f"{tmp_path}/feed", f"{tmp_path}/store"]) == 1
    assert (
        main(
            [
                "history",
                f"{tmp_path}/feed",
                f"{tmp_path}/history",
                "--model",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_invalid_input_logs_error_and_returns_exit_code_1(
    spark, exports, tmp_path, caplog
):
    assert main(["run", f"{tmp_path}/absent", str(tmp_path)]) == 1
    assert main(["clean", exports, str(tmp_path), "--strict"]) == 1
    assert "Input not found" in caplog.text
    assert "someday" in caplog.text
