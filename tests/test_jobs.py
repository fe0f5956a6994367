"""Tests for the publishing jobs: outputs, overwrite scope and failure recovery."""

import json
import logging
from datetime import datetime

import pytest

from tests import kmeans_laws as laws
from tests.builders import HEADER, column, line, make_raw_lines, rows, sold
from tests.comparison import assert_same_rows
from tests.faults import stopping_at
from tillscope.jobs import backfill, rfm
from tillscope.jobs.audiences import publish_audiences
from tillscope.jobs.invoices_to_segments import run_invoices_to_segments
from tillscope.jobs.rescoring import merge_scores, get_scores_table
from tillscope.jobs.segment_report import REPORT, read_report, run_segment_report
from tillscope.jobs.segmentation import run_segmentation_job
from tillscope.jobs.status import JobStatus
from tillscope.plans import publishing
from tillscope.plans.exports import unpack_exports
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import CLUSTER_COLUMNS, CUSTOMER_SEGMENTS, MissingColumnsError
from tillscope.sources import customer_csv, json_reports

AS_OF = datetime(2025, 1, 1, 12)


def test_rerun_recovers_interrupted_publish_and_preserves_unrelated_files(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep me")
    lines_df = sold(
        spark,
        line(),
        line(CustomerID="later", InvoiceNo="101", InvoiceDate="9/1/2024 9:00"),
    )
    earlier_as_of = datetime(2024, 7, 1)
    rfm.publish_results(lines_df, output_dir, AS_OF)
    with stopping_at(json_reports, "write_dashboard"):
        rfm.restate_results(lines_df, output_dir, earlier_as_of)
    assert not JobStatus(spark, output_dir, rfm.JOB_NAME).finished_run({})

    rfm.restate_results(lines_df, output_dir, earlier_as_of)
    assert JobStatus(spark, output_dir, rfm.JOB_NAME).finished_run(
        {"as_of": earlier_as_of.isoformat()}
    )
    assert rows(
        rfm.read_segments(spark, output_dir), "CustomerID", "Recency", "RFM_Score"
    ) == [("1", 115, 233)]
    assert column(
        json_reports.read_dashboard(spark, output_dir).rfm_data, "CustomerID"
    ) == ["1"]
    time_analysis = json.loads(
        (tmp_path / "dashboard_data/time_analysis.json").read_text()
    )
    assert time_analysis["daily"] == [
        {
            "DayOfWeek": 3,
            "Number_of_Records": 1,
            "Sales": 1.0,
            "Unique_Customers": 1,
            "DayName": "Thu",
        }
    ]
    report = json.loads((tmp_path / "data_quality_report.json").read_text())
    assert (
        report["summary_stats"]["customer_count"],
        report["validation_results"]["type_issues"],
    ) == (1, {})
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_dashboard_file_layout_is_independent_of_country_count(spark, tmp_path):
    for country_count in (60_000, 1):
        country_expr = f"explode(transform(sequence(1, {country_count}), number -> string(number))) AS Country"
        rfm.publish_dashboard(
            sold(spark, line()).selectExpr("* EXCEPT (Country)", country_expr),
            str(tmp_path),
            AS_OF,
        )
        output_names = sorted(
            path.name for path in tmp_path.glob("dashboard_data/[a-z]*")
        )
        assert output_names == [
            "country_data",
            "rfm_data",
            "sales_summary.json",
            "time_analysis.json",
        ]
        assert (
            json_reports.read_dashboard(spark, str(tmp_path)).country_data.count()
            == country_count
        )


def test_segment_report_writes_sorted_csvs_and_one_section_per_cluster(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [
        *map(str, range(1200)),
        "Zoe",
        "ann",
        "é",
        "\N{SNOWMAN}",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    centroids = {7: (0, 0.125, 1.675), 2: (9, -9, -1.001)}
    for customers in (["earlier"], ids):
        run_segment_report(
            make_raw_lines(
                spark, *(line(CustomerID=customer) for customer in customers)
            ),
            centroids,
            str(tmp_path),
            AS_OF,
        )

    for name in (customer_csv.SEGMENTS, customer_csv.CLUSTERS):
        parts = [
            path.read_text(encoding="utf-8").splitlines()
            for path in sorted(tmp_path.glob(f"{name}/*.csv"))
        ]
        assert len(parts) > 1 and [
            record.split(",")[0] for part in parts for record in part[1:]
        ] == sorted(ids)
    assert [
        (cluster, text) for cluster, _, text in rows(read_report(spark, str(tmp_path)))
    ] == [
        (2, "Cluster 2 (0 customers, 0.0% of total):"),
        (2, "- Less recent customers (higher recency score)"),
        (2, "- Low frequency shoppers"),
        (2, "- Low spenders"),
        (2, "→ Lost Customers"),
        (2, "Actual Values:"),
        (2, "- Recency: 309.00"),
        (2, "- Frequency: -8.00"),
        (2, "- Monetary: -0.00"),
        (7, "Cluster 7 (1,206 customers, 100.0% of total):"),
        (7, "- Recent customers (lower recency score)"),
        (7, "- High frequency shoppers"),
        (7, "- High spenders"),
        (7, "→ Best Customers"),
        (7, "Actual Values:"),
        (7, "- Recency: 300.00"),
        (7, "- Frequency: 1.12"),
        (7, "- Monetary: 2.67"),
    ]
    assert (tmp_path / REPORT).read_text(encoding="utf-8").count("\n* ") == 5


def test_rfm_job_publishes_empty_outputs_when_exports_have_no_valid_lines(
    spark, tmp_path
):
    (tmp_path / "export.csv").write_text(HEADER)
    rfm.run_rfm_job(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
    segments_df = rfm.read_segments(spark, str(tmp_path / "out"))
    assert (segments_df.columns, segments_df.count()) == (list(CUSTOMER_SEGMENTS), 0)
    assert json_reports.read_dashboard(
        spark, str(tmp_path / "out")
    ).country_data.isEmpty()


def test_rfm_job_fails_before_writing_when_all_exports_lack_a_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        HEADER.replace("UnitPrice", "Price") + "\n1,A,mug,1,3/7/2024 9:05,1,1,Lorsk"
    )
    with pytest.raises(MissingColumnsError, match="columns: UnitPrice$"):
        rfm.run_rfm_job(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_segmentation_job_selects_k_and_logs_report(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "tillscope"):
        clustered = publishing.segmentation_job(spark, small_dir).toArrow().to_pandas()
    k = laws.assert_good_segmentation(clustered)
    assert 2 <= k <= 9
    assert len(clustered) == len(laws.read_customers(small_dir))
    for message in (
        "Inertia with k = 10",
        f"Chosen k: {k}",
        f"Cluster 0 ({sum(clustered.Cluster == 0)} ",
        "Type ",
    ):
        assert message in caplog.text
    assert (
        "- High spenders" in caplog.text
        and f"- Monetary: {clustered.Cluster_Avg_Monetary.max():.2f}" in caplog.text
    )


def test_segmentation_job_validates_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_segmentation_job(spark, f"{tmp_path}/customers.csv", f"{tmp_path}/out")
    (tmp_path / "customers.csv").write_text("Recency,Frequency\n1,2\n")
    with pytest.raises(MissingColumnsError, match="CustomerID, Monetary"):
        run_segmentation_job(spark, f"{tmp_path}/customers.csv", f"{tmp_path}/out")


def test_resumed_pipeline_matches_uninterrupted_run(spark, small_dir, tmp_path):
    expected_df = publishing.invoices_to_segments_job(spark, small_dir)
    assert laws.assert_good_segmentation(expected_df.toArrow().to_pandas()) == 4

    exports_dir = unpack_exports(spark, small_dir)

    def run_pipeline():
        return run_invoices_to_segments(spark, exports_dir, str(tmp_path), AS_OF, k=4)

    with stopping_at(json_reports, "save_model"):
        run_pipeline()
    assert run_pipeline() == ["segmentation"]
    resumed_df = customer_csv.read_csv(
        spark, f"{tmp_path}/customer_clusters", {**CUSTOMER_SEGMENTS, **CLUSTER_COLUMNS}
    )
    assert resumed_df.columns == [*CUSTOMER_SEGMENTS, *CLUSTER_COLUMNS]
    assert_same_rows(resumed_df.select(expected_df.columns), expected_df)
    assert_same_rows(
        resumed_df.select(*CUSTOMER_SEGMENTS), rfm.read_segments(spark, str(tmp_path))
    )
    assert column(
        customer_csv.read_csv(spark, f"{tmp_path}/cluster_summary"), "Cluster"
    ) == ["0", "1", "2", "3"]

    assert run_pipeline() == []
    with open(f"{exports_dir}/new.csv", "w") as new_export:
        new_export.write(HEADER)
    assert run_pipeline() == ["rfm", "segmentation"]


def test_publish_audiences_removes_stale_segment_partitions(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    rules_df = create_local_dataframe(
        spark,
        [(1, "Top / 10%", 1, 1, 1, 4, 1, 4), (2, "", 2, 2, 1, 4, 1, 4)],
        "rule_no bigint, segment_name string, r_min int, r_max int, f_min int, f_max int, m_min int, m_max int",
    )
    scores_df = create_local_dataframe(
        spark,
        [("a", 111, 1), ("b", 222, 1)],
        "CustomerID string, RFM_Score bigint, Monetary double",
    )
    assert rows(
        publish_audiences(scores_df, rules_df, str(tmp_path)), "segment_name"
    ) == [("",), ("Top / 10%",)]
    assert (
        rows(
            publish_audiences(scores_df, rules_df.limit(0), str(tmp_path)),
            "segment_name",
        )
        == [("Unassigned",)] * 2
    )
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("audiences/segment=*")
    ] == ["segment=Unassigned"]


def test_backfill_fills_missing_months_and_restates_only_requested_months(
    spark, tmp_path
):
    path = str(tmp_path)
    dates = ("1/31/2024 23:59", "2/1/2024 0:00", "4/2/2024 9:00")
    lines_df = sold(spark, *(line(InvoiceDate=date) for date in dates))
    with stopping_at(
        backfill, "month_end_scores", lambda _, months: months[0].month == 4
    ):
        backfill.backfill_scores(lines_df, path, months_per_commit=2)
    assert backfill.backfill_scores(lines_df, path) == ["2024-04"]

    repriced_df = sold(
        spark, *(line(InvoiceDate=date, UnitPrice=5.0) for date in dates)
    )
    assert backfill.backfill_scores(repriced_df, path, restate=["2024-02"]) == [
        "2024-02"
    ]
    assert rows(
        backfill.read_history(spark, path),
        "snapshot_month",
        "Recency",
        "Frequency",
        "Monetary",
    ) == [
        ("2024-01", 0, 1, 1.0),
        ("2024-02", 29, 1, 10.0),
        ("2024-04", 28, 1, 3.0),
    ]


def test_merge_scores_inserts_updates_and_deletes(spark, tmp_path):
    def make_scores(*customers):
        return create_local_dataframe(
            spark, customers, "CustomerID string, Recency bigint, RFM_Score bigint"
        )

    merge_scores(
        make_scores(("gone", 1, 111), ("moved", 1, 111), ("older", 1, 111)),
        str(tmp_path),
    )
    latest_df = make_scores(("moved", 1, 222), ("new", 1, 333), ("older", 60, 111))
    assert rows(merge_scores(latest_df, str(tmp_path))) == [
        ("gone", 111, None, "removed"),
        ("moved", 111, 222, "changed"),
        ("new", None, 333, "added"),
        ("older", 111, 111, "same"),
    ]
    assert_same_rows(get_scores_table(spark, str(tmp_path)).read(), latest_df)
    assert set(column(merge_scores(latest_df, str(tmp_path)), "change_type")) == {
        "same"
    }
    assert_same_rows(get_scores_table(spark, str(tmp_path)).read(), latest_df)
