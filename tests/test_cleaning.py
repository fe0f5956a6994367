"""Tests for the cleaning rules, their order, and the audit of removed rows."""

import math

import numpy as np
import pytest

from tests.builders import HEADER, column, line, make_raw_lines, rows, sold, table
from tests.comparison import assert_same_rows
from tillscope.jobs.cleaning import (
    QUARANTINE,
    clean_exports,
    read_clean_lines,
    read_quarantine,
    run_cleaning_job,
)
from tillscope.operators import audit, cleaning, outliers
from tillscope.plans.outliers import approx_iqr_fences
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import INVOICE_LINE, MissingColumnsError
from tillscope.sources import tables


def test_deduplicates_before_normalizing_text(spark):
    raw_df = make_raw_lines(
        spark, line(Country="France"), line(Country="France"), line(Country="france")
    )
    assert column(cleaning.clean_lines(raw_df), "Country") == ["FRANCE", "FRANCE"]


def test_extra_column_affects_null_and_duplicate_checks_only_when_retained(spark):
    lines = [
        line(**{"Sales channel": channel}) for channel in ("web", "web", "shop", None)
    ]
    raw_df = table(spark, lines, {**INVOICE_LINE, "Sales channel": "string"})
    assert rows(
        cleaning.clean_transactions(raw_df, ["Sales channel"]), "Sales channel"
    ) == [("shop",), ("web",)]
    assert cleaning.clean_lines(raw_df).count() == 1


def test_preserves_extra_columns_by_name_across_files(spark, tmp_path):
    # Synthetic exports that all contain the same sale.
    sale = "100,A,mug,1,3/7/2024 9:05,1.0,1,Lorsk"
    files = [
        f"{HEADER}\n{sale}",
        f"till,{HEADER},Channel,till\n1,{sale}, web,NA\n1,{sale},NA,2",
        f"Channel,till,{HEADER}\n web,1,{sale}\n web,2,{sale}",
    ]
    (tmp_path / "exports").mkdir()
    for i, content in enumerate(files):
        (tmp_path / f"exports/{i}.csv").write_text(content)
    removed_counts = clean_exports(
        spark, f"{tmp_path}/exports", str(tmp_path), keep_extras=True
    )
    assert removed_counts == dict.fromkeys(audit.STEPS, 0) | {
        "missing": 1,
        "duplicate": 1,
    }
    extras = sorted(column(read_clean_lines(spark, str(tmp_path)), "extras"))
    assert extras == [
        [],
        [("Channel", " web"), ("till", "1")],
        [("Channel", " web"), ("till", "2")],
    ]


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    raw_df = make_raw_lines(
        spark, *(line(InvoiceNo=invoice_no) for invoice_no in ("C100", "c100", "100C"))
    )
    assert rows(cleaning.drop_cancelled(raw_df), "InvoiceNo") == [("100C",), ("c100",)]


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
        ([1, 2, math.nan, None], [1, 2]),
    ],
)
def test_iqr_fences_are_inclusive(spark, values, kept):
    amounts_df = create_local_dataframe(spark, zip(values), "amount double")
    assert (
        column(outliers.drop_outliers(amounts_df, "amount"), "amount", "amount") == kept
    )


def test_each_fence_is_computed_after_the_previous_filter(spark):
    lines_df = sold(
        spark, *[line()] * 4, line(UnitPrice=5.0), line(Quantity=100, UnitPrice=5.0)
    )
    assert cleaning.apply_outlier_filters(lines_df).count() == 4


def test_fences_are_unchanged_when_price_points_exceed_collect_limit(
    spark, small_dir, monkeypatch
):
    price_points = cleaning.prepare_outlier_price_points(
        tables.invoice_lines(spark, small_dir)
    )
    driver_fences = outliers.compute_exact_fences(price_points)
    monkeypatch.setattr(outliers, "MAX_FETCHED_PRICE_POINTS", 10)
    assert outliers.compute_exact_fences(price_points) == driver_fences


def test_approximate_quartiles_have_bounded_rank_error_and_exact_counts(
    spark, medium_dir
):
    lines_pdf = (
        cleaning.prepare_outlier_input(tables.invoice_lines(spark, medium_dir), [])
        .toArrow()
        .to_pandas()
    )
    for fence in approx_iqr_fences(spark, medium_dir).collect():
        values = lines_pdf[fence.column_name]
        rank_tolerance = 0.001 + 2 / len(values)
        for quartile, p in ((fence.q1, 0.25), (fence.q3, 0.75)):
            assert (
                np.quantile(values, p - rank_tolerance)
                <= quartile
                <= np.quantile(values, p + rank_tolerance)
            )
        below = values < fence.lower_fence - 1e-9
        above = values > fence.upper_fence + 1e-9
        assert (fence.rows_in, fence.rows_below, fence.rows_above) == (
            len(values),
            below.sum(),
            above.sum(),
        )
        lines_pdf = lines_pdf[~below & ~above]


def test_invoice_totals_count_a_repeated_product_once(spark):
    lines_df = sold(spark, line(Quantity=2), line(Quantity=3), line(StockCode="B"))
    assert (
        rows(
            cleaning.add_invoice_totals(lines_df),
            "ItemsPerTransaction",
            "UniqueItemsPerTransaction",
        )
        == [(6, 2)] * 3
    )


def test_audit_attributes_row_to_first_step_that_drops_it(spark):
    raw_df = make_raw_lines(
        spark,
        *[line(InvoiceNo="C1", Quantity=-1)] * 3,
        *[line(UnitPrice=math.nan)] * 2,
        line(),
    )
    removed_counts = dict(rows(audit.cleaning_audit(raw_df), "step", "rows_removed"))
    assert removed_counts == dict.fromkeys(audit.STEPS, 0) | {
        "missing": 2,
        "duplicate": 2,
        "cancelled": 1,
    }


@pytest.mark.parametrize("hot", [None, "hash(InvoiceNo) % 3 = 0"])
def test_job_reconciles_row_counts_and_overwrites_previous_output(
    spark, small_dir, tmp_path, monkeypatch, hot
):
    monkeypatch.setattr(audit, "hot_key_condition", lambda *_: hot)
    raw_df = tables.invoice_lines(spark, small_dir)
    removed_counts = run_cleaning_job(raw_df, str(tmp_path))
    clean_df = read_clean_lines(spark, str(tmp_path))
    assert_same_rows(clean_df, cleaning.clean_transactions(raw_df.repartition(5)))
    assert (
        dict(read_quarantine(spark, str(tmp_path)).groupBy("reason").count().collect())
        == removed_counts
    )
    assert sum(removed_counts.values()) + clean_df.count() == raw_df.count()

    run_cleaning_job(
        make_raw_lines(spark, line(), line(InvoiceNo="C1")), str(tmp_path), [QUARANTINE]
    )
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "quarantine").glob("reason=*")
    ] == ["reason=cancelled"]


def test_strict_mode_raises_on_unparseable_date_before_writing(spark, tmp_path):
    with pytest.raises(audit.UnreadableDateError, match="2024-03-07"):
        run_cleaning_job(
            make_raw_lines(spark, line(InvoiceDate="2024-03-07")),
            str(tmp_path),
            strict=True,
        )
    assert not any(tmp_path.iterdir())
    cancelled_df = make_raw_lines(spark, line(InvoiceNo="C1", InvoiceDate="2024-03-07"))
    assert run_cleaning_job(cancelled_df, str(tmp_path), strict=True)["cancelled"] == 1


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="Quantity, Country"):
        cleaning.clean_lines(make_raw_lines(spark, line()).drop("Quantity", "Country"))


def test_empty_input_returns_zero_counts_and_null_fences(spark):
    raw_df = make_raw_lines(spark)
    assert rows(audit.cleaning_audit(raw_df), "rows_in", "rows_out") == [(0, 0)] * 8
    price_points = cleaning.prepare_outlier_price_points(raw_df)
    report_df = outliers.fence_report(
        price_points, outliers.compute_exact_fences(price_points), "lines"
    )
    assert (
        rows(report_df, "rows_in", "q1", "upper_fence", "rows_above")
        == [(0, None, None, 0)] * 3
    )
