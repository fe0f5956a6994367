"""Tests for score binning, the equal-width fallback, segment rules and table validation."""

import math

import numpy as np
import pytest

from tests.builders import column, make_metrics, rows
from tillscope.operators import quality, rfm, scoring, segments
from tillscope.plans.scoring import approx_rfm_scores
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import MissingColumnsError
from tillscope.sources import tables


def make_customers_with_equal_metrics(spark, values):
    """Create one customer per value, with all three RFM metrics set to that value."""
    return make_metrics(spark, [(value,) * 3 for value in values])


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        pytest.param([1, 2, 3, 4, 5], [1, 1, 2, 3, 4], id="quartiles"),
        pytest.param(
            [1, 1, 1, 1, 49, 50, 97, 145, 193],
            [1, 1, 1, 1, 1, 2, 2, 3, 4],
            id="equal widths",
        ),
        pytest.param([7, 7], [2, 2], id="constant"),
        pytest.param(
            [1, 2, None, math.nan, math.inf], [1, 4, None, None, None], id="gaps"
        ),
        pytest.param([None, math.nan], [None, None], id="nothing finite"),
    ],
)
def test_score_assigns_expected_bins(spark, values, bins):
    scores_df = scoring.score(make_customers_with_equal_metrics(spark, values))
    assert column(scores_df, "RFM_Score", "CustomerID") == [
        bin_no and 100 * bin_no + 11 * (5 - bin_no) for bin_no in bins
    ]


def test_higher_is_better_reverses_scores(spark):
    customers_df = make_metrics(spark, [(1, 9, 900), (300, 1, 5)])
    assert column(scoring.score(customers_df), "RFM_Score", "CustomerID") == [111, 444]
    assert column(
        scoring.score(customers_df, higher_is_better=True), "RFM_Score", "CustomerID"
    ) == [444, 111]


def test_bin_edges_and_method_are_determined_per_group(spark):
    customers_df = make_customers_with_equal_metrics(
        spark, [1, 2, 3, 4, 100, 1, 1, 1, 4, 100, 7]
    ).selectExpr("*", "CustomerID DIV 5 AS market")
    scores_df = scoring.score_within(customers_df, "market")
    assert column(scores_df, "R_score", "CustomerID") == [
        1,
        1,
        2,
        3,
        4,
        1,
        1,
        1,
        1,
        4,
        2,
    ]
    assert column(scores_df.where("market = 2"), "RFM_Score") == [233]


def test_bin_edges_and_histograms_handle_empty_and_constant_metrics(spark):
    customers_df = make_metrics(spark, [(None, 3, 0), (math.inf, 3, 16)])
    assert rows(
        scoring.score_edges(customers_df), "metric", "value_count", "method", "edge_1"
    ) == [
        ("Frequency", 2, "equal_width", 3),
        ("Monetary", 2, "quartile", 4),
        ("Recency", 0, None, None),
    ]
    histograms_df = rfm.rfm_distributions(customers_df)
    assert histograms_df.count() == 32
    assert rows(
        histograms_df.where("customer_count > 0"), "metric", "bin_no", "percentage"
    ) == [
        ("Frequency", 1, 100),
        ("Monetary", 1, 50),
        ("Monetary", 16, 50),
    ]


def test_approximate_scores_differ_only_near_bin_edges(spark, medium_dir):
    exact = (
        scoring.score(tables.customer_metrics(spark, medium_dir))
        .toArrow()
        .to_pandas()
        .set_index("CustomerID")
    )
    approximate = (
        approx_rfm_scores(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("CustomerID")
        .loc[exact.index]
    )
    for metric, score_col in (
        ("Recency", "R_score"),
        ("Frequency", "F_score"),
        ("Monetary", "M_score"),
    ):
        assert approximate[score_col].isna().equals(exact[score_col].isna())
        values = exact.loc[exact[score_col].notna(), metric]
        tolerance = 0.001 + 2 / len(values)
        near_edge = sum(
            values.between(*np.quantile(values, [p - tolerance, p + tolerance]))
            for p in (0.25, 0.5, 0.75)
        )
        interior_ids = values.index[near_edge == 0]
        assert approximate.loc[interior_ids, score_col].equals(
            exact.loc[interior_ids, score_col]
        )


def test_approximate_scores_handle_ties_non_finite_values_and_empty_metrics(spark):
    customers_df = make_metrics(
        spark,
        zip([1, 1, 1, 1, 60, 193, math.nan], [2, 2, 2, 2, 2, 2, math.inf], [None] * 7),
    )
    assert rows(
        scoring.score_approximately(customers_df),
        "CustomerID",
        "R_score",
        "F_score",
        "M_score",
    ) == [
        *((customer_id, 1, 3, None) for customer_id in range(4)),
        (4, 2, 3, None),
        (5, 4, 3, None),
        (6, None, None, None),
    ]


def test_lowest_matching_rule_number_takes_precedence_and_inverted_range_never_matches(
    spark,
):
    rules_df = create_local_dataframe(
        spark,
        [
            (1, "Nobody", 4, 1, 1, 4, 1, 4),
            (7, "Wide", -(2**31), 2, 0, 2**31 - 1, 1, 4),
            (3, "Top", 1, 1, 1, 1, 1, 1),
        ],
        "rule_no bigint, segment_name string, r_min int, r_max int, f_min int, f_max int, m_min int, m_max int",
    )
    scores_df = create_local_dataframe(
        spark, zip([None, 111, 244, 311]), "RFM_Score bigint"
    )
    assert rows(segments.apply_rules(scores_df, rules_df)) == [
        (None, None, "Unassigned"),
        (111, 3, "Top"),
        (244, 7, "Wide"),
        (311, None, "Unassigned"),
    ]


def test_validation_error_lists_all_missing_columns(spark, small_dir):
    with pytest.raises(
        MissingColumnsError, match="R_score, F_score, M_score, RFM_Score"
    ):
        quality.validate_table(
            tables.read_table(spark, small_dir, "customer_metrics"), guard=True
        )


def test_quality_report_handles_empty_table_with_missing_metrics(spark):
    df = create_local_dataframe(spark, [], "`odd.name` double, Monetary string")
    validation_results, summary = quality.quality_report(df).first()
    assert "recency" in validation_results.missing_columns
    assert validation_results.type_issues == {"monetary": ("double", "string")}
    assert validation_results.null_counts == {"odd.name": 0, "monetary": 0}
    assert (summary.customer_count, summary.rfm_summary["recency"]["mean"]) == (0, None)
    assert (
        rows(quality.null_counts(df), "row_count", "null_percentage") == [(0, None)] * 2
    )
