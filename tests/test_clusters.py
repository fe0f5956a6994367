"""Tests for feature scaling, cluster assignment with predefined centres, and cluster profiling."""

import math

import numpy as np
import pytest

from tests import kmeans_laws as laws
from tests.builders import IDENTITY_SCALING, column, make_metrics, rows
from tillscope.operators.clustering import centre_sets, reports
from tillscope.operators.clustering.model import ClusterModel, read_centre_set
from tillscope.operators.clustering.personas import (
    ACTIONS,
    ClusterProfile,
    build_cluster_profiles,
)
from tillscope.operators.clustering.scaling import MetricScale, fit_scaling
from tillscope.plans.clusters import cluster_silhouette
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import SCALED_METRICS, MissingColumnsError, to_ddl
from tillscope.sources import json_reports, tables


def test_scaling_matches_hand_computed_values(spark):
    customers_df = make_metrics(
        spark,
        zip(
            [1, 2, 3, 4, 5, 20],
            [1, 1, 1, 1, 1, 9],
            [1, 3, math.inf, None, math.nan, None],
        ),
    )
    assert fit_scaling(customers_df).scales == (
        MetricScale("Recency", fill=3.5, median=3.5, iqr=2.5),
        MetricScale("Frequency", fill=1, median=1, iqr=1),
        MetricScale("Monetary", fill=2, median=2, iqr=1),
    )


@pytest.mark.parametrize("size", [7, 40, 1001])
def test_quartiles_include_imputed_values(spark, size):
    rng = np.random.default_rng(size)
    points = rng.lognormal(size=(size, 3))
    points[1:][rng.random((size - 1, 3)) < [0.05, 0.3, 0.45]] = np.nan
    customers_df = make_metrics(spark, points)
    scaled_pdf = fit_scaling(customers_df).transform(customers_df).toArrow().to_pandas()
    assert scaled_pdf[list(SCALED_METRICS)].to_numpy() == pytest.approx(
        laws.scale(scaled_pdf)
    )


def test_scaling_rejects_missing_columns_and_metrics_without_finite_values(spark):
    with pytest.raises(ValueError, match="Monetary has no finite value"):
        fit_scaling(make_metrics(spark, [(1, 1, math.inf)]))
    with pytest.raises(MissingColumnsError, match="CustomerID"):
        fit_scaling(make_metrics(spark, [(1, 1, 1)]).drop("CustomerID"))


def test_profiles_cover_all_cluster_types_and_personas():
    expected = {
        (10, 13, 900): ("Best Customers", "Best Customers"),
        (90, 1, 100): ("Lost Customers", "Lost Customers"),
        (10, 1, 900): ("Big Spenders", "Big Spenders"),
        (90, 9, 900): ("Loyal Customers", "Lost Valuable Customers"),
        (10, 1, 100): ("New Customers", "New/Low-Value Customers"),
        (90, 5, 100): ("Average Customers", None),
    }
    assert [
        (profile.cluster_type, profile.persona)
        for profile in build_cluster_profiles(list(expected))
    ] == list(expected.values())
    assert ClusterProfile((-0.2, 0.2, 0.2)).persona == "Loyal Customers"
    assert ClusterProfile((0.6, -0.6, 0.5)).traits == ("less recent", "low", None)


def test_z_scores_are_none_without_variance_and_zero_at_the_mean():
    (profile,) = build_cluster_profiles([(1, 2, 3)])
    assert (profile.z_scores, profile.cluster_type, profile.persona) == (
        (None, None, None),
        "Average Customers",
        None,
    )
    assert build_cluster_profiles([(0.1, 0.1, 0), (0.2, 0.1, 0), (0.3, 0.1, 0)])[
        1
    ].z_scores == (0, None, None)


def test_ties_resolve_to_lowest_cluster_number(spark):
    model = ClusterModel(IDENTITY_SCALING, {9: (2, 0, 0), 4: (0, 0, 0), 7: (2, 0, 0)})
    assert column(
        model.assign(make_metrics(spark, [(1, 0, 0), (3, 0, 0)])),
        "Cluster",
        "CustomerID",
    ) == [4, 7]


@pytest.mark.parametrize(
    ("centres", "complaint"),
    [
        ([("other", 0, 0, 0, 0)], "no centre set"),
        ([("wanted", 0, math.nan, 0, 0)], "finite"),
        ([("wanted", 0, 0, 0, 0), ("wanted", 0, 1, 0, 0)], "two centres"),
    ],
)
def test_invalid_centres_raise_value_error(spark, centres, complaint):
    schema = "centre_set string, cluster_no int, " + ", ".join(
        f"{name} double" for name in SCALED_METRICS
    )
    with pytest.raises(ValueError, match=complaint):
        ClusterModel(
            IDENTITY_SCALING,
            read_centre_set(create_local_dataframe(spark, centres, schema), "wanted"),
        )


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = ClusterModel(
        IDENTITY_SCALING, {3: (0.1 + 0.2, -1e-300, 1 / 3), 10: (0, 0, 0)}
    )
    json_reports.save_model(spark, model, str(tmp_path))
    assert json_reports.load_model(spark, str(tmp_path)) == model


def test_constant_metric_has_null_feature_importance(spark):
    customers_df = make_metrics(
        spark, [(0, 0.1, 1), (0, 0.1, 3), (10, 0.1, 1), (10, 0.1, 3), (10, 0.1, 2)]
    )
    importance_df = reports.feature_importance(
        customers_df, ClusterModel(IDENTITY_SCALING, {0: (0, 0, 2), 1: (10, 0, 2)})
    )
    assert dict(rows(importance_df, "feature", "importance")) == {
        "Recency": 1,
        "Frequency": None,
        "Monetary": 0,
    }


def brute_force_silhouette(points, centres):
    labels = laws.distances(points, centres).argmin(axis=1)
    non_empty_clusters = set(labels)
    if len(non_empty_clusters) < 2:
        return len(non_empty_clusters), None
    scores = []
    for cluster, distances in zip(labels, laws.distances(points, points)):
        num_other_members = (labels == cluster).sum() - 1
        intra_distance = distances[labels == cluster].sum() / max(num_other_members, 1)
        inter_distance = min(
            distances[labels == other].mean()
            for other in non_empty_clusters - {cluster}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if num_other_members
            else 0
        )
    return len(non_empty_clusters), pytest.approx(np.mean(scores), rel=1e-9)


def test_silhouette_scores_match_brute_force(spark, small_dir):
    points = laws.scale(laws.read_customers(small_dir))
    centres_pdf = (
        tables.read_table(spark, small_dir, "segment_centres")
        .toArrow()
        .to_pandas()
        .sort_values("cluster_no")
    )
    assert {
        name: tuple(stats)
        for name, *stats in cluster_silhouette(spark, small_dir).collect()
    } == {
        name: brute_force_silhouette(points, group[list(SCALED_METRICS)].to_numpy())
        for name, group in centres_pdf.groupby("centre_set")
    }


def test_silhouette_handles_duplicate_points_and_singleton_and_empty_clusters(spark):
    points = np.array([(0, 0, 0), (0, 0, 0), (9, 0, 0)])
    centres = np.array([(50, 0, 0), (0, 0, 0), (9, 0, 0)])
    centres_df = create_local_dataframe(
        spark,
        [("set", cluster_no, *centre) for cluster_no, centre in enumerate(centres)],
        to_ddl(centre_sets.CENTRE_SCHEMA),
    )
    assert rows(
        centre_sets.compute_silhouette_scores(
            make_metrics(spark, points), IDENTITY_SCALING, centres_df
        )
    ) == [("set", 2, pytest.approx(2 / 3))]


@pytest.mark.parametrize("sets", [0, 2, 60])
def test_describes_any_number_of_centre_sets_in_one_scan(spark, small_dir, sets):
    customers_df = tables.customer_metrics(spark, small_dir)
    coordinate_exprs = (f"double(id % 97) AS {name}" for name in SCALED_METRICS)
    centres_df = spark.range(100 * sets).selectExpr(
        "string(id DIV 100) AS centre_set",
        "int(id % 100) AS cluster_no",
        *coordinate_exprs,
    )
    summary_df = centre_sets.describe_clusters(
        customers_df, IDENTITY_SCALING, centres_df
    )
    assert (
        summary_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") <= 1
    )
    sizes = column(summary_df, "size")
    assert (len(sizes), sum(sizes)) == (100 * sets, sets * customers_df.count())
    assert (
        centre_sets.compute_silhouette_scores(
            customers_df, IDENTITY_SCALING, centres_df
        ).count()
        == sets
    )


def test_persona_actions_match_expected_text():
    assert ACTIONS == {
        "Best Customers": "Reward and engage with loyalty programs",
        "Loyal Customers": "Reward and engage with loyalty programs",
        "Big Spenders": "Encourage more frequent visits with personalized offers",
        "Lost Valuable Customers": "Re-engagement campaign with special incentives",
        "Lost Customers": "Survey to understand churn reasons",
        "New/Low-Value Customers": "Nurture with entry-level promotions",
    }
