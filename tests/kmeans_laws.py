"""Brute-force reference implementations of scaling and k-means, and invariants that every fit must satisfy."""

import numpy as np
import pandas as pd
import pytest

from tillscope.schemas import METRICS


def read_customers(data_dir: str) -> pd.DataFrame:
    """Read the customer metrics table, indexed by customer id, with metric columns renamed to match `METRICS`."""
    customers = pd.read_parquet(f"{data_dir}/customer_metrics.parquet").set_index(
        "customerid"
    )
    return customers.rename(columns={metric.lower(): metric for metric in METRICS})


def scale(customers: pd.DataFrame, points: np.ndarray | None = None) -> np.ndarray:
    """Scale the customer metrics, or unscaled `points` if given, using the customers' median and IQR."""
    values = customers[list(METRICS)].astype(float).replace([np.inf, -np.inf], np.nan)
    imputed = values.fillna(values.median()).to_numpy()
    q1, median, q3 = np.quantile(imputed, [0.25, 0.5, 0.75], axis=0)
    return ((imputed if points is None else points) - median) / np.where(
        q3 > q1, q3 - q1, 1
    )


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def lloyd_step(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia from ten standard k-means++ runs on all points."""
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        while not np.allclose(
            centroids, new_centroids := lloyd_step(points, centroids), atol=1e-3
        ):
            centroids = new_centroids
        inertias.append(distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def assert_good_fit(points: np.ndarray, centroids: np.ndarray) -> None:
    """Assert that no cluster is empty, the fit has converged, and inertia is at most 10% above a reference fit."""
    sq_distances = distances(points, centroids)
    inertia = sq_distances.min(axis=1).sum()
    assert len(set(sq_distances.argmin(axis=1))) == len(centroids)
    assert (
        distances(points, lloyd_step(points, centroids)).min(axis=1).sum()
        >= 0.99 * inertia
    )
    assert inertia <= 1.1 * best_inertia(points, len(centroids)) + 1e-20


def assert_cluster_stats_match(
    points: np.ndarray, clusters: pd.DataFrame, centroids: np.ndarray
) -> None:
    """Assert that the reported cluster sizes and inertias match a nearest-centroid assignment."""
    sq_distances = distances(points, centroids)
    labels = sq_distances.argmin(axis=1)
    assert list(clusters["size"]) == list(np.bincount(labels, minlength=len(centroids)))
    assert list(clusters["inertia"]) == pytest.approx(
        np.bincount(labels, sq_distances.min(axis=1), len(centroids)), rel=1e-9
    )


def assert_good_segmentation(clustered: pd.DataFrame) -> int:
    """Check the k-means invariants on customers with their five cluster columns, and return the cluster count."""
    profile = clustered[
        ["Cluster", *(f"Cluster_Avg_{metric}" for metric in METRICS)]
    ].drop_duplicates()
    profile = profile.set_index("Cluster").sort_index()
    assert list(profile.index) == list(range(len(profile)))
    points = scale(clustered)
    centroids = scale(clustered, profile.to_numpy())
    assert list(distances(points, centroids).argmin(axis=1)) == list(
        clustered["Cluster"]
    )
    assert_good_fit(points, centroids)
    return len(profile)
