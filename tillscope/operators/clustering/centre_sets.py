"""Evaluate multiple centre sets on the same customers without a separate scan per set.

The sets stay in a DataFrame with one row each. They are cross joined with the customers through an
equi-join on a hash bucket of CustomerID, and are broadcast if small enough.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.numbers import percentage
from tillscope.functions.sql import array, named
from tillscope.operators.clustering.model import (
    NEAREST_POSITION_EXPR,
    ClusterModel,
    build_centres,
)
from tillscope.operators.clustering.scaling import Scaling
from tillscope.runtime.frames import arrow_schema
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import (
    broadcast_if_small,
    get_parallelism,
    ensure_min_partitions,
)
from tillscope.schemas import METRICS, SCALED_METRICS, Schema, to_ddl

Z_SCORES = ("z_recency", "z_frequency", "z_monetary")
TRAITS = ("recency_trait", "frequency_trait", "spend_trait")
CENTRE_SCHEMA: Schema = {
    "centre_set": "string",
    "cluster_no": "int",
    **dict.fromkeys(SCALED_METRICS, "double"),
}

_CENTRE_PROFILE_SCHEMA: Schema = {
    "centre_set": "string",
    "position": "int",
    "Cluster": "int",
    **dict.fromkeys((*SCALED_METRICS, *METRICS, *Z_SCORES), "double"),
    **dict.fromkeys((*TRAITS, "Cluster_Type", "persona"), "string"),
}


def describe_clusters(
    customers: DataFrame, scaling: Scaling, centres: DataFrame
) -> DataFrame:
    """Return one row per centre, including empty clusters, using a single scan of the customers.

    Each row has the centre in scaled and original units, its type, z-scores, traits and persona,
    and the cluster's size, percentage of customers and inertia.
    """
    output_schema = arrow_schema(to_ddl(_CENTRE_PROFILE_SCHEMA))

    def profile_centre_set(table: pa.Table) -> pa.Table:
        name, rows = table["centre_set"][0].as_py(), []
        model = ClusterModel(
            scaling,
            build_centres(
                name, zip(*(column.to_pylist() for column in table.columns[1:]))
            ),
        )
        for position, (cluster, profile) in enumerate(model.portraits.items()):
            centre_values = (
                *model.centres[cluster],
                *model.original_centres[cluster],
                *profile.z_scores,
            )
            rows.append(
                (
                    name,
                    position,
                    cluster,
                    *centre_values,
                    *profile.traits,
                    profile.cluster_type,
                    profile.persona,
                )
            )
        return pa.table(list(zip(*rows)), schema=output_schema)

    cluster_stats = (
        _assign_nearest_centres(customers, scaling, _flatten_centre_sets(centres))
        .groupBy("centre_set", "position")
        .agg(*named(size="count(*)", inertia="sum(array_min(distances))"))
    )
    return (
        centres.select(*CENTRE_SCHEMA)
        .groupBy("centre_set")
        .applyInArrow(profile_centre_set, to_ddl(_CENTRE_PROFILE_SCHEMA))
        .join(cluster_stats, ["centre_set", "position"], "left")
        .fillna(0, ["size", "inertia"])
        .selectExpr(
            "*",
            f"{percentage('size', 'sum(size) OVER (PARTITION BY centre_set)')} AS percentage",
        )
        .drop("position")
    )


def compute_silhouette_scores(
    customers: DataFrame, scaling: Scaling, centres: DataFrame
) -> DataFrame:
    """Compute each set's mean silhouette score over all customers, using squared Euclidean distance.

    Pairwise distances are not needed: the mean squared distance from a point to a cluster's members
    is its squared distance to their mean plus their variance, so two scans give the exact score.
    """
    centre_sets = _flatten_centre_sets(centres)
    variance_expr = " + ".join(f"var_pop({name})" for name in SCALED_METRICS)
    moments = (
        _assign_nearest_centres(customers, scaling, centre_sets)
        .groupBy("centre_set", "position")
        .agg(
            *named(
                size="count(*)",
                mean=array(f"avg({name})" for name in SCALED_METRICS),
                spread=variance_expr,
            )
        )
        .groupBy("centre_set")
        .agg(
            *named(
                used="sort_array(collect_list(struct(position, size, mean, spread)))"
            )
        )
        .selectExpr(
            "*",
            "used.size AS sizes",
            "flatten(used.mean) AS means",
            "used.spread AS spreads",
        )
        .withColumn("used", col("used.position"))
    )
    mean_distances = (
        _assign_nearest_centres(
            customers,
            scaling,
            materialize(centre_sets.join(moments, "centre_set"), "cluster-moments"),
        )
        .selectExpr("*", "array_position(used, position) - 1 AS home")
        .selectExpr(
            "*",
            f"zip_with({_squared_distances_expr('means')}, spreads, (gap, spread) -> gap + spread) AS reach",
        )
        .selectExpr(
            "centre_set",
            "size(used) AS clusters_used",
            "reach[home] * try_divide(sizes[home], sizes[home] - 1) AS own",
            "array_min(filter(reach, (distance, place) -> place != home)) AS other",
        )
    )
    silhouette_expr = "coalesce(try_divide(other - own, greatest(own, other)), 0)"
    return mean_distances.groupBy("centre_set", "clusters_used").agg(
        *named(silhouette=f"IF(clusters_used > 1, avg({silhouette_expr}), NULL)")
    )


def _flatten_centre_sets(centres: DataFrame) -> DataFrame:
    """Flatten each set's centre coordinates into one array, ordered by cluster number."""
    sorted_centres_expr = f"sort_array(collect_list(struct(cluster_no, {array(SCALED_METRICS)} AS point)))"
    return centres.groupBy("centre_set").agg(
        *named(centres=f"flatten({sorted_centres_expr}.point)")
    )


def _assign_nearest_centres(
    customers: DataFrame, scaling: Scaling, centre_sets: DataFrame
) -> DataFrame:
    """Return one row per customer and set, with squared `distances` and the nearest centre's `position`."""
    num_buckets = get_parallelism(customers.sparkSession)
    points = scaling.transform(customers).selectExpr(
        *SCALED_METRICS, f"pmod(hash(CustomerID), {num_buckets}) AS share"
    )
    replicated_sets = broadcast_if_small(
        centre_sets.selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) AS share")
    )
    with_distances = (
        ensure_min_partitions(points)
        .join(replicated_sets, "share")
        .selectExpr("*", f"{_squared_distances_expr('centres')} AS distances")
    )
    return with_distances.selectExpr("*", f"{NEAREST_POSITION_EXPR} AS position")


def _squared_distances_expr(points_column: str) -> str:
    sum_of_squares = " + ".join(
        f"pow({name} - {points_column}[first + {axis}], 2D)"
        for axis, name in enumerate(SCALED_METRICS)
    )
    return f"transform(sequence(0, size({points_column}) - 1, {len(SCALED_METRICS)}), first -> {sum_of_squares})"
