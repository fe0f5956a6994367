"""Streaming customer segmentation, using either a fixed model or incrementally updated centroids."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.numbers import finite
from tillscope.functions.sql import array, named
from tillscope.operators.clustering.model import ClusterModel
from tillscope.runtime.filesystem import exists
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import METRICS, SCALED_METRICS, Schema, to_ddl
from tillscope.sources.json_reports import MODEL, load_model, save_model
from tillscope.sources.keyed_table import KeyedTable
from tillscope.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    start_append_query,
    start,
)

ASSIGNMENT: Schema = {
    "CustomerID": "string",
    "Cluster": "int",
    "Cluster_Type": "string",
    "distance": "double",
    "imputed": "boolean",
}
STREAMING_CENTROID: Schema = {
    "Cluster": "int",
    "Cluster_Type": "string",
    **dict.fromkeys((*SCALED_METRICS, *METRICS), "double"),
    "weight": "double",
    "customers_seen": "bigint",
}


class _MovingCentre(NamedTuple):
    position: Sequence[float]
    weight: float = 0.0
    customers_seen: int = 0

    def absorb(self, count: int, mean: Sequence[float]) -> "_MovingCentre":
        weight = self.weight + count
        position = [
            old + (new - old) * count / weight
            for old, new in zip(self.position, mean, strict=True)
        ]
        return _MovingCentre(position, weight, self.customers_seen + count)


def start_cluster_assignment(
    customers_df: DataFrame,
    model: ClusterModel,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append each record's cluster assignment and distance to the centroid.

    The first run saves `model` to `output_dir`, and every restart uses that saved copy.
    """
    model = _load_or_save_model(customers_df.sparkSession, model, output_dir)
    is_imputed = " OR ".join(f"{finite(metric)} IS NULL" for metric in METRICS)
    assignments_df = model.attach_profile(model.locate(customers_df)).selectExpr(
        "CustomerID",
        "Cluster",
        "Cluster_Type",
        "sqrt(squared_distance) AS distance",
        f"{is_imputed} AS imputed",
    )
    return [start_append_query(assignments_df, f"{output_dir}/assignments", trigger)]


def read_assignments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the committed cluster assignments."""
    return spark.read.schema(to_ddl(ASSIGNMENT)).parquet(f"{output_dir}/assignments")


def start_centroid_updates(
    customers_df: DataFrame,
    model: ClusterModel,
    output_dir: str,
    half_life: float,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Update a model's centroids using streaming k-means with exponential decay.

    Each centroid is the weighted mean of the records assigned to it so far. A record's weight halves for
    every `half_life` records in later micro-batches. Feature scaling stays fixed. Each micro-batch starts
    from the centroids stored by the previous one, so retries are idempotent.
    """
    spark = customers_df.sparkSession
    initial_model = _load_or_save_model(spark, model, output_dir)
    table = _centroid_table(spark, output_dir)

    def load_previous_centroids(batch_id: int) -> dict[int, _MovingCentre]:
        if batch_id == 0:
            return {
                cluster_id: _MovingCentre(position)
                for cluster_id, position in initial_model.centres.items()
            }
        state_df = table.read(before=batch_id).selectExpr(
            "Cluster", array(SCALED_METRICS), "weight", "customers_seen"
        )
        return {
            cluster_id: _MovingCentre(*state)
            for cluster_id, *state in state_df.collect()
        }

    def build_model(centroids: dict[int, _MovingCentre]) -> ClusterModel:
        return ClusterModel(
            initial_model.scaling,
            {
                cluster_id: centroid.position
                for cluster_id, centroid in centroids.items()
            },
        )

    def update_centroids(batch_df: DataFrame, batch_id: int) -> None:
        centroids = load_previous_centroids(batch_id)
        assigned_df = initial_model.scaling.transform(
            build_model(centroids).locate(batch_df)
        )
        mean_expr = array(f"avg({name})" for name in SCALED_METRICS)
        cluster_stats = (
            assigned_df.groupBy("Cluster")
            .agg(*named(size="count(*)", mean=mean_expr))
            .collect()
        )

        decay = 0.5 ** (sum(stats.size for stats in cluster_stats) / half_life)
        centroids = {
            cluster_id: centroid._replace(weight=decay * centroid.weight)
            for cluster_id, centroid in centroids.items()
        }
        for stats in cluster_stats:
            centroids[stats.Cluster] = centroids[stats.Cluster].absorb(
                stats.size, stats.mean
            )

        updated_model = build_model(centroids)
        rows = [
            (
                cluster_id,
                updated_model.portraits[cluster_id].cluster_type,
                *position,
                *updated_model.original_centres[cluster_id],
                weight,
                num_seen,
            )
            for cluster_id, (position, weight, num_seen) in centroids.items()
        ]
        table.upsert(
            create_local_dataframe(spark, rows, to_ddl(STREAMING_CENTROID)).coalesce(1),
            batch_id,
        )

    return [
        start(
            spark,
            customers_df.writeStream.foreachBatch(update_centroids),
            table.path,
            trigger,
        )
    ]


def read_centroids(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current centroids with their decayed weights and cumulative record counts."""
    return _centroid_table(spark, output_dir).read()


def _load_or_save_model(
    spark: SparkSession, model: ClusterModel, output_dir: str
) -> ClusterModel:
    if not exists(spark, f"{output_dir}/{MODEL}"):
        save_model(spark, model, output_dir)
    return load_model(spark, output_dir)


def _centroid_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/centres", ["Cluster"])
