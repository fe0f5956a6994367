"""A reusable customer segmentation model, consisting of feature scaling and numbered cluster centres."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.numbers import squared_distances
from tillscope.functions.sql import array, double, lookup, named, string
from tillscope.operators.clustering.personas import (
    ACTIONS,
    ClusterProfile,
    build_cluster_profiles,
)
from tillscope.operators.clustering.scaling import Scaling
from tillscope.schemas import METRICS, SCALED_METRICS, require_columns

# Zero-based index of the first minimum in the array column `distances`. The coalesce makes it non-nullable;
# otherwise a join on it would add a null check that recomputes all the distances.
NEAREST_POSITION_EXPR = (
    "coalesce(int(array_position(distances, array_min(distances))) - 1, 0)"
)

# Centre coordinates in scaled units, keyed by cluster number.
Centres = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class ClusterModel:
    """Nearest-centre model. Scoring is a projection, so it needs no shuffle and also works on streams."""

    scaling: Scaling
    centres: Centres

    def __post_init__(self) -> None:
        if not all(
            math.isfinite(value) for centre in self.centres.values() for value in centre
        ):
            raise ValueError("Every coordinate of a cluster centre must be finite")
        sorted_centres = {
            cluster: tuple(map(float, self.centres[cluster]))
            for cluster in sorted(self.centres)
        }
        object.__setattr__(self, "centres", sorted_centres)

    @cached_property
    def portraits(self) -> dict[int, ClusterProfile]:
        """Each cluster's profile: its type, z-scores, traits and persona."""
        return dict(
            zip(self.centres, build_cluster_profiles(list(self.centres.values())))
        )

    @cached_property
    def original_centres(self) -> dict[int, tuple[float, ...]]:
        """The centres in original units (days, invoice count and spend)."""
        return {
            cluster: self.scaling.to_original(centre)
            for cluster, centre in self.centres.items()
        }

    @property
    def distances(self) -> str:
        """SQL expression for the squared distances from the scaled columns to each centre, in cluster order."""
        return squared_distances(SCALED_METRICS, self.centres.values())

    def locate(self, customers: DataFrame) -> DataFrame:
        """Add the nearest `Cluster` and the `squared_distance` to it. Ties go to the lowest cluster number."""
        require_columns(customers, METRICS)
        return (
            self.scaling.transform(customers)
            .selectExpr("*", f"{self.distances} AS distances")
            .selectExpr(
                "*",
                f"coalesce({array(map(str, self.centres))}[{NEAREST_POSITION_EXPR}], 0) AS Cluster",
                "array_min(distances) AS squared_distance",
            )
            .drop("distances", *SCALED_METRICS)
        )

    def attach_profile(self, assignments: DataFrame) -> DataFrame:
        """Add each row's cluster type and cluster centre in original units."""
        types = {
            cluster: string(profile.cluster_type)
            for cluster, profile in self.portraits.items()
        }
        profile_exprs = {"Cluster_Type": lookup("Cluster", types)}
        for axis, metric in enumerate(METRICS):
            values = {
                cluster: double(centre[axis])
                for cluster, centre in self.original_centres.items()
            }
            profile_exprs[f"Cluster_Avg_{metric}"] = lookup("Cluster", values)
        return assignments.select("*", *named(**profile_exprs))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Append each customer's cluster, cluster type and centre, leaving the input columns unchanged."""
        return self.attach_profile(self.locate(customers).drop("squared_distance"))

    def recommend_actions(self, customers: DataFrame) -> DataFrame:
        """Return each customer's cluster, persona and action. The last two are null if no persona matches."""
        personas = {
            cluster: profile.persona for cluster, profile in self.portraits.items()
        }
        return self.locate(customers).select(
            "CustomerID",
            "Cluster",
            *named(
                persona=lookup(
                    "Cluster",
                    {cluster: string(name) for cluster, name in personas.items()},
                ),
                action=lookup(
                    "Cluster",
                    {
                        cluster: string(ACTIONS.get(name))
                        for cluster, name in personas.items()
                    },
                ),
            ),
        )


def build_centres(name: str, rows: Iterable[Sequence[float]]) -> Centres:
    """Build a centre set from (cluster number, *coordinates) rows. Cluster numbers must be unique."""
    centres = {}
    for cluster, *centre in rows:
        if cluster in centres:
            raise ValueError(
                f"The centre set {name!r} has two centres numbered {cluster}"
            )
        centres[cluster] = centre
    if not centres:
        raise ValueError(f"There is no centre set {name!r}")
    return centres


def read_centre_set(df: DataFrame, name: str) -> Centres:
    """Read the named `centre_set` from a table of manually defined centres. The set must exist."""
    centre_set = df.filter(col("centre_set") == name)
    return build_centres(
        name, centre_set.select("cluster_no", *SCALED_METRICS).collect()
    )
