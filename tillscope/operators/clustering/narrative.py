"""Generate plain-text segmentation summaries for marketing teams."""

from collections.abc import Mapping
from itertools import groupby

from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.clustering.personas import ACTIONS
from tillscope.schemas import METRICS

ACTIONS_HEADING = "What to do for each persona:"

# Display text for the recency, frequency and monetary traits, in that order.
_TRAIT_DESCRIPTIONS = (
    {
        "recent": "Recent customers (lower recency score)",
        "less recent": "Less recent customers (higher recency score)",
    },
    {"high": "High frequency shoppers", "low": "Low frequency shoppers"},
    {"high": "High spenders", "low": "Low spenders"},
)

_PERSONA_DESCRIPTIONS = {
    "Best Customers": "well ahead of the other clusters on every count",
    "Loyal Customers": "somewhat ahead on every count",
    "Big Spenders": "seldom here, but lately, and with large baskets",
    "Lost Valuable Customers": "once worth a lot, and silent for a long time",
    "Lost Customers": "never bought much, and have stopped",
    "New/Low-Value Customers": "seen lately, with little business so far",
}


def describe_cluster(
    model: ClusterModel, cluster: int, sizes: Mapping[int, int]
) -> str:
    """Format a cluster's size, traits, persona and centre. `sizes` holds every non-empty cluster's customer count."""
    profile = model.portraits[cluster]
    size = sizes.get(cluster, 0)
    percentage = size / sum(sizes.values()) * 100 if size else 0
    return "\n".join(
        [
            f"Cluster {cluster} ({size:,} customers, {percentage:.1f}% of total):",
            *(
                f"- {descriptions[trait]}"
                for descriptions, trait in zip(_TRAIT_DESCRIPTIONS, profile.traits)
                if trait
            ),
            *(
                [f"→ {profile.persona}: {_PERSONA_DESCRIPTIONS[profile.persona]}"]
                if profile.persona
                else []
            ),
            "Actual Values:",
            *(
                f"- {metric}: {value:.2f}"
                for metric, value in zip(METRICS, model.original_centres[cluster])
            ),
        ]
    )


def describe_segmentation(model: ClusterModel, sizes: Mapping[int, int]) -> str:
    """Format one paragraph per cluster in order, including empty clusters, followed by the recommended actions."""
    actions = [
        f"* {' and '.join(personas)}: {action}"
        for action, personas in groupby(ACTIONS, ACTIONS.get)
    ]
    paragraphs = [describe_cluster(model, cluster, sizes) for cluster in model.centres]
    return "\n\n".join([*paragraphs, "\n".join([ACTIONS_HEADING, *actions])]) + "\n"
