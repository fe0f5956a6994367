"""Assign marketing labels to clusters based on each centre's z-scores across all centres."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

ZScore = float | None
ZScoreRange = tuple[float, float] | None

# Open z-score intervals. ANY also matches a metric with zero variance across the centres.
ANY = None
LOW = (-math.inf, -0.5)
BELOW_MEAN = (-math.inf, 0.0)
HIGH = (0.5, math.inf)
ABOVE_MEAN = (0.0, math.inf)

# Each rule is a label and its recency, frequency and monetary z-score ranges; the first match wins.
CLUSTER_TYPES = (
    ("Best Customers", BELOW_MEAN, ABOVE_MEAN, ABOVE_MEAN),
    ("Lost Customers", ABOVE_MEAN, BELOW_MEAN, ANY),
    ("Big Spenders", BELOW_MEAN, ANY, ABOVE_MEAN),
    ("Loyal Customers", ANY, ABOVE_MEAN, ANY),
    ("New Customers", BELOW_MEAN, ANY, ANY),
    ("Average Customers", ANY, ANY, ANY),
)
PERSONAS = (
    ("Best Customers", LOW, HIGH, HIGH),
    ("Loyal Customers", BELOW_MEAN, ABOVE_MEAN, ABOVE_MEAN),
    ("Big Spenders", LOW, BELOW_MEAN, ABOVE_MEAN),
    ("Lost Valuable Customers", HIGH, ABOVE_MEAN, ABOVE_MEAN),
    ("Lost Customers", HIGH, BELOW_MEAN, BELOW_MEAN),
    ("New/Low-Value Customers", BELOW_MEAN, BELOW_MEAN, BELOW_MEAN),
)

# The marketing action recommended for each persona.
ACTIONS = {
    "Best Customers": "Reward and engage with loyalty programs",
    "Loyal Customers": "Reward and engage with loyalty programs",
    "Big Spenders": "Encourage more frequent visits with personalized offers",
    "Lost Valuable Customers": "Re-engagement campaign with special incentives",
    "Lost Customers": "Survey to understand churn reasons",
    "New/Low-Value Customers": "Nurture with entry-level promotions",
}

# Trait labels for low and high recency, frequency and monetary z-scores.
_TRAIT_RULES = (
    (("recent", LOW), ("less recent", HIGH)),
    (("low", LOW), ("high", HIGH)),
    (("low", LOW), ("high", HIGH)),
)


class ClusterProfile(NamedTuple):
    """A centre's z-scores and the labels derived from them. Cluster type and persona can disagree."""

    z_scores: tuple[ZScore, ...]

    @property
    def cluster_type(self) -> str:
        return _find_first_matching_label(CLUSTER_TYPES, self.z_scores)

    @property
    def persona(self) -> str | None:
        return _find_first_matching_label(PERSONAS, self.z_scores)

    @property
    def traits(self) -> tuple[str | None, ...]:
        return tuple(
            _find_first_matching_label(rules, [z_score])
            for rules, z_score in zip(_TRAIT_RULES, self.z_scores, strict=True)
        )


def build_cluster_profiles(centres: Sequence[Sequence[float]]) -> list[ClusterProfile]:
    """Build one profile per centre. Centres are weighted equally, regardless of cluster size."""
    z_scores_by_metric = [_compute_z_scores(values) for values in zip(*centres)]
    return [ClusterProfile(z_scores) for z_scores in zip(*z_scores_by_metric)]


def _compute_z_scores(values: Sequence[float]) -> list[ZScore]:
    """Compute z-scores using the sample standard deviation. All are None if the variance is zero.

    Sums use exact fractions of the decimal representations, so floating-point error cannot push
    a centre at the mean, such as 0.2 between 0.1 and 0.3, above or below it.
    """
    exact_values = [Fraction(repr(float(value))) for value in values]
    mean = sum(exact_values) / len(exact_values)
    deviations = [value - mean for value in exact_values]
    sum_of_squares = sum(deviation**2 for deviation in deviations)
    if not sum_of_squares:
        return [None] * len(values)
    return [
        math.copysign(
            math.sqrt(deviation**2 * (len(values) - 1) / sum_of_squares), deviation
        )
        for deviation in deviations
    ]


def _find_first_matching_label(
    rules: Sequence[tuple], z_scores: Sequence[ZScore]
) -> str | None:
    def is_in_range(bounds: ZScoreRange, z_score: ZScore) -> bool:
        return bounds is ANY or (
            z_score is not None and bounds[0] < z_score < bounds[1]
        )

    return next(
        (label for label, *ranges in rules if all(map(is_in_range, ranges, z_scores))),
        None,
    )
