"""Rule-based customer segmentation from RFM scores."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillscope.functions.sql import case_when, named, string
from tillscope.operators.rfm import metric_statistics_exprs
from tillscope.schemas import METRICS

UNASSIGNED = "Unassigned"
SCORE_PAIRS = ("FM", "RM", "RF")


class SegmentRule(NamedTuple):
    """A segment name and the inclusive range that each score must lie in."""

    name: str
    recency: tuple[int, int] = (1, 4)
    frequency: tuple[int, int] = (1, 4)
    monetary: tuple[int, int] = (1, 4)

    @property
    def condition(self) -> str:
        ranges = {
            "R_score": self.recency,
            "F_score": self.frequency,
            "M_score": self.monetary,
        }
        return " AND ".join(
            f"{score_column} BETWEEN {low} AND {high}"
            for score_column, (low, high) in ranges.items()
        )


# The first matching rule applies. The established segment names are kept even though 4 is the worst score.
STANDARD_SEGMENTS = (
    SegmentRule("Champions", recency=(4, 4), monetary=(4, 4)),
    SegmentRule("Loyal Customers", recency=(4, 4)),
    SegmentRule("At Risk Customers", recency=(3, 3), monetary=(4, 4)),
    SegmentRule("Cannot Lose Them", recency=(3, 3)),
    SegmentRule("Lost Customers", recency=(1, 2)),
)


def segment_summary(
    scores: DataFrame, rules: Sequence[SegmentRule] = STANDARD_SEGMENTS
) -> DataFrame:
    """Return the customer count and RFM summary statistics for each segment."""
    segment_expr = case_when(
        ((rule.condition, string(rule.name)) for rule in rules), string(UNASSIGNED)
    )
    return _summarize_groups(
        scores.selectExpr(*METRICS, f"{segment_expr} AS RFM_Segment"), "RFM_Segment"
    )


def score_pair_summary(scores: DataFrame) -> DataFrame:
    """Return the customer count and RFM summary statistics, grouped by each pair of scores."""
    stack_args = ", ".join(
        f"'{pair}', {pair[0]}_score, {pair[1]}_score" for pair in SCORE_PAIRS
    )
    score_pairs_df = scores.selectExpr(
        *METRICS, f"stack({len(SCORE_PAIRS)}, {stack_args}) AS (pair, one, other)"
    )
    return _summarize_groups(
        score_pairs_df.selectExpr(
            "*", "concat('Group_', one, '_', other) AS group_name"
        ),
        "pair",
        "group_name",
    )


def apply_rules(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule_no` and `segment_name` from the first matching rule in a table of score ranges.

    Rules are resolved to one row per `RFM_Score` before the join, so the broadcast lookup table
    has at most 4 x 4 x 4 rows regardless of the number of rules.
    """
    exploded_rules_df = rules
    for score_prefix in "rfm":
        score_range_expr = f"filter(sequence(1L, 4L), score -> score >= {score_prefix}_min AND score <= {score_prefix}_max)"
        exploded_rules_df = exploded_rules_df.selectExpr(
            "*", f"explode({score_range_expr}) AS {score_prefix}"
        )
    segment_lookup_df = exploded_rules_df.groupBy(
        *named(RFM_Score="100 * r + 10 * f + m")
    ).agg(*named(rule_no="min(rule_no)", segment_name="min_by(segment_name, rule_no)"))
    return scores.join(broadcast(segment_lookup_df), "RFM_Score", "left").fillna(
        {"segment_name": UNASSIGNED}
    )


def _summarize_groups(customers: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = {"customer_count": "count(*)"}
    for metric in METRICS:
        stat_exprs = metric_statistics_exprs(metric)
        if metric != "Monetary":
            stat_exprs.update(min=f"min({metric})", max=f"max({metric})")
        agg_exprs.update(
            {
                f"{metric.lower()}_{name}": expression
                for name, expression in stat_exprs.items()
            }
        )
    return customers.groupBy(*keys).agg(*named(**agg_exprs))
