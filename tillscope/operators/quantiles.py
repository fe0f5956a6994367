"""Exact, linearly interpolated quantiles that never move a whole column to one partition.

Spark's built-in `percentile` merges every distinct value of a group in a single task. The two
methods here avoid that: global quantiles use iterative refinement of bounded histograms, and
grouped quantiles rank values within range partitions.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tillscope.functions.sql import array, double, case_when, named
from tillscope.runtime.scratch import materialize

# Doubles span about 2,100 powers of two, which bounds the initial histogram size for any input.
_BUCKETS_PER_OCTAVE = 32
_BUCKETS_PER_REFINEMENT = 4096


def get_bounding_ranks(probability: float, count: int) -> tuple[int, int]:
    """Return the zero-based lower and upper ranks that bound a quantile of `count` values."""
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def interpolate_quantile(
    probability: float, count: int, value_at: Callable[[int], float]
) -> float:
    """Linearly interpolate a quantile of `count` sorted values, looked up by rank with `value_at`."""
    lower_rank, upper_rank = get_bounding_ranks(probability, count)
    low = value_at(lower_rank)
    high = value_at(upper_rank)
    return (
        low
        if low == high
        else low + (high - low) * (probability * (count - 1) - lower_rank)
    )


@dataclass
class OrderStatistics:
    """A column's values at selected ranks, along with its non-null and null counts."""

    count: int = 0
    nulls: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the quantile, or None if `count` is 0. Its bounding ranks must be in `values`."""
        return (
            interpolate_quantile(probability, self.count, self.values.__getitem__)
            if self.count
            else None
        )


@dataclass(frozen=True)
class _Bracket:
    """A value range of one column that is known to contain some of the target ranks."""

    slot: int
    low: float
    high: float
    first_rank: int
    ranks: Sequence[int]


def compute_order_statistics(
    df: DataFrame,
    columns: Mapping[str, str],
    get_target_ranks: Callable[[int, int], Iterable[int]],
    weight: str = "1",
) -> dict[str, OrderStatistics]:
    """Compute the values at the target ranks of several expressions, none of which may be NaN.

    `get_target_ranks` receives a column's non-null and null counts. The first pass counts values
    in logarithmic buckets and each later pass refines the buckets containing a target rank, so a
    billion distinct values take about three scans. Only bucket counts are shuffled.
    """
    expressions = array(f"double({expression})" for expression in columns.values())
    values_df = df.selectExpr(
        f"posexplode({expressions}) AS (slot, value)", f"{weight} AS weight"
    )
    statistics = [OrderStatistics() for _ in columns]

    log_bucket_expr = f"rint(log2(abs(value)) * {_BUCKETS_PER_OCTAVE})"
    brackets: list[_Bracket] = []
    for column_index, buckets in _collect_histograms(
        values_df, "slot", ["signum(value)", log_bucket_expr]
    ).items():
        column_stats = statistics[column_index]
        non_null_buckets = [bucket for bucket in buckets if bucket.low is not None]
        column_stats.count = sum(bucket.weight for bucket in non_null_buckets)
        column_stats.nulls = (
            sum(bucket.weight for bucket in buckets) - column_stats.count
        )
        if non_null_buckets:
            full_range = _Bracket(
                column_index,
                -math.inf,
                math.inf,
                0,
                list(get_target_ranks(column_stats.count, column_stats.nulls)),
            )
            brackets += _narrow_bracket(full_range, non_null_buckets, column_stats)

    while brackets:
        histograms = _collect_bracket_histograms(values_df, brackets)
        brackets = [
            sub_bracket
            for index, bracket in enumerate(brackets)
            for sub_bracket in _narrow_bracket(
                bracket, histograms[index], statistics[bracket.slot]
            )
        ]
    return dict(zip(columns, statistics, strict=True))


def compute_exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, str],
    probabilities: Sequence[float],
    weight: str = "1",
) -> dict[str, OrderStatistics]:
    """Compute the order statistics needed to evaluate `quantile(p)` for each probability."""
    return compute_order_statistics(
        df,
        columns,
        lambda count, _: {
            rank for p in probabilities for rank in get_bounding_ranks(p, count)
        },
        weight,
    )


def _collect_histograms(
    values_df: DataFrame, group_column: str, bucket_keys: Sequence[str]
) -> dict[int, list[Row]]:
    buckets_df = values_df.groupBy(group_column, *map(expr, bucket_keys)).agg(
        *named(weight="sum(weight)", low="min(value)", high="max(value)")
    )
    histograms = defaultdict(list)
    for bucket in buckets_df.selectExpr(
        group_column, "weight", "low", "high"
    ).collect():
        histograms[bucket[0]].append(bucket)
    return histograms


def _collect_bracket_histograms(
    values_df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[int, list[Row]]:
    """Collect an equal-width histogram for each bracket, keyed by bracket index."""
    bracket_index_expr = case_when(
        (
            f"slot = {bracket.slot} AND value >= {double(bracket.low)} AND value <= {double(bracket.high)}",
            str(index),
        )
        for index, bracket in enumerate(brackets)
    )
    lower_bounds = array(double(bracket.low) for bracket in brackets)
    widths = array(double(bracket.high - bracket.low) for bracket in brackets)
    in_range_df = values_df.selectExpr(
        f"{bracket_index_expr} AS bracket", "value", "weight"
    ).filter("bracket IS NOT NULL")
    bucket_expr = f"floor((value - {lower_bounds}[bracket]) / {widths}[bracket] * {_BUCKETS_PER_REFINEMENT})"
    return _collect_histograms(in_range_df, "bracket", [bucket_expr])


def _narrow_bracket(
    bracket: _Bracket, buckets: Sequence[Row], column_stats: OrderStatistics
) -> list[_Bracket]:
    """Record the ranks resolved by the histogram in `column_stats` and return brackets for the rest."""
    unresolved_brackets = []
    first_rank = bracket.first_rank
    for _, weight, low, high in sorted(buckets, key=lambda bucket: bucket[2]):
        last_rank = first_rank + weight - 1
        unresolved_ranks = []
        for rank in bracket.ranks:
            if first_rank < rank < last_rank and low < high:
                unresolved_ranks.append(rank)
            elif first_rank <= rank <= last_rank:
                column_stats.values[rank] = low if rank == first_rank else high
        if unresolved_ranks:
            unresolved_brackets.append(
                _Bracket(bracket.slot, low, high, first_rank, unresolved_ranks)
            )
        first_rank = last_rank + 1
    return unresolved_brackets


def compute_grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Return `value_count` and the named quantiles for each group with at least one non-null value.

    Counts are pre-aggregated by value, then range-partitioned to spread a large group across many
    partitions. Each partition is ranked independently, offset by the count in preceding partitions.
    """
    value_counts_df = (
        df.selectExpr(*keys, f"double({value_expr}) AS value", f"{weight} AS weight")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*named(weight="sum(weight)"))
    )
    # Range boundaries are sampled, so materialize to keep the partitions consistent across both reads.
    partitioned_df = materialize(
        value_counts_df.repartitionByRange(*keys, "value").selectExpr(
            "*", "spark_partition_id() AS slice"
        ),
        "slices",
    )

    partition_clause = f"PARTITION BY {', '.join(keys)}"
    # Each offset row has a null value, so it sorts first, and holds the weight of all preceding partitions.
    offsets_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(*named(held="sum(weight)"))
        .selectExpr(
            *keys,
            "slice",
            f"sum(held) OVER ({partition_clause} ORDER BY slice) - held AS weight",
            f"sum(held) OVER ({partition_clause}) AS total",
        )
    )
    cumulative_window = f"OVER ({partition_clause}, slice ORDER BY value NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    ranked_df = partitioned_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).selectExpr(
        *keys,
        "value",
        f"sum(weight) {cumulative_window} AS reached",
        f"max(total) {cumulative_window} AS total",
    )

    def quantile_expr(probability: float) -> str:
        position = f"{double(probability)} * (total - 1)"
        low = f"min(IF(reached > floor({position}), value, NULL))"
        high = f"min(IF(reached > ceil({position}), value, NULL))"
        return f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * max({position} - floor({position})))"

    quantile_exprs = {
        name: quantile_expr(probability) for name, probability in probabilities.items()
    }
    return ranked_df.groupBy(*keys).agg(
        *named(value_count="max(total)", **quantile_exprs)
    )
