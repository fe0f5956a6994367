"""Feature scaling for clustering: median imputation followed by robust scaling, (value - median) / IQR.

MLlib's RobustScaler isn't used because its quartiles are approximate and it zeroes a metric
whose IQR is 0, which is common when Frequency has many ties.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillscope.functions.numbers import finite
from tillscope.functions.sql import double, named
from tillscope.operators.quantiles import (
    OrderStatistics,
    interpolate_quantile,
    get_bounding_ranks,
    compute_order_statistics,
)
from tillscope.schemas import METRICS, SCALED_METRICS, require_columns

_QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class MetricScale:
    """Scaling parameters for one metric: its fill value, and its median and IQR after imputation."""

    metric: str
    fill: float
    median: float
    iqr: float

    @property
    def imputed(self) -> str:
        """SQL expression for the metric with missing and non-finite values imputed."""
        return f"coalesce(double({finite(self.metric)}), {double(self.fill)})"

    @property
    def scaled(self) -> str:
        """SQL expression for the imputed and scaled metric, written so that Spark infers it as non-nullable."""
        scaled_expr = (
            f"({finite(self.metric)} - {double(self.median)}) / {double(self.iqr)}"
        )
        return (
            f"coalesce({scaled_expr}, {double((self.fill - self.median) / self.iqr)})"
        )


@dataclass(frozen=True)
class Scaling:
    """Fitted scaling parameters for recency, frequency and monetary value."""

    scales: tuple[MetricScale, ...]

    def impute(self, customers: DataFrame) -> DataFrame:
        """Return CustomerID and the three metrics, with nulls, NaNs and infinities imputed."""
        return customers.select(
            "CustomerID",
            *named(**{scale.metric: scale.imputed for scale in self.scales}),
        )

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add the three scaled columns, leaving the original metrics unchanged."""
        scaled_exprs = (
            f"{scale.scaled} AS {name}"
            for scale, name in zip(self.scales, SCALED_METRICS, strict=True)
        )
        return customers.selectExpr("*", *scaled_exprs)

    def to_original(self, point: Sequence[float]) -> tuple[float, ...]:
        """Convert a scaled point back to the original units: days, invoices and currency."""
        return tuple(
            value * scale.iqr + scale.median
            for value, scale in zip(point, self.scales, strict=True)
        )


def fit_scaling(customers: DataFrame) -> Scaling:
    """Fit the scaling parameters from exact quantiles. Raise ValueError if a metric has no finite values.

    Imputed values all equal the median, so they form one block in the middle of the sorted column.
    The quartiles after imputation can therefore be derived from the original ranks without extra passes.
    """
    require_columns(customers, ["CustomerID", *METRICS])

    def get_required_ranks(count: int, null_count: int) -> set[int]:
        imputed_ranks = (
            rank
            for p in _QUARTILES
            for rank in get_bounding_ranks(p, count + null_count)
        )
        return {
            *get_bounding_ranks(0.5, count),
            *(
                _get_rank_before_imputation(rank, count, null_count)
                for rank in imputed_ranks
            ),
        } - {None}

    stats_by_metric = compute_order_statistics(
        customers, {metric: finite(metric) for metric in METRICS}, get_required_ranks
    )
    return Scaling(
        tuple(
            _build_metric_scale(metric, stats)
            for metric, stats in stats_by_metric.items()
        )
    )


def _get_rank_before_imputation(rank: int, count: int, null_count: int) -> int | None:
    """Map a rank in the imputed column to its original rank, or None if the value was imputed."""
    block_start = (count + 1) // 2
    if rank < block_start:
        return rank
    return None if rank < block_start + null_count else rank - null_count


def _build_metric_scale(metric: str, stats: OrderStatistics) -> MetricScale:
    if not stats.count:
        raise ValueError(f"{metric} has no finite value to scale by")
    fill_value = stats.quantile(0.5)

    def get_value_at_rank(rank: int) -> float:
        original_rank = _get_rank_before_imputation(rank, stats.count, stats.nulls)
        return fill_value if original_rank is None else stats.values[original_rank]

    q1, median, q3 = (
        interpolate_quantile(p, stats.count + stats.nulls, get_value_at_rank)
        for p in _QUARTILES
    )
    return MetricScale(metric, fill_value, median, (q3 - q1) or 1.0)
