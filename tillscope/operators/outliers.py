"""Tukey's fences: values more than 1.5 interquartile ranges below Q1 or above Q3 are outliers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.functions.numbers import is_finite, is_missing, percentage
from tillscope.functions.sql import all_of, array, double, case_when, named, string
from tillscope.operators.quantiles import (
    compute_exact_quantiles,
    compute_grouped_quantiles,
    interpolate_quantile,
)
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach

FENCE_MULTIPLIER = 1.5
# Floating-point tolerance, so that a value on a fence isn't rejected because of rounding error.
SLACK = 1e-9
# Outlier reason for each checked column, in the order the fences are applied.
OUTLIER_REASONS = {
    "Quantity": "quantity_outlier",
    "UnitPrice": "price_outlier",
    "TotalAmount": "amount_outlier",
}
# Up to this many price points (8 MB), all three fences are computed on the driver from one frequency table.
MAX_FETCHED_PRICE_POINTS = 250_000

Quartiles = tuple[float | None, float | None]


@dataclass(frozen=True)
class Fence:
    """The accepted range of one column. If the quartiles are None (empty input), all values are accepted.

    `lower` and `upper` are the bounds; `below`, `above` and `outside` are row-level SQL predicates.
    """

    column: str
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self._reach

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self._reach

    @property
    def _reach(self) -> float:
        return 0.0 if self.q1 == self.q3 else FENCE_MULTIPLIER * (self.q3 - self.q1)

    @property
    def below(self) -> str:
        return (
            "false"
            if self.lower is None
            else f"{self.column} < {double(self.lower - SLACK)}"
        )

    @property
    def above(self) -> str:
        return (
            "false"
            if self.upper is None
            else f"{self.column} > {double(self.upper + SLACK)}"
        )

    @property
    def outside(self) -> str:
        return f"({self.below} OR {self.above})"


QuartileSource = Callable[[str, Sequence[Fence]], Quartiles]


def within_fences_condition(fences: Sequence[Fence]) -> str:
    """Return a SQL predicate that matches rows within all fences."""
    return all_of(f"NOT {fence.outside}" for fence in fences)


def outlier_reason_expr(fences: Sequence[Fence], otherwise: str | None = None) -> str:
    """Return a SQL expression for the outlier reason of the first fence that a row violates."""
    return case_when(
        ((fence.outside, string(OUTLIER_REASONS[fence.column])) for fence in fences),
        string(otherwise),
    )


def drop_outliers(table: DataFrame, column: str) -> DataFrame:
    """Drop rows where the given numeric column is missing or outside its exact fences."""
    non_missing = table.filter(f"NOT {is_missing(column, dict(table.dtypes)[column])}")
    return non_missing.filter(
        within_fences_condition(
            [Fence(column, *_make_exact_quartile_source(non_missing, "1")(column, []))]
        )
    )


def price_points(lines: DataFrame, weight: str = "1") -> DataFrame:
    """Count lines per quantity and unit price. This compact frequency table is enough to compute the fences."""
    return lines.groupBy("Quantity", "UnitPrice").agg(
        *named(TotalAmount="Quantity * UnitPrice", lines=f"sum({weight})")
    )


def compute_exact_fences(frequencies: DataFrame) -> list[Fence]:
    """Compute the three fences from `price_points` output, each over the lines within the previous fences."""
    collected = frequencies.limit(MAX_FETCHED_PRICE_POINTS + 1).toArrow()
    if collected.num_rows <= MAX_FETCHED_PRICE_POINTS:
        return _compute_sequential_fences(_make_collected_quartile_source(collected))
    return _compute_sequential_fences(
        _make_exact_quartile_source(materialize(frequencies, "price-points"), "lines")
    )


def compute_approximate_fences(lines: DataFrame, accuracy: int = 10_000) -> list[Fence]:
    """Approximate `compute_exact_fences` with a fixed-size sketch per column (relative rank error <= 1/accuracy)."""

    def compute_quartiles(column: str, previous_fences: Sequence[Fence]) -> Quartiles:
        quartiles_expr = (
            f"percentile_approx(double({column}), array(0.25, 0.75), {accuracy})"
        )
        return lines.filter(within_fences_condition(previous_fences)).selectExpr(
            quartiles_expr
        ).first()[0] or (None, None)

    return _compute_sequential_fences(compute_quartiles)


def _compute_sequential_fences(quartile_source: QuartileSource) -> list[Fence]:
    fences: list[Fence] = []
    for column in OUTLIER_REASONS:
        fences.append(Fence(column, *quartile_source(column, fences)))
    return fences


def _make_exact_quartile_source(table: DataFrame, weight: str) -> QuartileSource:
    def compute_quartiles(column: str, previous_fences: Sequence[Fence]) -> Quartiles:
        stats = compute_exact_quantiles(
            table.filter(within_fences_condition(previous_fences)),
            {column: column},
            (0.25, 0.75),
            weight,
        )[column]
        return stats.quantile(0.25), stats.quantile(0.75)

    return compute_quartiles


def _make_collected_quartile_source(frequencies: pa.Table) -> QuartileSource:
    columns = {name: frequencies[name].to_numpy() for name in frequencies.column_names}

    def compute_quartiles(column: str, previous_fences: Sequence[Fence]) -> Quartiles:
        if not frequencies.num_rows:
            return None, None
        weights = columns["lines"]
        for fence in previous_fences:
            values = columns[fence.column]
            weights = weights * (
                (values >= fence.lower - SLACK) & (values <= fence.upper + SLACK)
            )
        sorted_indices = np.argsort(columns[column])
        cum_weights = np.cumsum(weights[sorted_indices])

        def get_value_at_rank(rank: int) -> float:
            return float(
                columns[column][
                    sorted_indices[np.searchsorted(cum_weights, rank, side="right")]
                ]
            )

        return interpolate_quantile(
            0.25, int(cum_weights[-1]), get_value_at_rank
        ), interpolate_quantile(0.75, int(cum_weights[-1]), get_value_at_rank)

    return compute_quartiles


def fence_report(
    lines: DataFrame, fences: Sequence[Fence], weight: str = "1"
) -> DataFrame:
    """Report each fence's quartiles, bounds, input row count and number of rows below and above the bounds."""
    count_exprs, row_exprs = {}, []
    for index, fence in enumerate(fences):
        passes_previous = within_fences_condition(fences[:index])
        for name, condition in (
            ("in", "true"),
            ("below", fence.below),
            ("above", fence.above),
        ):
            count_exprs[f"{name}_{index}"] = (
                f"coalesce(sum(IF({passes_previous} AND {condition}, {weight}, 0)), 0)"
            )
        row_exprs.append(f"""struct(
                {string(fence.column)} AS column_name, in_{index} AS rows_in,
                {double(fence.q1)} AS q1, {double(fence.q3)} AS q3,
                {double(fence.lower)} AS lower_fence, {double(fence.upper)} AS upper_fence,
                below_{index} AS rows_below, above_{index} AS rows_above)""")
    return lines.agg(*named(**count_exprs)).selectExpr(f"inline({array(row_exprs)})")


def product_price_fences(lines: DataFrame) -> DataFrame:
    """Compute price fences per product, so that expensive products aren't flagged as outliers."""
    price_counts = materialize(
        lines.filter(is_finite("UnitPrice"))
        .groupBy("StockCode", "UnitPrice")
        .agg(*named(lines="count(*)")),
        "prices",
    )
    quartiles = compute_grouped_quantiles(
        price_counts,
        ["StockCode"],
        "UnitPrice",
        {"q1": 0.25, "q3": 0.75},
        weight="lines",
    )
    margin = f"{double(FENCE_MULTIPLIER)} * (q3 - q1)"
    fences = quartiles.selectExpr(
        "StockCode",
        "value_count AS line_count",
        "q1",
        "q3",
        f"q1 - {margin} AS lower_fence",
        f"q3 + {margin} AS upper_fence",
    )
    return (
        attach(price_counts, materialize(fences, "fences"), ["StockCode"])
        .groupBy(*fences.columns)
        .agg(
            *named(
                rows_below=f"sum(IF(UnitPrice < lower_fence - {double(SLACK)}, lines, 0))",
                rows_above=f"sum(IF(UnitPrice > upper_fence + {double(SLACK)}, lines, 0))",
            )
        )
    )


def outlier_loss_by_customer(lines: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Compare each customer's line count, invoice count and spend before and after outlier removal."""
    is_inlier = within_fences_condition(fences)
    invoices = (
        lines.filter(is_finite("UnitPrice"))
        .groupBy("CustomerID", "InvoiceNo")
        .agg(
            *named(
                lines="count(*)",
                spend="sum(TotalAmount)",
                kept_lines=f"count_if({is_inlier})",
                kept_spend=f"sum(IF({is_inlier}, TotalAmount, 0))",
                lost_spend=f"sum(IF({is_inlier}, 0, TotalAmount))",
            )
        )
    )
    return invoices.groupBy("CustomerID").agg(
        *named(
            lines_before="sum(lines)",
            invoices_before="count(*)",
            spend_before="sum(spend)",
            lines_kept="sum(kept_lines)",
            invoices_kept="count_if(kept_lines > 0)",
            spend_kept="sum(kept_spend)",
            lost_percentage=percentage("sum(lost_spend)", "sum(spend)"),
        )
    )
