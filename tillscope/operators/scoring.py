"""Recency, frequency and monetary (RFM) scores from 1 to 4. By default, 1 is best.

Each metric has five bin edges: its minimum, quartiles and maximum. If any two are equal, the
quartiles cannot separate customers, so scoring falls back to four equal-width bins. Bins are
right-closed, and tied values always get the same score, which `ntile` does not guarantee.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame

from tillscope.functions.numbers import finite, is_finite
from tillscope.functions.sql import all_of, double, named, string
from tillscope.operators.quantiles import (
    OrderStatistics,
    compute_exact_quantiles,
    compute_grouped_quantiles,
)
from tillscope.runtime.frames import create_local_dataframe
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach
from tillscope.schemas import METRICS, SCORES, require_columns

BinningMethod = Literal["adaptive", "quartile", "equal_width"]

_PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)
_QUANTILE_COLUMNS = ("minimum", "q1", "median", "q3", "maximum")


def score(
    customers: DataFrame,
    method: BinningMethod = "adaptive",
    higher_is_better: bool = False,
) -> DataFrame:
    """Add R, F and M scores and the combined `RFM_Score`, using exact bin edges over all customers.

    A null, NaN or infinite metric gets a null score. `customers` is scanned multiple times.
    """
    return _add_scores(
        customers, _compute_quantile_literals(customers), method, higher_is_better
    )


def fit_bin_exprs(customers: DataFrame) -> dict[str, str]:
    """Fit bin edges on `customers` and return an expression per metric that maps any row to a bin (1-4)."""
    return {
        metric: _bin_expr(metric, quantiles, "adaptive")
        for metric, quantiles in _compute_quantile_literals(customers).items()
    }


def score_approximately(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Like `score`, but use single-pass quartiles with a relative rank error of at most 1/accuracy."""
    require_columns(customers, METRICS)

    def approx_quantiles_expr(metric: str) -> str:
        value_expr = f"double({finite(metric)})"
        quartiles_expr = (
            f"percentile_approx({value_expr}, array(0.25, 0.5, 0.75), {accuracy})"
        )
        return f"concat(array(min({value_expr})), {quartiles_expr}, array(max({value_expr}))) AS {metric}"

    quantiles_row = customers.selectExpr(*map(approx_quantiles_expr, METRICS)).first()
    quantiles = {
        metric: [double(edge) for edge in quantiles_row[metric] or [None] * 5]
        for metric in METRICS
    }
    return _add_scores(customers, quantiles)


def score_within(customers: DataFrame, group_column: str) -> DataFrame:
    """Like `score`, but compute bin edges separately for each non-null value of `group_column`."""
    require_columns(customers, [group_column, *METRICS])
    quantiles_df = compute_grouped_quantiles(
        unpivot_metrics(customers, group_column),
        [group_column, "metric"],
        "value",
        dict(zip(_QUANTILE_COLUMNS, _PROBABILITIES)),
    )
    quantile_columns = {
        metric: [f"{metric}_{name}" for name in _QUANTILE_COLUMNS] for metric in METRICS
    }
    pivot_exprs = {
        f"{metric}_{name}": f"max(IF(metric = {string(metric)}, {name}, NULL))"
        for metric in METRICS
        for name in _QUANTILE_COLUMNS
    }
    group_edges_df = materialize(
        quantiles_df.groupBy(group_column).agg(*named(**pivot_exprs)), "edges"
    )
    return _add_scores(
        attach(customers, group_edges_df, [group_column]), quantile_columns
    ).drop(*pivot_exprs)


def score_edges(customers: DataFrame) -> DataFrame:
    """Return the finite value count, selected binning method and bin edges for each metric."""
    quantiles_df = create_local_dataframe(
        customers.sparkSession,
        [
            (metric, stats.count, *map(stats.quantile, _PROBABILITIES))
            for metric, stats in _compute_metric_quantiles(customers).items()
        ],
        "metric string, value_count bigint, "
        + ", ".join(f"{name} double" for name in _QUANTILE_COLUMNS),
    )
    edges = ["minimum", *_inner_edge_exprs(_QUANTILE_COLUMNS, "adaptive"), "maximum"]
    return quantiles_df.selectExpr(
        "metric",
        "value_count",
        f"IF(value_count > 0, IF({_strictly_increasing_condition(_QUANTILE_COLUMNS)}, 'quartile', 'equal_width'), NULL) AS method",
        *(f"{edge} AS edge_{index}" for index, edge in enumerate(edges)),
    )


def score_ranges(scores: DataFrame) -> DataFrame:
    """Return the customer count and value range for each metric and score."""
    stack_args = ", ".join(
        f"{string(metric)}, {score_column}, double({metric})"
        for metric, score_column in zip(METRICS, SCORES)
    )
    return (
        scores.selectExpr(
            f"stack({len(METRICS)}, {stack_args}) AS (metric, score, value)"
        )
        .filter("score IS NOT NULL")
        .groupBy("metric", "score")
        .agg(
            *named(
                customer_count="count(*)",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )


def unpivot_metrics(customers: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the RFM metrics into (keys, metric, value) rows, keeping only finite values."""
    stack_args = ", ".join(f"{string(metric)}, double({metric})" for metric in METRICS)
    return customers.selectExpr(
        *keys, f"stack({len(METRICS)}, {stack_args}) AS (metric, value)"
    ).filter(is_finite("value"))


def _compute_metric_quantiles(customers: DataFrame) -> dict[str, OrderStatistics]:
    require_columns(customers, METRICS)
    return compute_exact_quantiles(
        customers, {metric: finite(metric) for metric in METRICS}, _PROBABILITIES
    )


def _compute_quantile_literals(customers: DataFrame) -> dict[str, list[str]]:
    stats_by_metric = _compute_metric_quantiles(customers)
    return {
        metric: [double(stats_by_metric[metric].quantile(p)) for p in _PROBABILITIES]
        for metric in METRICS
    }


def _strictly_increasing_condition(quantiles: Sequence[str]) -> str:
    return all_of(f"{lower} < {upper}" for lower, upper in pairwise(quantiles))


def _inner_edge_exprs(quantiles: Sequence[str], method: BinningMethod) -> list[str]:
    minimum, *quartiles, maximum = quantiles
    equal_width_edges = [
        f"({minimum} + {step} * ({maximum} - {minimum}) / 4)" for step in (1, 2, 3)
    ]
    adaptive_edges = [
        f"IF({_strictly_increasing_condition(quantiles)}, {quartile}, {fallback})"
        for quartile, fallback in zip(quartiles, equal_width_edges)
    ]
    return {
        "quartile": quartiles,
        "equal_width": equal_width_edges,
        "adaptive": adaptive_edges,
    }[method]


def _bin_expr(metric: str, quantiles: Sequence[str], method: BinningMethod) -> str:
    """Build the bin expression: 1 plus the count of inner edges below the value, or 2 for a constant metric."""
    edges_below_expr = " + ".join(
        f"int({edge} < {metric})" for edge in _inner_edge_exprs(quantiles, method)
    )
    return f"IF({is_finite(metric)}, IF({quantiles[0]} = {quantiles[-1]}, 2L, 1L + {edges_below_expr}), NULL)"


def _add_scores(
    customers: DataFrame,
    quantiles: Mapping[str, Sequence[str]],
    method: BinningMethod = "adaptive",
    higher_is_better: bool = False,
) -> DataFrame:
    score_exprs = {}
    for metric, score_column in zip(METRICS, SCORES):
        bin_no = _bin_expr(metric, quantiles[metric], method)
        lower_metric_is_better = metric == "Recency"
        score_exprs[score_column] = (
            bin_no if lower_metric_is_better != higher_is_better else f"5 - {bin_no}"
        )
    scored_df = customers.drop(*SCORES).select("*", *named(**score_exprs))
    return scored_df.selectExpr(
        "*", "100 * R_score + 10 * F_score + M_score AS RFM_Score"
    )
