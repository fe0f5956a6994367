"""Tests for exact quantiles against NumPy, using distributions where naive bucketing fails."""

import math

import numpy as np
import pytest

from tillscope.operators.quantiles import (
    compute_exact_quantiles,
    compute_grouped_quantiles,
)
from tillscope.runtime.frames import create_local_dataframe

PROBABILITIES = (0, 0.25, 0.5, 0.75, 0.999, 1)
SIZE = 20_001
_random = np.random.default_rng(7)
COLUMNS = {
    "long_tail": _random.lognormal(3, 2, SIZE) - 10,
    "tied": _random.choice([0.0, -0.0, 1.0, 2.0, 50.0], SIZE),
    "crowded": 1
    + _random.integers(0, 5000, SIZE) * 2.0**-52
    + (_random.random(SIZE) < 0.001) * 0.001,
    "all_magnitudes": _random.choice([-1, 1], SIZE)
    * 10 ** _random.uniform(-320, 300, SIZE),
    "constant": np.full(SIZE, 3.3),
}


def test_exact_quantiles_match_numpy(spark):
    df = create_local_dataframe(
        spark, zip(*COLUMNS.values()), ", ".join(f"{name} double" for name in COLUMNS)
    )
    actual = compute_exact_quantiles(
        df, {name: name for name in COLUMNS}, PROBABILITIES
    )
    for name, values in COLUMNS.items():
        expected = np.quantile(values, PROBABILITIES)
        assert [actual[name].quantile(p) for p in PROBABILITIES] == pytest.approx(
            expected, rel=1e-15, abs=0
        ), name


def test_exact_quantiles_handle_weights_nulls_and_infinities(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, 3), (2.0, 1), (10.0, 1), (math.inf, 1), (None, 4)],
        "value double, times int",
    )
    actual = compute_exact_quantiles(
        df, {"some": "value", "none": "NULL"}, PROBABILITIES, weight="times"
    )
    assert (actual["some"].count, actual["some"].nulls) == (6, 4)
    assert [actual["some"].quantile(p) for p in (0.25, 0.5, 0.75, 1)] == [
        1,
        1.5,
        8,
        math.inf,
    ]
    assert actual["none"].quantile(0.5) is None


def test_grouped_quantiles_handle_groups_spanning_or_sharing_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"dominant": COLUMNS["long_tail"][:9000], "tied": COLUMNS["tied"][:500]}
    groups |= {"single": [4.0], None: [1, 2, 3, 10]}
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("empty", None)]
    df = create_local_dataframe(spark, rows, "name string, amount double")
    result_df = compute_grouped_quantiles(
        df, ["name"], "amount", {f"p{i}": p for i, p in enumerate(PROBABILITIES)}
    )
    assert {name: stats for name, *stats in result_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, PROBABILITIES)], rel=1e-12
        )
        for name, values in groups.items()
    }
