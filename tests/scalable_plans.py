"""Catch plans that wouldn't scale, in results and in everything that is written on the way to them."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not any(
        node in plan for node in UNSCALABLE_NODES
    ), f"This plan wouldn't scale:\n{plan}"


@contextmanager
def checking_every_write() -> Iterator[None]:
    """Apply `assert_scalable` to each DataFrame before it is written."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable(df)
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture each DataFrame's physical plan, including sorts and shuffles, before it is written."""
    original_init = DataFrameWriter.__init__
    plans = []

    def init_with_plan_capture(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", init_with_plan_capture):
        yield plans
