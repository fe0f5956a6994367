"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import copy_with_edge_cases
from tests.scalable_plans import checking_every_write
from tillscope.runtime.session import build_session

pytest.register_assert_rewrite("tests.comparison", "tests.kmeans_laws")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving, to expose any time zone dependence."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
        },
    )
    with checking_every_write():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    """Return the root directory containing the tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with about 6,000 invoice lines and 800 customers, plus edge-case rows."""
    return copy_with_edge_cases(
        tables_root / "sf0.001", tmp_path_factory.mktemp("small")
    )


@pytest.fixture(scope="session")
def medium_dir(tables_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory at ten times the scale of `small_dir`, plus edge-case rows."""
    return copy_with_edge_cases(
        tables_root / "sf0.01", tmp_path_factory.mktemp("medium")
    )


@pytest.fixture
def session_settings(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that sets previously unset Spark config keys for the duration of one test."""
    applied_keys = []

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            applied_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in applied_keys:
        spark.conf.unset(key)
