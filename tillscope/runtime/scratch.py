"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that several passes read is written once as Parquet under `spark.checkpoint.dir`. This
truncates the lineage, survives executor loss, and allows column pruning in each pass.
Only directories created by this module, each with a unique random name, are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillscope.runtime.filesystem import resolve_path

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scoped_folders", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    path = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    scratch_dirs = _scoped_dirs.get()
    if scratch_dirs is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit."""
    scratch_dirs: list[str] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in scratch_dirs:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Eagerly write `table` to a scratch directory and return a DataFrame that reads it back."""
    return materialize_with_cleanup(table.sparkSession, lambda: table, label)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_fn`, then immediately delete the larger intermediate tables it wrote."""
    path = create_scratch_dir(spark, label)
    with scratch_scope(spark):
        table = build_fn()
        table.write.parquet(path, mode="append")
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for iterative use and unpersist it on exit. Lost blocks are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
