"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.sql import named, quoted
from tillscope.runtime.frames import arrow_schema
from tillscope.runtime.scratch import materialize, materialize_with_cleanup
from tillscope.runtime.session import temporary_settings
from tillscope.runtime.skew import broadcast_if_small, ensure_min_partitions

# Approximate amount of text a task processes at a time. Larger documents are processed whole.
CHUNK_BYTES = 4 << 20

# Spark's default batch sizes suit small rows. With full documents, they would use hundreds of megabytes per task.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * CHUNK_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}

Columns = Sequence[Any]
Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> str:
    """Return a SQL expression that casts `column` to a non-null string and replaces invalid UTF-8."""
    return f"make_valid_utf8(coalesce(CAST({quoted(column)} AS STRING), ''))"


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, keeping a row whose text sorts last. Rows with a null ID are dropped.

    Only the IDs are shuffled to detect duplicates; full rows are shuffled only for the duplicated IDs.
    """
    valid_df = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_df.groupBy("doc_id")
        .agg(*named(copies="count(*)"))
        .filter("copies > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    columns = [quoted(name) for name in documents.columns]
    deduped_df = (
        valid_df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*named(row=f"max_by(struct({', '.join(columns)}), {sanitize_text()})"))
    )
    return (
        valid_df.join(duplicate_ids, "doc_id", "left_anti")
        .select(*columns)
        .union(deduped_df.select("row.*"))
    )


def filter_by_doc_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids_df`, preserving all columns. `ids_df` is read twice."""
    filtered_df = documents.join(
        broadcast_if_small(ids_df.select("doc_id")), "doc_id", "left_semi"
    )
    return filtered_df.select(*map(quoted, documents.columns))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build`, cleaning up each step's shuffle files as soon as it completes."""
    with temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return materialize_with_cleanup(spark, build, label)


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `build()` once per Python worker and caches the result.

    `build` is broadcast with everything it references, such as a model, so those objects must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_build


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks of about `limit` bytes of string, binary and list data."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += (
                    np.int64(8) * pc.list_value_length(column).fill_null(0).to_numpy()
                )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // limit, prepend=-1)
        )
        for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield batch.slice(start, length)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with small batches to limit memory use, unless the session sets its own batch sizes.

    Workers are reused across tasks, so unused memory is released to the operating system after each task.
    """
    conf = df.sparkSession.conf
    for key, value in _BATCH_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)

    def run_and_release_memory(batches: Batches) -> Batches:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows. It must return columns matching `schema`, with any number of rows."""
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, limit):
            yield pa.record_batch(list(func(chunk)), schema=output_schema)

    return map_batches(df, process_partition, schema)


def map_column(
    df: DataFrame,
    expr: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to the SQL expression `expr` in chunks, returning the `keep` and `schema` columns for each row."""
    input_df = ensure_min_partitions(
        df.selectExpr(*map(quoted, keep), f"{expr} AS mapped_value")
    )
    output_schema = ", ".join(
        [*(f"{quoted(name)} {dtype}" for name, dtype in input_df.dtypes[:-1]), schema]
    )
    return map_chunks(
        input_df,
        lambda chunk: [*chunk.columns[:-1], *func(chunk.columns[-1])],
        output_schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `map_column` to the full, sanitized `text` of each row."""
    return map_column(df, sanitize_text(), func, schema, keep)
