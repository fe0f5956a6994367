"""Batch and streaming readers for directories of invoice CSV exports.

Spark's CSV source applies one column layout to all files. Here Spark distributes the file paths, and
each task streams its files through Arrow's CSV reader, so columns are resolved from each file's own header.

Quoted fields may contain line breaks, so each file is parsed from the start by a single task. Large
files are split into byte ranges only if the caller sets `single_line_records`. Otherwise, when a
few large files would leave cores idle, their tasks only parse, and the parsed record batches are
repartitioned for the more expensive per-row processing.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillscope.runtime.filesystem import list_files, require_path
from tillscope.runtime.frames import arrow_schema, create_local_dataframe
from tillscope.runtime.skew import get_parallelism
from tillscope.runtime.task_files import resolve_arrow_filesystem
from tillscope.schemas import INVOICE_LINE, Schema, to_ddl
from tillscope.sources.csv_records import read_header, read_lines, read_records

RANGE_BYTES = 8 << 20
REJECT_COLUMNS = ("source_file", "problem", "rejected_text")
# A file's extra column names, sorted by code point, and each row's raw values for them.
EXTRA_COLUMNS: Schema = {"extra_names": "array<string>", "extra_texts": "array<string>"}

_BYTES_PER_TASK = 512 << 20
# Each parsing task starts its block IDs at a different multiple of this prime to stagger the round-robin partitioning.
_BLOCK_STRIDE = 7919
_FIELDS: Schema = dict.fromkeys((*REJECT_COLUMNS, *INVOICE_LINE), "string")
_LISTING = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NUMBER_PATTERNS = {
    "Quantity": r"[+-]?\d+",
    "UnitPrice": r"(?i)[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)",
}


def scan_exports(
    spark: SparkSession,
    path: str,
    single_line_records: bool = False,
    keep_extras: bool = False,
) -> DataFrame:
    """Read a CSV file or directory into typed invoice lines and rejected rows, which have `problem` set.

    With `keep_extras`, columns other than the eight invoice columns are returned in EXTRA_COLUMNS.
    """
    require_path(spark, path)
    file_sizes = list_files(spark, path)
    splits = [
        (
            (file_path, start, start + RANGE_BYTES)
            if single_line_records
            else (file_path, None, None)
        )
        for file_path, size in file_sizes.items()
        for start in range(0, max(size, 1) if single_line_records else 1, RANGE_BYTES)
    ]
    total_bytes = sum(file_sizes.values())
    num_tasks = min(
        len(splits), max(get_parallelism(spark), total_bytes // _BYTES_PER_TASK)
    )
    splits_df = create_local_dataframe(
        spark, splits, "path string, start bigint, end bigint"
    )
    num_cores = spark.sparkContext.defaultParallelism
    is_skewed = not single_line_records and max(file_sizes.values(), default=0) > max(
        RANGE_BYTES, 2 * total_bytes / num_cores
    )
    return _parse_exports(
        splits_df.repartition(num_tasks) if num_tasks > num_cores else splits_df,
        keep_extras,
        deal_blocks=is_skewed,
    )


def watch_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream the `path` of each new file in a directory. A zero-byte file triggers a micro-batch but yields no row.

    By default Spark runs one listing task per file in a micro-batch, and every task reports back to the driver.
    Unless already configured, listing parallelism is capped for the rest of the session, as streams read it at run time.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING)
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    return reader.load(folder).select("path")


def watch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new files like `scan_exports`, omitting `scan_empty_exports` rows. Files must appear atomically."""
    return _parse_exports(
        watch_files(spark, folder).selectExpr(
            "path", "bigint(NULL) AS start", "bigint(NULL) AS end"
        )
    )


def scan_empty_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return a rejected row for each zero-byte file."""
    empty_files = [
        (file_path, "empty", "")
        for file_path, size in list_files(spark, folder).items()
        if not size
    ]
    return create_local_dataframe(
        spark, empty_files, to_ddl(dict.fromkeys(REJECT_COLUMNS, "string"))
    )


def get_accepted_lines(scan_df: DataFrame) -> DataFrame:
    """Return the raw invoice lines from a scan, with their `source_file`."""
    return scan_df.filter("problem IS NULL").drop("problem", "rejected_text")


def rejected(scan_df: DataFrame) -> DataFrame:
    """Return the rejected rows from a scan: files missing required columns, and malformed records."""
    return scan_df.filter("problem IS NOT NULL").selectExpr(*REJECT_COLUMNS)


def validate_header(header: Sequence[str]) -> tuple[str, list[str]]:
    """Return the header's status ('ok', 'empty' or 'missing_columns') and any missing required columns."""
    missing = [name for name in INVOICE_LINE if name not in header]
    if not header:
        return "empty", missing
    return ("missing_columns" if missing else "ok"), missing


def _parse_exports(
    parts: DataFrame, keep_extras: bool = False, deal_blocks: bool = False
) -> DataFrame:
    schema_ddl = to_ddl({**_FIELDS, **(EXTRA_COLUMNS if keep_extras else {})})
    pa_schema = arrow_schema(schema_ddl)

    def parse_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            filesystem, location = resolve_arrow_filesystem(path)
            with filesystem.open_input_file(location) as file:
                content = (
                    file
                    if start is None
                    else pa.BufferReader(read_lines(file, start, end))
                )
                for num_rows, arrays in _read_column_batches(
                    content, keep_extras, is_first=not start
                ):
                    arrays["source_file"] = pa.repeat(path, num_rows)
                    columns = [
                        (
                            arrays[field.name]
                            if field.name in arrays
                            else pa.nulls(num_rows, field.type)
                        )
                        for field in pa_schema
                    ]
                    yield pa.record_batch(columns, schema=pa_schema)

    def parse_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            parse_splits(batches), TaskContext.get().partitionId() * _BLOCK_STRIDE
        ):
            yield pa.record_batch(
                {"number": [block_id], "block": [block.serialize().to_pybytes()]}
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.ipc.read_record_batch(block.as_buffer(), pa_schema)
            for batch in batches
            for block in batch["block"]
        )

    if deal_blocks:
        blocks_df = parts.mapInArrow(parse_and_serialize, "number bigint, block binary")
        num_tasks = get_parallelism(parts.sparkSession)
        records_df = blocks_df.repartitionById(
            num_tasks, expr(f"int(number % {num_tasks})")
        ).mapInArrow(deserialize, schema_ddl)
    else:
        records_df = parts.mapInArrow(parse_splits, schema_ddl)
    # A cast alone would also accept padded strings and formats such as '1d'.
    return records_df.withColumns(
        {
            name: expr(
                rf"IF({name} RLIKE r'^{pattern}\z', try_cast({name} AS {INVOICE_LINE[name]}), NULL)"
            )
            for name, pattern in _NUMBER_PATTERNS.items()
        }
    )


def _read_column_batches(
    file: pa.NativeFile, keep_extras: bool, is_first: bool
) -> Iterator[tuple[int, dict[str, pa.Array]]]:
    """Yield a file's parsed and rejected rows as (row count, populated columns) batches."""

    def build_reject_batch(
        problem: str, texts: Sequence[str]
    ) -> tuple[int, dict[str, pa.Array]]:
        return len(texts), {
            "problem": pa.repeat(problem, len(texts)),
            "rejected_text": pa.array(texts),
        }

    header = read_header(file)
    status, _ = validate_header(header)
    if status != "ok":
        if is_first:
            yield build_reject_batch(status, [",".join(header)])
        return
    extra_names = sorted(set(header) - set(INVOICE_LINE))
    for batch, malformed in read_records(file, len(header)):
        arrays = {name: batch[header.index(name)] for name in INVOICE_LINE}
        if keep_extras:
            arrays["extra_names"] = _to_list_array(
                [pa.repeat(name, len(batch)) for name in extra_names], len(batch)
            )
            arrays["extra_texts"] = _to_list_array(
                [batch[header.index(name)] for name in extra_names], len(batch)
            )
        yield len(batch), arrays
        if malformed:
            yield build_reject_batch("malformed_record", malformed)


def _to_list_array(columns: Sequence[pa.Array], count: int) -> pa.Array:
    """Combine string columns into a list array with one list per row."""
    values = pa.concat_arrays([pa.array([], pa.string()), *columns])
    row_major_indices = (
        np.arange(len(values)).reshape(len(columns), count).T.reshape(-1)
    )
    return pa.ListArray.from_arrays(
        np.arange(count + 1) * len(columns), values.take(row_major_indices)
    )
