"""Validate and unpack an archive table of delivered exports, which stores one complete file per row."""

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.functions.sql import named
from tillscope.runtime.filesystem import qualify_path, resolve_path
from tillscope.runtime.frames import arrow_schema
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach
from tillscope.runtime.task_files import resolve_arrow_filesystem
from tillscope.schemas import INVOICE_LINE
from tillscope.sources.csv_records import read_header, read_records
from tillscope.sources.invoice_csv import validate_header

_VALIDATION_RESULT_SCHEMA = """file_id bigint, status string, missing_columns string, extra_columns string,
    record_count bigint, malformed_count bigint, digest string"""


def validate_deliveries(files_df: DataFrame) -> DataFrame:
    """Report each file's header errors, record counts and, for a duplicate, the earliest identical delivery."""
    result_schema = arrow_schema(_VALIDATION_RESULT_SCHEMA)

    def validate_file(file_id: int, content: bytes, digest: str) -> tuple:
        file = pa.BufferReader(content)
        num_records = 0
        num_malformed = 0
        header = read_header(file)
        status, missing_columns = validate_header(header)
        extra_columns = [name for name in header if name not in INVOICE_LINE]
        for batch in read_records(file, len(header)) if header else ():
            num_records = num_records + len(batch.rows) + len(batch.malformed)
            num_malformed = num_malformed + len(batch.malformed)
        return (
            file_id,
            status,
            ",".join(missing_columns),
            ",".join(extra_columns),
            num_records,
            num_malformed,
            digest,
        )

    def validate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                validate_file(*(value.as_py() for value in row))
                for row in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, pa.struct(result_schema))
            )

    hashed_df = files_df.selectExpr(
        "file_id", "file_bytes", "sha2(file_bytes, 256) AS digest"
    )
    results_df = materialize(
        hashed_df.mapInArrow(validate_partition, _VALIDATION_RESULT_SCHEMA),
        "deliveries",
    )
    duplicates_df = (
        results_df.groupBy("digest")
        .agg(*named(original="min(file_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    with_originals_df = attach(results_df, duplicates_df, ["digest"])
    return with_originals_df.selectExpr(
        *result_schema.names[:-1], "nullif(original, file_id) AS copy_of"
    )


def unpack_deliveries(files_df: DataFrame, output_dir: str) -> None:
    """Write each row to `<output_dir>/<file_id>.csv` from the executors.

    Each file is written to a temporary path and renamed when complete, so a stream watching the
    directory never sees a partial file, and task retries are idempotent.
    """
    spark = files_df.sparkSession
    file_system, hadoop_path = resolve_path(spark, output_dir)
    file_system.mkdirs(hadoop_path)
    qualified_dir = qualify_path(spark, output_dir)

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, directory = resolve_arrow_filesystem(qualified_dir)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["file_bytes"]
            ):
                temp_path = f"{directory}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                arrow_fs.move(temp_path, f"{directory}/{file_id}.csv")
            yield batch.select(["file_id"])

    written_ids_df = files_df.select("file_id", "file_bytes").mapInArrow(
        unpack_partition, "file_id bigint"
    )
    written_ids_df.write.format("noop").mode("append").save()


def delivery_id_expr(source_file: str) -> str:
    """Return a SQL expression that extracts the file_id from a path written by `unpack_deliveries`."""
    return f"bigint(substring_index(substring_index({source_file}, '/', -1), '.', 1))"
