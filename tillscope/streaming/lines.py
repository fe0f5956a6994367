"""Streaming jobs that append each valid invoice line to a table exactly once."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators.cleaning import get_valid_lines
from tillscope.operators.outliers import Fence, outlier_reason_expr
from tillscope.runtime.filesystem import exists, read_document, write_document
from tillscope.schemas import INVOICE_LINE, Schema, to_ddl
from tillscope.sources.invoice_csv import (
    REJECT_COLUMNS,
    scan_empty_exports,
    watch_exports,
    watch_files,
)
from tillscope.sources.keyed_table import KeyedTable
from tillscope.streaming.once import digest, deduplicate_lines, valid_lines_with_id
from tillscope.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    start_append_query,
    start,
)

_VALID_LINE: Schema = {
    **INVOICE_LINE,
    "InvoiceDate": "timestamp_ntz",
    "TotalAmount": "double",
}
_INGESTED_LINE: Schema = {**_VALID_LINE, "ProductCategory": "string"}
_IS_REJECT = "problem IS NOT NULL"


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append valid lines from incoming CSV files to a table, and quarantine unparseable files and records.

    Valid and rejected rows are partitions of the same table, so each file is parsed once and committed atomically.
    Spark schedules no task for zero-byte files, so a second query records them from the directory listing.
    """
    scan_df = watch_exports(spark, input_dir).withColumn(
        "source_file", expr(f"IF({_IS_REJECT}, source_file, NULL)")
    )
    records_df = get_valid_lines(
        scan_df.selectExpr("*", f"{digest(scan_df.columns)} AS line_id"),
        exempt=_IS_REJECT,
    )
    labelled_df = deduplicate_lines(records_df).selectExpr(
        "*", f"IF({_IS_REJECT}, 'rejected', 'valid') AS status"
    )
    empty_files_table = _empty_files_table(spark, output_dir)
    empty_files_writer = watch_files(spark, input_dir).writeStream.foreachBatch(
        lambda _, batch_id: empty_files_table.upsert(
            scan_empty_exports(spark, input_dir), batch_id
        )
    )
    return [
        start_append_query(labelled_df, f"{output_dir}/lines", trigger, "status"),
        start(spark, empty_files_writer, empty_files_table.path, trigger),
    ]


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid lines committed by `ingest_exports`."""
    return (
        _read(spark, output_dir, _INGESTED_LINE)
        .filter("status = 'valid'")
        .drop("status")
    )


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the files and records rejected by `ingest_exports`, with records deduplicated per file."""
    records_df = _read(spark, output_dir, dict.fromkeys(REJECT_COLUMNS, "string"))
    return (
        records_df.filter("status = 'rejected'")
        .drop("status")
        .unionByName(_empty_files_table(spark, output_dir).read())
    )


def flag_outliers(
    feed: DataFrame,
    fences: Sequence[Fence],
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Check the feed's valid lines against the outlier fences and append them to a table partitioned by `status`.

    The first run saves `fences` to `output_dir`, and every restart uses that saved copy.
    """
    spark = feed.sparkSession
    path = f"{output_dir}/fences.json"
    if not exists(spark, path):
        write_document(spark, path, [asdict(fence) for fence in fences])
    fences = [Fence(**fence) for fence in read_document(spark, path)]
    lines_df = deduplicate_lines(
        valid_lines_with_id(feed).selectExpr("line_id", *_VALID_LINE)
    )
    flagged_df = lines_df.selectExpr(
        "*", f"{outlier_reason_expr(fences, otherwise='kept')} AS status"
    )
    return [start_append_query(flagged_df, f"{output_dir}/lines", trigger, "status")]


def read_flagged(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines committed by `flag_outliers`."""
    return _read(spark, output_dir, _VALID_LINE)


def _read(spark: SparkSession, output_dir: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl({**schema, "status": "string"})).parquet(
        f"{output_dir}/lines"
    )


def _empty_files_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/blank_files", ["source_file"])
