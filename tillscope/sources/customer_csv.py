"""Read and write the published CSV tables: UTF-8 with a header, for spreadsheets and downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.numbers import fixed_point
from tillscope.functions.sql import quoted
from tillscope.runtime.filesystem import require_path
from tillscope.schemas import Schema

# Export subdirectories of the output directory. Each holds CSV part files whose names sort in row order.
SEGMENTS = "customer_segments"
CLUSTERS = "customer_clusters"
SUMMARY = "cluster_summary"

# These columns are published with two decimal places, all other numbers with none.
MONEY_COLUMNS = ("Monetary", "Avg_Transaction_Value")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark distinguishes a quoted empty string from an empty field only if `nullValue` is non-empty.
_NULL_SENTINEL = "\0null\0"


def format_numbers(customers_df: DataFrame) -> DataFrame:
    """Convert every column to a string in the published format. Null and NaN become null."""
    money_columns = {name.lower() for name in MONEY_COLUMNS}

    def format_column(name: str, dtype: str) -> str:
        if name.lower() in money_columns:
            return fixed_point(f"double({quoted(name)})", 2)
        return (
            fixed_point(f"double({quoted(name)})", 0)
            if dtype in ("double", "float")
            else f"string({quoted(name)})"
        )

    return customers_df.selectExpr(
        *(
            f"{format_column(name, dtype)} AS {quoted(name)}"
            for name, dtype in customers_df.dtypes
        )
    )


def write_customers(customers_df: DataFrame, output_dir: str) -> str:
    """Export customers sorted by CustomerID with numbers in the published format, and return the path."""
    return _replace(
        format_numbers(customers_df.orderBy("CustomerID")), output_dir, SEGMENTS
    )


def write_clusters(clustered_df: DataFrame, output_dir: str) -> str:
    """Export customers sorted by CustomerID with their cluster columns, unrounded, and return the path."""
    return _replace(clustered_df.orderBy("CustomerID"), output_dir, CLUSTERS)


def write_cluster_summary(summary_df: DataFrame, output_dir: str) -> str:
    """Export the k rows of a cluster summary as a single file sorted by cluster, and return the path."""
    return _replace(
        summary_df.coalesce(1).sortWithinPartitions("Cluster"), output_dir, SUMMARY
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    single_line_records: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, taking column names from the header.

    Columns in `schema` take its types and name casing; all others remain strings. Each file is read by
    a single task unless `single_line_records` is set, which requires that no field contains a line break.
    """
    require_path(spark, path)
    reader = spark.read.options(
        multiLine=not single_line_records, enforceSchema=False, **_CSV_OPTIONS
    )
    raw_df = reader.csv(path, nullValue=_NULL_SENTINEL)
    canonical_names = {name.lower(): name for name in schema or {}}

    def cast_column(column: str) -> str:
        name = canonical_names.get(column.lower())
        if name is None:
            return quoted(column)
        cast_expr = f"try_cast({name} AS {schema[name]})"
        if schema[name] in ("int", "bigint"):
            cast_expr = f"coalesce({cast_expr}, try_cast(try_cast({name} AS DOUBLE) AS {schema[name]}))"
        return f"{cast_expr} AS {name}"

    return raw_df.selectExpr(*map(cast_column, raw_df.columns))


def _replace(df: DataFrame, output_dir: str, name: str) -> str:
    path = f"{output_dir}/{name}"
    df.write.csv(path, mode="overwrite", lineSep="\n", **_CSV_OPTIONS)
    return path
