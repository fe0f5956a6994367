"""Queries that ingest delivered invoice files and export the customer table as CSV."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.cleaning import CLEAN_LINES, clean_exports, read_clean_lines
from tillscope.jobs.ingest import load_exports
from tillscope.operators.cleaning import CLEAN_COLUMNS
from tillscope.plans import sql_fragments as sql
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.schemas import CUSTOMER_METRICS, INVOICE_LINE
from tillscope.sources import customer_csv, deliveries, tables
from tillscope.sources.csv_records import MISSING_TOKENS


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived invoice files to a scratch directory and return its path."""
    exports_dir = create_scratch_dir(spark, "exports")
    deliveries.unpack_deliveries(tables.invoice_files(spark, data_dir), exports_dir)
    return exports_dir


def export_customers(spark: SparkSession, data_dir: str) -> str:
    """Write the customer table as formatted CSV, and return its path."""
    return customer_csv.write_customers(
        tables.customer_metrics(spark, data_dir), create_scratch_dir(spark, "export")
    )


def scan_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered CSV files as typed raw invoice lines, each with its source file ID."""
    exports_dir = unpack_exports(spark, data_dir)
    lines_df = load_exports(
        spark,
        exports_dir,
        create_scratch_dir(spark, "unreadable"),
        require_columns=False,
    )
    return lines_df.selectExpr(
        f"{deliveries.delivery_id_expr('source_file')} AS file_id", *INVOICE_LINE
    )


def clean_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all delivered CSV files and return the stored table, with extra columns as `name=value` pairs."""
    output_dir = create_scratch_dir(spark, "cleaning")
    clean_exports(
        spark,
        unpack_exports(spark, data_dir),
        output_dir,
        [CLEAN_LINES],
        keep_extras=True,
    )
    pairs_expr = "transform(sort_array(map_entries(extras)), extra -> concat(extra.key, '=', extra.value))"
    return read_clean_lines(spark, output_dir).selectExpr(
        *CLEAN_COLUMNS, f"array_join({pairs_expr}, ';') AS extra_values"
    )


def check_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing and extra columns, malformed records, and the file it duplicates, if any."""
    return deliveries.validate_deliveries(tables.invoice_files(spark, data_dir))


def format_rfm_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the customer table's numeric columns as strings for export."""
    return customer_csv.format_numbers(tables.customer_metrics(spark, data_dir))


def sink_rfm_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table as formatted CSV and read it back as strings."""
    return customer_csv.read_csv(spark, export_customers(spark, data_dir))


def scan_rfm_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table as formatted CSV and read it back with the clustering input schema."""
    return customer_csv.read_csv(
        spark, export_customers(spark, data_dir), CUSTOMER_METRICS
    )


_FILES_SQL = r"""
WITH decoded AS (
    SELECT file_id, file_bytes,
           array_to_string([chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(file_bytes), '..')], '') AS body
    FROM invoice_files),
split AS (
    SELECT file_id, file_bytes,
           [[IF(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:])
             FOR field IN regexp_extract_all(',' || record, ',("[^"]*")*[^,]*')]
            FOR record IN regexp_extract_all(coalesce(body, ''), '("[^"]*"|[^"\r\n])+')] AS records
    FROM decoded)
SELECT file_id, file_bytes, coalesce(records[1], []) AS header, records[2:] AS records FROM split"""

_LINES_WITH_EXTRAS_SQL = rf"""
WITH records AS (
    SELECT file_id, header, unnest(records) AS fields FROM ({_FILES_SQL})
    WHERE list_has_all(header, {list(INVOICE_LINE)})),
present AS (
    SELECT file_id, header, [IF(field IN {MISSING_TOKENS}, NULL, field) FOR field IN fields] AS fields
    FROM records WHERE len(fields) = len(header)),
bound AS (
    SELECT file_id, {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in INVOICE_LINE)},
           [[name, fields[list_position(header, name)]]
            FOR name IN list_sort(list_distinct(header)) IF name NOT IN {tuple(INVOICE_LINE)}] AS extras
    FROM present)
SELECT * REPLACE (IF(regexp_full_match(Quantity, '[+-]?\d+'), TRY_CAST(Quantity AS BIGINT), NULL) AS Quantity,
                  IF(regexp_full_match(UnitPrice, '[^\s_]+'), TRY_CAST(UnitPrice AS DOUBLE), NULL) AS UnitPrice)
FROM bound"""

SCAN_TRANSACTIONS_CSV_SQL = f"SELECT * EXCLUDE (extras) FROM ({_LINES_WITH_EXTRAS_SQL})"

_FILLED_EXTRAS_SQL = f"""
SELECT * EXCLUDE (file_id) FROM ({_LINES_WITH_EXTRAS_SQL}) WHERE list_count(flatten(extras)) = 2 * len(extras)"""

CLEAN_FILES_JOB_SQL = f"""
SELECT {", ".join(CLEAN_COLUMNS[:-2])}, {sql.INVOICE_TOTALS},
       coalesce(array_to_string([extra[1] || '=' || extra[2] FOR extra IN extras], ';'), '') AS extra_values
FROM ({sql.clean(_FILLED_EXTRAS_SQL)})"""

CHECK_INVOICE_FILES_SQL = f"""
WITH files AS (
    SELECT *, [name FOR name IN {list(INVOICE_LINE)} IF name NOT IN header] AS absent FROM ({_FILES_SQL}))
SELECT file_id,
       CASE WHEN len(header) = 0 THEN 'empty' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN header IF name NOT IN {tuple(INVOICE_LINE)}], ','), '')
           AS extra_columns,
       len(records) AS record_count,
       len([fields FOR fields IN records IF len(fields) <> len(header)]) AS malformed_count,
       nullif(min(file_id) OVER (PARTITION BY file_bytes), file_id) AS copy_of
FROM files"""

FORMAT_RFM_OUTPUT_SQL = """
SELECT customerid AS CustomerID, frequency::VARCHAR AS Frequency,
       IF(isnan(monetary), NULL, printf('%.2f', monetary)) AS Monetary,
       total_items::VARCHAR AS Total_Items, unique_products::VARCHAR AS Unique_Products, country AS Country,
       IF(isnan(avg_transaction_value), NULL, printf('%.2f', avg_transaction_value)) AS Avg_Transaction_Value,
       lastpurchasedate AS LastPurchaseDate, firstpurchasedate AS FirstPurchaseDate,
       customer_lifetime_days::VARCHAR AS Customer_Lifetime_Days,
       IF(isnan(recency), NULL, printf('%.0f', recency)) AS Recency
FROM customer_metrics"""

SINK_RFM_CSV_SQL = FORMAT_RFM_OUTPUT_SQL

SCAN_RFM_CSV_SQL = f"""
SELECT {", ".join(f"{name}::{dtype} AS {name}" for name, dtype in CUSTOMER_METRICS.items())}
FROM ({FORMAT_RFM_OUTPUT_SQL})"""
