"""Queries for the clean invoice lines and the audit of rows removed during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.cleaning import (
    CLEAN_LINES,
    QUARANTINE,
    read_clean_lines,
    read_quarantine,
    run_cleaning_job,
)
from tillscope.operators import audit
from tillscope.operators.cleaning import CLEAN_COLUMNS
from tillscope.plans import sql_fragments as sql
from tillscope.plans.outliers import FENCES_SQL, OUTLIER_REASON_SQL
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.sources import tables


def clean_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the cleaning job and return the clean, enriched lines it writes for downstream jobs."""
    output_dir = create_scratch_dir(spark, "cleaning")
    run_cleaning_job(
        tables.invoice_lines(spark, data_dir), output_dir, [CLEAN_LINES], strict
    )
    return read_clean_lines(spark, output_dir)


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the lines quarantined for review, with their rejection reasons."""
    output_dir = create_scratch_dir(spark, "cleaning")
    run_cleaning_job(tables.invoice_lines(spark, data_dir), output_dir, [QUARANTINE])
    return read_quarantine(spark, output_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, removed and output row counts for each cleaning step."""
    return audit.cleaning_audit(tables.invoice_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines duplicated in the source export, with their occurrence counts."""
    return audit.duplicate_lines(tables.invoice_lines(spark, data_dir))


RAW_LINES_SQL = sql.raw_lines("invoice_lines")

CLEAN_LINES_SQL = sql.clean(RAW_LINES_SQL)

CLEAN_TRANSACTIONS_SQL = f"SELECT {', '.join(CLEAN_COLUMNS[:-2])}, {sql.INVOICE_TOTALS} FROM ({CLEAN_LINES_SQL})"

QUARANTINE_LINES_SQL = f"""
WITH fences AS ({FENCES_SQL}),
judged AS (
    SELECT *, CASE WHEN ({sql.IS_COMPLETE}) IS NOT TRUE THEN 'missing'
                   WHEN row_number() OVER (PARTITION BY {sql.LINE_FIELDS}) > 1 THEN 'duplicate'
                   WHEN InvoiceNo LIKE 'C%' THEN 'cancelled'
                   WHEN {sql.PARSED_DATE} IS NULL THEN 'bad_date'
                   WHEN Quantity <= 0 OR UnitPrice <= 0 THEN 'non_positive'
                   ELSE {OUTLIER_REASON_SQL} END AS reason
    FROM (SELECT *, Quantity * UnitPrice AS TotalAmount FROM ({RAW_LINES_SQL})))
SELECT * EXCLUDE (TotalAmount) REPLACE (IF(isnan(UnitPrice), NULL, UnitPrice) AS UnitPrice)
FROM judged WHERE reason IS NOT NULL"""

CLEANING_AUDIT_SQL = f"""
WITH removed AS (
    SELECT list_position({list(audit.STEPS)}, step)::INT AS step_no, step, count(reason) AS rows_removed
    FROM unnest({list(audit.STEPS)}) AS steps(step) LEFT JOIN ({QUARANTINE_LINES_SQL}) ON reason = step
    GROUP BY step),
remaining AS (
    SELECT *, ((SELECT count(*) FROM invoice_lines) - sum(rows_removed) OVER (ORDER BY step_no))::BIGINT AS rows_out
    FROM removed)
SELECT step_no, step, rows_out + rows_removed AS rows_in, rows_removed, rows_out FROM remaining"""

DUPLICATE_LINES_SQL = f"""
SELECT *, count(*) AS copies FROM ({RAW_LINES_SQL}) WHERE {sql.IS_COMPLETE} GROUP BY ALL HAVING count(*) > 1"""
