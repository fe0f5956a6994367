"""Audit which cleaning rule, if any, rejects each raw invoice line."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope import schemas
from tillscope.functions.dates import parse_invoice_date
from tillscope.functions.sql import array, case_when, named, quoted, string
from tillscope.operators import cleaning
from tillscope.operators.outliers import (
    OUTLIER_REASONS,
    compute_exact_fences,
    outlier_reason_expr,
    price_points,
)
from tillscope.runtime.scratch import cached, materialize
from tillscope.runtime.skew import (
    count_duplicates,
    count_duplicates_with_hot_keys,
    hot_key_condition,
    repeat_rows,
)

STEPS = (
    "missing",
    "duplicate",
    "cancelled",
    "bad_date",
    "non_positive",
    *OUTLIER_REASONS.values(),
)


class UnreadableDateError(ValueError):
    """Raised when strict cleaning encounters an unparseable InvoiceDate."""


@dataclass(frozen=True)
class Screening:
    """Deduplicated raw lines with their occurrence count (`copies`) and rejection `reason`.

    The clean, quarantine and audit tables share a single deduplication. Rows with missing values
    need no deduplication, so they are only counted, never shuffled or persisted.
    """

    verdicts: DataFrame
    incomplete: DataFrame
    extra_columns: Sequence[str]
    has_hot_invoices: bool

    @classmethod
    @contextmanager
    def of(
        cls, raw: DataFrame, extra_columns: Sequence[str] = ()
    ) -> Iterator["Screening"]:
        """Validate the eight invoice columns, including `extra_columns` in missing-value and duplicate checks.

        The lines stay cached, with their partitioning from deduplication, until the context exits.
        """
        complete, incomplete = _split_by_completeness(raw, extra_columns)
        hot_condition = hot_key_condition(raw, ["InvoiceNo"])
        with cached(
            _with_rejection_reasons(
                count_duplicates_with_hot_keys(complete, "InvoiceNo", hot_condition)
            )
        ) as cached_lines:
            yield cls(
                _with_outlier_reasons(cached_lines.selectExpr("*", "1L AS lines")),
                incomplete,
                extra_columns,
                bool(hot_condition),
            )

    def require_readable_dates(self) -> None:
        """Raise `UnreadableDateError` if a line that passes the earlier rules has an unparseable date."""
        invalid_row = (
            self.verdicts.filter("reason = 'bad_date'")
            .select("InvoiceNo", "InvoiceDate")
            .first()
        )
        if invalid_row:
            raise UnreadableDateError(
                f"Invoice {invalid_row.InvoiceNo} has the unreadable date {invalid_row.InvoiceDate!r}"
            )

    def clean(self) -> DataFrame:
        """Return the same table as `cleaning.clean_transactions`."""
        valid_lines = self.verdicts.filter("reason IS NULL").withColumn(
            "InvoiceDate", F.expr("parsed_date")
        )
        extras = [quoted(name) for name in self.extra_columns]
        lines = cleaning.add_invoice_totals(
            valid_lines.selectExpr(*schemas.INVOICE_LINE, *extras),
            not self.has_hot_invoices,
        )
        return cleaning.add_calendar(cleaning.enrich_lines(lines)).selectExpr(
            *cleaning.CLEAN_COLUMNS, *extras
        )

    def quarantine(self) -> DataFrame:
        """Return one row per rejected line, with its raw values (NaN as null) and rejection reason."""
        rejection_counts = self.verdicts.filter(
            "reason IS NOT NULL OR copies > 1"
        ).selectExpr(
            *schemas.INVOICE_LINE,
            "stack(2, 'duplicate', copies - 1, reason, 1L) AS (reason, removed)",
        )
        incomplete = self.incomplete.selectExpr(
            *schemas.INVOICE_LINE, "'missing' AS reason"
        )
        rejected_lines = repeat_rows(
            rejection_counts.filter("reason IS NOT NULL"), "removed"
        ).union(incomplete)
        return rejected_lines.withColumn("UnitPrice", F.expr("nanvl(UnitPrice, NULL)"))

    def audit(self) -> DataFrame:
        """Return the same table as `cleaning_audit`."""
        return _count_steps(self.verdicts, self.incomplete)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return the input, removed and output row counts for each cleaning step.

    Only counts per price point are materialized, not individual lines.
    """
    complete, incomplete = _split_by_completeness(raw)
    counts = (
        _with_rejection_reasons(
            count_duplicates_with_hot_keys(
                complete, "InvoiceNo", hot_key_condition(raw, ["InvoiceNo"])
            )
        )
        .groupBy("reason", "Quantity", "UnitPrice")
        .agg(*named(lines="count(*)", copies="sum(copies)"))
    )
    return _count_steps(_with_outlier_reasons(materialize(counts, "audit")), incomplete)


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return duplicated raw lines with their occurrence counts, excluding lines with missing values."""
    return count_duplicates(cleaning.drop_missing(raw), cluster_by="InvoiceNo").filter(
        "copies > 1"
    )


def _split_by_completeness(
    raw: DataFrame, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split the input into complete rows and rows with missing values."""
    schema = {
        **schemas.INVOICE_LINE,
        **dict(raw.select(*map(quoted, extra_columns)).dtypes),
    }
    lines = schemas.conform_to_schema(raw, schema)
    return lines.filter(cleaning.not_missing_condition(schema)), lines.filter(
        f"NOT {cleaning.not_missing_condition(schema)}"
    )


def _with_rejection_reasons(distinct: DataFrame) -> DataFrame:
    """Add each distinct line's parsed date and the first rule it fails, excluding outlier checks."""
    reason = case_when(
        [
            (cleaning.IS_CANCELLED, "'cancelled'"),
            ("parsed_date IS NULL", "'bad_date'"),
            (f"NOT {cleaning.IS_POSITIVE}", "'non_positive'"),
        ]
    )
    parsed = distinct.selectExpr(
        "*", f"{parse_invoice_date('InvoiceDate')} AS parsed_date"
    )
    return parsed.selectExpr("*", f"{reason} AS reason")


def _with_outlier_reasons(validation_results: DataFrame) -> DataFrame:
    fences = compute_exact_fences(
        price_points(validation_results.filter("reason IS NULL"), weight="lines")
    )
    reason = F.expr(f"coalesce(reason, {outlier_reason_expr(fences)})")
    return cleaning.add_line_amount(validation_results).withColumn("reason", reason)


def _count_steps(validation_results: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Count rows per step. Each validation result covers `lines` distinct lines and `copies` raw rows in total."""
    all_results = validation_results.select("reason", "lines", "copies").union(
        incomplete.selectExpr("'missing'", "1L", "1L")
    )
    removed_exprs = {
        step: f"IF(reason = {string(step)}, lines, 0)" for step in STEPS
    } | {"duplicate": "copies - lines"}
    totals = all_results.agg(
        *named(
            total="coalesce(sum(copies), 0)",
            removed=array(
                f"coalesce(sum({expr}), 0)" for expr in removed_exprs.values()
            ),
        )
    )
    steps = totals.selectExpr(
        "*", f"posexplode({array(map(string, STEPS))}) AS (earlier, step)"
    ).selectExpr(
        "earlier + 1 AS step_no",
        "step",
        "aggregate(slice(removed, 1, earlier), total, (remaining, gone) -> remaining - gone) AS rows_in",
        "removed[earlier] AS rows_removed",
    )
    return steps.selectExpr("*", "rows_in - rows_removed AS rows_out")
