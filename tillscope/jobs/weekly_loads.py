"""Merge weekly batches into the invoice history and incrementally update its derived tables.

The initial history load is step 0, and each merged batch is the next step. A step writes only to its own
directories and is committed once recorded in the ledger, so an interrupted run resumes by rerunning that step.
Within a step, lines are partitioned by invoice month, and a batch reads only the affected partitions.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillscope import schemas
from tillscope.functions.dates import epoch_seconds, parse_invoice_date
from tillscope.functions.numbers import as_money
from tillscope.functions.sql import lookup, named
from tillscope.jobs.batches import pending_batches
from tillscope.operators import cleaning, customers
from tillscope.operators.rollups import Rollup
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.filesystem import read_document, write_document
from tillscope.runtime.frames import create_local_dataframe
from tillscope.runtime.scratch import materialize, scratch_scope
from tillscope.runtime.session import temporary_settings
from tillscope.runtime.skew import (
    semi_join,
    semi_join_by_hash,
    estimate_partition_count,
)
from tillscope.sources.keyed_table import (
    KeyedTable,
    customer_partition_expr,
    get_affected_partitions,
)

log = logging.getLogger(__name__)

# Partition expression for raw lines: the invoice month as yyyyMM, or 0 if the date cannot be parsed.
_LINE_PART = f"coalesce(int(replace(left(string({parse_invoice_date('InvoiceDate')}), 7), '-')), 0)"
# A stored line takes about 12 bytes but its partial aggregates take hundreds, so default-sized splits would spill.
_TALLY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}


class DerivedTable(NamedTuple):
    """A rollup of valid invoice lines, with its output formatter (`present`) and partition expression (`part`)."""

    name: str
    rollup: Rollup
    present: Callable[[DataFrame], DataFrame]
    part: str


def _format_features(rows: DataFrame) -> DataFrame:
    base_features_df = rows.selectExpr(
        "* EXCEPT (Total_Amount, Country)",
        "double(Total_Amount) AS Total_Amount",
        "Country.value AS Country",
    )
    return customers.add_derived_features(base_features_df).selectExpr(
        *customers.FEATURE_COLUMNS, "last_batch"
    )


CUSTOMER_FEATURES = DerivedTable(
    "customer_features",
    Rollup(
        keys={"CustomerID": "CustomerID"},
        totals={
            "Total_Amount": ("sum", as_money("TotalAmount")),
            "Total_Items": ("sum", "Quantity"),
            "LastPurchaseDate": ("max", "InvoiceDate"),
            "FirstPurchaseDate": ("min", "InvoiceDate"),
        },
        distinct={"Total_Transactions": "InvoiceNo", "Unique_Products": "StockCode"},
        most_common={"Country": "Country"},
    ),
    _format_features,
    customer_partition_expr(),
)

MONTHLY_SALES = DerivedTable(
    "monthly_sales",
    Rollup(
        keys={"Year": "year(InvoiceDate)", "Month": "month(InvoiceDate)"},
        totals={"Number_of_Records": ("sum", "1L"), "Sales": ("sum", "TotalAmount")},
        distinct={
            "Unique_Customers": f"concat({epoch_seconds('InvoiceDate')}, ' ', CustomerID)",
            "Distinct_Customers": "CustomerID",
        },
    ),
    lambda df: df,
    "100 * Year + Month",
)


class LedgerEntry(NamedTuple):
    """A committed step. The initial history load has no batch number or digest."""

    batch_no: int | None
    rows_received: int
    rows_inserted: int
    table_rows: int
    digest: str | None = None


@dataclass(frozen=True)
class InvoiceStore:
    """A directory of deduplicated raw invoice lines and the derived tables configured when it was created."""

    spark: SparkSession
    folder: str
    derived: Sequence[DerivedTable] = ()

    def ledger(self) -> list[LedgerEntry]:
        """Return the committed steps in order."""
        document = read_document(self.spark, f"{self.folder}/ledger.json")
        if document and document["derived"] != self._derived_names:
            raise ValueError(
                f"The store at {self.folder} maintains {document['derived']}, not {self._derived_names}"
            )
        return [LedgerEntry(**entry) for entry in document["steps"]] if document else []

    def load_history(self, history: DataFrame) -> None:
        """Initialize the store from the raw history. This is a no-op if the store is already initialized."""
        if self.ledger():
            return
        history = schemas.conform_to_schema(history, schemas.INVOICE_LINE)
        with temporary_settings(
            self.spark,
            {"spark.sql.shuffle.partitions": str(estimate_partition_count(history))},
        ):
            lines_df = self._write(
                cleaning.drop_duplicates(history), "lines", 0, _LINE_PART, gather=False
            )
        for table in self.derived:
            partial_aggs_df = table.rollup.tally(cleaning.get_valid_lines(lines_df))
            with temporary_settings(self.spark, _TALLY_SETTINGS):
                partial_aggs_df = self._write(
                    partial_aggs_df,
                    f"{table.name}_tallies",
                    0,
                    table.part,
                    gather=False,
                )
            self._upsert(table, table.rollup.first_rows(partial_aggs_df), 0, None)
        received_count, stored_count = run_concurrently(
            self.spark, history.count, lines_df.count
        )
        self._record([LedgerEntry(None, received_count, stored_count, stored_count)])

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Merge the batches not yet recorded in the ledger, in ascending batch_no order.

        Changes for all pending batches are computed together, so catching up on several reads each affected
        month once. A redelivered batch is merged again if its rows differ from all of its earlier deliveries.
        """
        ledger = self.ledger()
        if not ledger:
            raise FileNotFoundError(f"The store at {self.folder} has no history yet")
        feed_df = schemas.conform_to_schema(
            feed_df, {"batch_no": "int", **schemas.INVOICE_LINE}
        )
        pending = dict(
            enumerate(
                pending_batches(feed_df, {entry.digest for entry in ledger}),
                start=len(ledger),
            )
        )
        if not pending:
            return

        with scratch_scope(self.spark):
            step_expr = lookup(
                "batch_no",
                {batch.batch_no: str(step) for step, batch in pending.items()},
            )
            incoming_df = feed_df.selectExpr(
                *schemas.INVOICE_LINE, f"{step_expr} AS step"
            ).filter("step IS NOT NULL")
            new_lines_df = materialize(
                self._unseen(incoming_df, before=len(ledger)), "fresh-lines"
            )
            inserted_by_step, *updates = run_concurrently(
                self.spark,
                lambda: dict(new_lines_df.groupBy("step").count().collect()),
                *(
                    partial(self._updates, table, new_lines_df, len(ledger))
                    for table in self.derived
                ),
            )
            for step, (batch_no, received, digest) in pending.items():
                self._write_step(step, batch_no, new_lines_df, updates)
                inserted = inserted_by_step.get(step, 0)
                ledger.append(
                    LedgerEntry(
                        batch_no,
                        received,
                        inserted,
                        ledger[-1].table_rows + inserted,
                        digest,
                    )
                )
                self._record(ledger)
                log.info(
                    "Batch %d added %d of its %d rows", batch_no, inserted, received
                )

    def lines(self) -> DataFrame:
        """Return the deduplicated raw invoice lines from all committed steps."""
        return self._read(
            "lines", schemas.INVOICE_LINE, before=len(self.ledger())
        ).drop("step", "part")

    def table(self, table: DerivedTable) -> DataFrame:
        """Return a derived table as of the last committed step, with the `last_batch` that changed each row."""
        return table.present(self._rows(table).read(before=len(self.ledger())))

    def batch_counts(self) -> DataFrame:
        """Return total rows received, inserted and skipped per batch, and the row count after its last delivery."""
        counts: dict[int | None, tuple[int, int, int]] = {}
        for entry in self.ledger()[1:]:
            received, added, _ = counts.get(entry.batch_no, (0, 0, 0))
            counts[entry.batch_no] = (
                received + entry.rows_received,
                added + entry.rows_inserted,
                entry.table_rows,
            )
        return create_local_dataframe(
            self.spark,
            [
                (batch, received, added, received - added, total)
                for batch, (received, added, total) in counts.items()
            ],
            "batch_no int, rows_received bigint, rows_inserted bigint, rows_skipped bigint, table_rows bigint",
        )

    @property
    def _derived_names(self) -> list[str]:
        return sorted(table.name for table in self.derived)

    def _unseen(self, incoming_df: DataFrame, before: int) -> DataFrame:
        """Return the distinct incoming lines not yet stored, each with the earliest step that contains it.

        Deduplicating with groupBy gives the required equality semantics: null equals null and NaN equals NaN.
        """
        stored_df = self._touched("lines", incoming_df, _LINE_PART, before)
        matched_df = semi_join_by_hash(
            stored_df, incoming_df, list(schemas.INVOICE_LINE)
        )
        first_seen_df = (
            incoming_df.unionByName(matched_df)
            .groupBy(*schemas.INVOICE_LINE)
            .agg(*named(step="min(step)"))
        )
        return first_seen_df.filter(f"step >= {before}").sortWithinPartitions("step")

    def _updates(
        self, table: DerivedTable, new_lines_df: DataFrame, before: int
    ) -> tuple[DataFrame, DataFrame]:
        """Compute a derived table's partial aggregates and changed rows for every step in `new_lines_df`."""
        rollup = table.rollup
        aggs_df = materialize(
            rollup.tally(cleaning.get_valid_lines(new_lines_df)), "tallies"
        )
        stored_aggs_df = self._touched(
            f"{table.name}_tallies", aggs_df, table.part, before
        )
        matched_aggs_df = semi_join(stored_aggs_df, aggs_df, rollup.identity)
        matched_rows_df = self._rows(table).lookup(aggs_df, list(rollup.keys), before)
        return aggs_df, materialize(
            rollup.later_rows(aggs_df, matched_aggs_df, matched_rows_df), "changed-rows"
        )

    def _write_step(
        self,
        step: int,
        batch_no: int,
        new_lines_df: DataFrame,
        updates: Sequence[tuple[DataFrame, DataFrame]],
    ) -> None:
        step_filter = f"step = {step}"
        writes = [
            partial(
                self._write, new_lines_df.filter(step_filter), "lines", step, _LINE_PART
            )
        ]
        for table, (aggs_df, changed_df) in zip(self.derived, updates, strict=True):
            writes.append(
                partial(
                    self._write,
                    aggs_df.filter(step_filter),
                    f"{table.name}_tallies",
                    step,
                    table.part,
                )
            )
            writes.append(
                partial(
                    self._upsert, table, changed_df.filter(step_filter), step, batch_no
                )
            )
        run_concurrently(self.spark, *writes)

    def _rows(self, table: DerivedTable) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/{table.name}",
            list(table.rollup.keys),
            table.part,
        )

    def _upsert(
        self, table: DerivedTable, rows: DataFrame, step: int, batch_no: int | None
    ) -> None:
        last_batch_expr = (
            f"int({'NULL' if batch_no is None else batch_no}) AS last_batch"
        )
        self._rows(table).upsert(
            rows.drop("step").selectExpr("*", last_batch_expr), version=step
        )

    def _touched(
        self, name: str, incoming_df: DataFrame, part: str, before: int
    ) -> DataFrame:
        """Read the stored rows in the partitions affected by `incoming_df`. All other partitions are pruned."""
        stored_df = self._read(name, dict(incoming_df.dtypes), before)
        return stored_df.filter(
            stored_df["part"].isin(get_affected_partitions(incoming_df, part))
        ).drop("part")

    def _read(
        self, name: str, schema: schemas.Schema, before: int, first: int = 0
    ) -> DataFrame:
        reader = self.spark.read.schema(
            schemas.to_ddl({**schema, "step": "int", "part": "int"})
        )
        step_paths = [
            f"{self.folder}/{name}/step={step}" for step in range(first, before)
        ]
        return reader.option("basePath", f"{self.folder}/{name}").parquet(*step_paths)

    def _write(
        self, rows: DataFrame, name: str, step: int, part: str, gather: bool = True
    ) -> DataFrame:
        """Overwrite a step's data and return it as read back from storage.

        `gather` rebalances by partition to avoid small files. The shuffle is worthwhile for an incremental
        batch, but not for the full history.
        """
        df = rows.drop("step").selectExpr("*", f"int({part}) AS part")
        writer = (df.hint("rebalance", "part") if gather else df).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            f"{self.folder}/{name}/step={step}", mode="overwrite", partitionBy="part"
        )
        return self._read(name, dict(rows.dtypes), before=step + 1, first=step).drop(
            "part"
        )

    def _record(self, ledger: Sequence[LedgerEntry]) -> None:
        document = {
            "derived": self._derived_names,
            "steps": [entry._asdict() for entry in ledger],
        }
        write_document(self.spark, f"{self.folder}/ledger.json", document)
