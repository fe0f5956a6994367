"""Maintain a persisted history of each customer's cluster assignments.

The base table is step 0 and each applied batch is the next step. A step is committed once it is in
the ledger, so an interrupted run resumes by retrying the uncommitted step.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillscope import schemas
from tillscope.functions.sql import named, timestamp
from tillscope.jobs.batches import pending_batches
from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.clustering.runs import build_cluster_runs
from tillscope.runtime.concurrency import run_concurrently
from tillscope.runtime.filesystem import read_document, write_document
from tillscope.runtime.scratch import cached
from tillscope.runtime.skew import get_parallelism
from tillscope.sources.json_reports import load_model, save_model
from tillscope.sources.keyed_table import (
    CUSTOMER_PARTITIONS,
    KeyedTable,
    customer_partition_expr,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusterHistory:
    """A directory holding the frozen model, the deduplicated cluster assignments, and the runs derived from them."""

    spark: SparkSession
    folder: str
    parts: int = CUSTOMER_PARTITIONS

    def start(
        self, customers: DataFrame, model: ClusterModel, measured_at: datetime
    ) -> None:
        """Save the model and write an initial record for each customer. No-op if the history is already initialized."""
        if self._ledger():
            return
        save_model(self.spark, model, self.folder)
        # A null update_id sorts lowest, so any update with the same timestamp overrides the base record.
        records = model.locate(customers).selectExpr(
            "CustomerID",
            f"{timestamp(measured_at)} AS measured_at",
            "bigint(NULL) AS update_id",
            "Cluster",
        )
        run_concurrently(
            self.spark,
            lambda: self._records.upsert(records, 0),
            lambda: self._runs.upsert(build_cluster_runs(records), 0),
        )
        self._record([None])

    def apply_updates(self, updates: DataFrame) -> None:
        """Apply new and changed batches in ascending batch_no order, recomputing only the affected customers."""
        ledger = self._ledger()
        if not ledger:
            raise FileNotFoundError(
                f"The cluster history at {self.folder} hasn't been started"
            )
        model = load_model(self.spark, self.folder)
        updates = schemas.conform_to_schema(updates, schemas.CUSTOMER_UPDATE)
        assignments = model.locate(
            updates.filter("CustomerID IS NOT NULL AND measured_at IS NOT NULL")
        )
        for batch in pending_batches(updates, ledger):
            incoming = assignments.filter(f"batch_no = {batch.batch_no}")
            self._restate(
                incoming.select("CustomerID", "measured_at", "update_id", "Cluster"),
                step=len(ledger),
            )
            ledger.append(batch.digest)
            self._record(ledger)
            log.info(
                "Applied the %d records of batch %d to the cluster history",
                batch.rows,
                batch.batch_no,
            )

    def read(self) -> DataFrame:
        """Return one row per customer and run of consecutive records in one cluster, as of the last committed step."""
        runs = load_model(self.spark, self.folder).attach_profile(
            self._runs.read(before=len(self._ledger()))
        )
        return runs.select(
            "CustomerID",
            "valid_from",
            "valid_to",
            "Cluster",
            "Cluster_Type",
            "previous_cluster",
            "record_count",
        )

    def _restate(self, incoming: DataFrame, step: int) -> None:
        existing_records, existing_runs = run_concurrently(
            self.spark,
            lambda: self._records.lookup(incoming, ["CustomerID"], before=step),
            lambda: self._runs.lookup(incoming, ["CustomerID"], before=step),
        )
        combined = existing_records.selectExpr("*", "true AS is_stored").unionByName(
            incoming.selectExpr("*", "false AS is_stored")
        )
        latest = combined.groupBy("CustomerID", "measured_at").agg(
            *named(best="max(struct(update_id, is_stored, Cluster))")
        )
        # Coalesce explicitly, because AQE doesn't coalesce the small partitions of a cached DataFrame.
        num_partitions = get_parallelism(self.spark)
        records = latest.select("CustomerID", "measured_at", "best.*").coalesce(
            num_partitions
        )
        with cached(records), cached(
            build_cluster_runs(records).coalesce(num_partitions)
        ) as runs:
            stale_runs = existing_runs.join(runs, list(self._runs.keys), "left_anti")
            run_concurrently(
                self.spark,
                lambda: self._records.upsert(
                    records.filter("NOT is_stored").drop("is_stored"), step
                ),
                lambda: self._runs.upsert(runs, step, deleted_keys=stale_runs),
            )

    @property
    def _records(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/records",
            ["CustomerID", "measured_at"],
            customer_partition_expr(self.parts),
        )

    @property
    def _runs(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/history",
            ["CustomerID", "valid_from"],
            customer_partition_expr(self.parts),
        )

    def _ledger(self) -> list[str | None]:
        return read_document(self.spark, f"{self.folder}/applied_batches.json") or []

    def _record(self, digests: list[str | None]) -> None:
        write_document(self.spark, f"{self.folder}/applied_batches.json", digests)
