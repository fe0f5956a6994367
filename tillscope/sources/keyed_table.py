"""Upserts on plain Parquet, with a cost that scales with the changed rows rather than the table size.

The table is partitioned by key. Each version writes one segment, the directory
`version=<n>/part=<p>`, per changed partition, followed by a manifest of all live segments.
Lookups read only the partitions they need. A new segment is compacted with its partition's latest segments
while they are at most twice its size, which keeps both segment count and write amplification low.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.runtime.filesystem import (
    list_partition_values,
    read_document,
    write_document,
)
from tillscope.runtime.scratch import cached
from tillscope.runtime.skew import semi_join, get_parallelism

# Maps each partition to the (version, row count) of its segments, oldest first.
Segments = Mapping[int, Sequence[Sequence[int]]]

# Customer tables are hash-partitioned by ID, because nothing predicts which customers will be updated together.
CUSTOMER_PARTITIONS = 8


def customer_partition_expr(num_partitions: int = CUSTOMER_PARTITIONS) -> str:
    """Return a `part` expression for tables whose keys include CustomerID."""
    return f"pmod(xxhash64(CustomerID), {num_partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one row per key and last-write-wins semantics.

    `part` is a SQL partition expression over the keys with a bounded number of integer values; it cannot
    change after the first version. Versions are numbered consecutively from 0 and are committed once their
    manifest exists. Rewriting a version overwrites it, so an interrupted job can safely retry its last write.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    part: str = "0"

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return (
            max(
                list_partition_values(self.spark, f"{self.path}/manifests", "version"),
                default=-1,
            )
            + 1
        )

    def upsert(
        self, updates_df: DataFrame, version: int, deleted_keys: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows in `updates_df` and delete `deleted_keys`. Other rows are unchanged."""
        changes_df = updates_df.selectExpr("*", "false AS deleted")
        if deleted_keys is not None:
            tombstones_df = deleted_keys.selectExpr(*self.keys, "true AS deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        partition_expr, _, segments = (
            self._manifest(before=version) if version else (self.part, None, {})
        )

        with cached(
            changes_df.selectExpr("*", f"int({partition_expr}) AS part").coalesce(
                get_parallelism(self.spark)
            )
        ) as staged_df:
            segments_to_compact = {}
            for partition_id, row_count in staged_df.groupBy("part").count().collect():
                live_segments = segments.setdefault(partition_id, [])
                while live_segments and live_segments[-1][1] <= 2 * row_count:
                    segments_to_compact.setdefault(partition_id, []).append(
                        live_segments[-1]
                    )
                    row_count += live_segments.pop()[1]
                live_segments.append([version, row_count])
            merged_df = staged_df
            if segments_to_compact:
                changelog_df = staged_df.selectExpr(
                    "*", f"{version} AS version"
                ).unionByName(self._log(segments_to_compact, changes_df.schema))
                merged_df = self._latest(changelog_df)
            writer = merged_df.hint("rebalance", "part").write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self.path}/version={version}", mode="overwrite", partitionBy="part"
            )
        manifest = {
            "part": partition_expr,
            "schema": changes_df.schema.jsonValue(),
            "segments": segments,
        }
        write_document(self.spark, f"{self.path}/manifests/version={version}", manifest)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        _, schema, segments = self._manifest(before)
        return self._present(self._log(segments, schema))

    def lookup(
        self, keys_df: DataFrame, key_columns: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows matching `keys_df` on `key_columns`, which must determine the partition."""
        partition_expr, schema, segments = self._manifest(before)
        segments_to_scan = {
            partition_id: segments.get(partition_id, [])
            for partition_id in get_affected_partitions(keys_df, partition_expr)
        }
        return self._present(
            semi_join(self._log(segments_to_scan, schema), keys_df, key_columns)
        )

    def live_folders(self) -> list[str]:
        """List the current snapshot's segment paths. Older ones may be expired once no reader or restart needs them."""
        return list(self._folders(self._manifest(None)[2]))

    def _manifest(self, before: int | None) -> tuple[str, StructType, dict[int, list]]:
        version = (self.next_version() if before is None else before) - 1
        manifest = read_document(self.spark, f"{self.path}/manifests/version={version}")
        if manifest is None:
            raise FileNotFoundError(
                f"The table at {self.path} has no committed version"
            )
        segments = {
            int(partition_id): entries
            for partition_id, entries in manifest["segments"].items()
        }
        return manifest["part"], StructType.fromJson(manifest["schema"]), segments

    def _folders(self, segments: Segments) -> Iterable[str]:
        return (
            f"{self.path}/version={version}/part={partition_id}"
            for partition_id, entries in segments.items()
            for version, _ in entries
        )

    def _log(self, segments: Segments, schema: StructType) -> DataFrame:
        schema = StructType([*schema, *StructType.fromDDL("version int, part int")])
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*self._folders(segments))
        )

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY version DESC) AS age"
        return (
            changelog_df.selectExpr("*", row_number_expr)
            .filter("age = 1")
            .drop("age", "version")
        )

    def _present(self, changelog_df: DataFrame) -> DataFrame:
        return self._latest(changelog_df).filter("NOT deleted").drop("deleted", "part")


def get_affected_partitions(df: DataFrame, partition_expr: str) -> list[int]:
    """Collect the distinct values of `partition_expr` in `df`. The expression must have bounded cardinality."""
    return [
        partition_id
        for (partition_id,) in df.selectExpr(f"int({partition_expr})")
        .distinct()
        .collect()
    ]
