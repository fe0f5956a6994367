"""Cluster membership history as validity intervals per customer."""

from pyspark.sql import DataFrame

from tillscope.functions.sql import named

RUN_COLUMNS = (
    "CustomerID",
    "valid_from",
    "valid_to",
    "Cluster",
    "previous_cluster",
    "record_count",
)


def build_cluster_runs(records: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive records in the same cluster into one row per run.

    Expects one `Cluster` per `CustomerID` and `measured_at`. To limit skew, runs are built within
    each day first. Only a day's first and last runs can extend into another day, so a hot key such
    as a pooled account sends at most two rows per day to the task that merges its runs across days.
    """
    single_record_runs = records.selectExpr(
        "CustomerID",
        "date(measured_at) AS day",
        "measured_at AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "Cluster",
        "int(NULL) AS previous_cluster",
        "1L AS record_count",
    )
    daily_runs = _merge_adjacent_runs(single_record_runs, "day")
    is_final = "valid_to IS NOT NULL AND previous_cluster IS NOT NULL"
    return _merge_adjacent_runs(
        daily_runs.selectExpr("*", f"IF({is_final}, valid_from, NULL) AS alone"),
        "alone",
    )


def _merge_adjacent_runs(runs: DataFrame, partition_column: str) -> DataFrame:
    """Merge adjacent same-cluster runs in each window partition and fill in null `valid_to` and `previous_cluster`."""
    window = f"OVER (PARTITION BY CustomerID, {partition_column} ORDER BY valid_from)"
    merged = (
        runs.selectExpr(
            "*",
            f"NOT Cluster <=> lag(Cluster) {window} OR previous_cluster IS NOT NULL AS begins",
        )
        .selectExpr("*", f"count_if(begins) {window} AS run_no")
        .groupBy("CustomerID", partition_column, "run_no", "Cluster")
        .agg(
            *named(
                valid_from="min(valid_from)",
                valid_to="max(valid_to)",
                previous_cluster="max(previous_cluster)",
                record_count="sum(record_count)",
            )
        )
    )
    linked = merged.selectExpr(
        "* EXCEPT (valid_to, previous_cluster)",
        f"coalesce(valid_to, lead(valid_from) {window}) AS valid_to",
        f"coalesce(previous_cluster, lag(Cluster) {window}) AS previous_cluster",
    )
    return linked.select(*RUN_COLUMNS)
