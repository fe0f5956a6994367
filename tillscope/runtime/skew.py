"""Skew-aware joins and aggregations that keep shuffles balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from tillscope.functions.sql import all_of, named, quoted
from tillscope.runtime.scratch import materialize

# A lookup table is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 48 << 20
# A single file below this size is read by one task, so no shuffle of it can produce a larger task.
MIN_PROBED_BYTES = 8 << 20
# Fraction of rows sampled to estimate key frequencies.
PROBE_FRACTION = 0.01

_MIN_PROBE_HITS = 100
_FILE_BYTES_PER_TASK = 4 << 20
# Cap the partition count, because the optimizer can greatly overestimate the size of a join.
_MAX_PARTITIONS = 10_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost isn't reflected in its size in bytes."""
    sc = spark.sparkContext
    # Spark's default of 200 is meant for clusters; in local mode it only adds overhead.
    fallback = "1" if sc.master.startswith("local") else "200"
    return max(
        sc.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", fallback)),
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which for file sources is the size on disk."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_partition_count(table: DataFrame) -> int:
    """Estimate the partitions needed to group and sort a table in memory, allowing for 40x file compression."""
    input_bytes = estimate_size_bytes(table) if table.inputFiles() else 0
    return max(
        get_parallelism(table.sparkSession),
        min(input_bytes // _FILE_BYTES_PER_TASK, _MAX_PARTITIONS),
    )


def ensure_min_partitions(table: DataFrame) -> DataFrame:
    """Repartition a table that has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores)
        if table.rdd.getNumPartitions() < num_cores
        else table
    )


def hot_key_condition(table: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching keys frequent enough to skew a shuffle, or None if there are none.

    A key is hot if it alone would fill a quarter of an average task, so there are at most four
    per task. Frequencies are estimated from a sample, which affects the execution plan but not the result.
    """
    if estimate_size_bytes(table) < MIN_PROBED_BYTES and len(table.inputFiles()) <= 1:
        return None
    return hot_keys_in(
        table.select(*map(quoted, keys)).sample(PROBE_FRACTION, seed=0), keys
    )


def hot_keys_in(sample_df: DataFrame, keys: Sequence[str]) -> str | None:
    """Like `hot_key_condition`, for callers that can get a sample more cheaply than from the transformed rows."""
    key_hash = _hash_expr(keys)
    max_hot_keys = 4 * get_parallelism(sample_df.sparkSession)
    counts_df = (
        sample_df.selectExpr(f"{key_hash} AS key_hash").rollup("key_hash").count()
    )
    top_counts = dict(counts_df.orderBy(desc("count")).take(max_hot_keys + 1))
    threshold = max(_MIN_PROBE_HITS, top_counts.pop(None, 0) / max_hot_keys)
    hot_hashes = [f"{key}L" for key, count in top_counts.items() if count >= threshold]
    return f"{key_hash} IN ({', '.join(hot_hashes)})" if hot_hashes else None


def with_key_aggregates(rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add SQL `aggregates` computed per `key` to each row. `key` must not be null. `rows` is read more than once.

    With nearly unique keys, an aggregation plus a join would shuffle everything twice. Instead, non-hot keys
    use a window function and are shuffled once. Only hot keys are grouped, and their aggregates are broadcast.
    """
    # Spark can't split a skewed window partition, so the sample must be large enough to detect every hot key.
    fraction = min(
        4 * get_parallelism(rows.sparkSession) * _MIN_PROBE_HITS / max(rows.count(), 1),
        1.0,
    )
    hot = hot_keys_in(rows.select(quoted(key)).sample(fraction, seed=0), [key])
    window_exprs = [
        f"{expr} OVER (PARTITION BY {quoted(key)}) AS {quoted(name)}"
        for name, expr in aggregates.items()
    ]
    non_hot_df = (
        rows.filter(f"NOT {hot or 'false'}")
        .repartition(quoted(key))
        .selectExpr("*", *window_exprs)
    )
    if hot is None:
        return non_hot_df
    hot_aggregates_df = rows.filter(hot).groupBy(quoted(key)).agg(*named(**aggregates))
    return non_hot_df.unionByName(
        rows.filter(hot).join(broadcast(hot_aggregates_df), key)
    )


def count_duplicates(table: DataFrame, cluster_by: str) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in `copies`.

    Rows with non-hot keys are partitioned by `cluster_by` alone. This avoids map-side aggregation,
    which doesn't help on nearly unique rows, and co-locates related rows for downstream
    aggregations. Rows with hot keys are pre-aggregated and partitioned by all columns.
    """
    return count_duplicates_with_hot_keys(
        table, cluster_by, hot_key_condition(table, [cluster_by])
    )


def count_duplicates_with_hot_keys(
    table: DataFrame, cluster_by: str, hot: str | None
) -> DataFrame:
    """Like `count_duplicates`, but with a precomputed `hot_key_condition` predicate."""
    # Packing the columns into a struct bypasses Spark's small first-level hash map, which only helps with few keys.
    non_key_columns = ", ".join(
        quoted(name) for name in table.columns if name.lower() != cluster_by.lower()
    )

    def group_and_count(rows: DataFrame) -> DataFrame:
        counts_df = rows.groupBy(
            cluster_by, *named(others=f"struct({non_key_columns})")
        ).agg(*named(copies="count(*)"))
        return counts_df.selectExpr(cluster_by, "others.*", "copies").selectExpr(
            *map(quoted, table.columns), "copies"
        )

    if hot is None:
        return group_and_count(table.repartition(cluster_by))
    return group_and_count(table.filter(f"NOT {hot}").repartition(cluster_by)).union(
        group_and_count(table.filter(hot))
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the limit; otherwise return it unchanged."""
    return (
        broadcast(table) if _measure_size_bytes(table) <= MAX_BROADCAST_BYTES else table
    )


def attach(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `rows`, whose join keys may be heavily skewed, to a lookup table with one or a few rows per key.

    The lookup is broadcast if its measured size is within the limit. Otherwise only its hot-key rows are
    broadcast, and all other keys use a shuffle join. `lookup` is read more than once.
    """
    keys = list(keys)
    if _measure_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys, "left")
    hot = hot_key_condition(rows, keys)
    if hot is None:
        return rows.join(lookup, keys, "left")
    non_hot_df = rows.filter(f"NOT {hot}").join(lookup, keys, "left")
    return non_hot_df.union(
        rows.filter(hot).join(broadcast(lookup.filter(hot)), keys, "left")
    )


def repeat_rows(table: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row by its value in `count_col`, splitting counts above `chunk` across tasks."""
    small_df = table.filter(f"{count_col} BETWEEN 1 AND {chunk}")
    chunked_df = (
        table.filter(f"{count_col} > {chunk}")
        .selectExpr("*", f"explode(sequence({count_col}, 1, -{chunk})) AS remaining")
        .withColumn(count_col, F.expr(f"least(remaining, {chunk})"))
        .drop("remaining")
        .repartition(get_parallelism(table.sparkSession))
    )
    return (
        small_df.union(chunked_df)
        .selectExpr("*", f"explode(sequence(1, {count_col})) AS copy_no")
        .drop(count_col, "copy_no")
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` that match `right_df` on `columns`. Equality is null-safe, and NaN matches NaN.

    If the distinct join keys of `right_df` are small enough, they are broadcast and `left_df` is not shuffled.
    """
    keys_df = broadcast_if_small(right_df.select(*map(quoted, columns)).distinct())
    join_condition = all_of(
        f"stored.{quoted(name)} <=> wanted.{quoted(name)}" for name in columns
    )
    return left_df.alias("stored").join(
        keys_df.alias("wanted"), F.expr(join_condition), "left_semi"
    )


def semi_join_by_hash(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, but hash collisions may add false positives. Intended for wide rows with few matches.

    Even a large `right_df` costs only a shuffle of hashes, plus a second scan to fetch the rows with matching hashes.
    """
    row_hash = f"{_hash_expr(columns)} AS row_hash"
    hashes_df = right_df.selectExpr(row_hash)
    if _measure_size_bytes(hashes_df) <= MAX_BROADCAST_BYTES:
        hashes_df = broadcast(hashes_df)
    else:
        common_df = left_df.selectExpr(row_hash).join(
            hashes_df.distinct().hint("shuffle_hash"), "row_hash", "left_semi"
        )
        hashes_df = broadcast_if_small(materialize(common_df, "common-hashes"))
    return (
        left_df.selectExpr("*", row_hash)
        .join(hashes_df, "row_hash", "left_semi")
        .drop("row_hash")
    )


def _measure_size_bytes(table: DataFrame) -> int:
    """Measure the in-memory size of a table of numbers, strings and numeric arrays (8 bytes per field, 16 per row)."""
    size_exprs = [f"{8 * len(table.columns) + 16}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * coalesce(array_size({quoted(name)}) + 2, 0)")
    return table.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"
