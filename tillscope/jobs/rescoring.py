"""Sync the stored scores table with the latest scoring run, and write a change log for each run."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.sql import case_when
from tillscope.runtime.scratch import materialize, scratch_scope
from tillscope.sources.keyed_table import KeyedTable, customer_partition_expr

_CHANGE_TYPE = case_when(
    [
        ("old IS NULL", "'added'"),
        ("new IS NULL", "'removed'"),
        ("old.RFM_Score <=> new.RFM_Score", "'same'"),
    ],
    otherwise="'changed'",
)


def get_scores_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the scores table that `merge_scores` maintains in `base_dir`."""
    return KeyedTable(
        spark, f"{base_dir}/scores", ["CustomerID"], customer_partition_expr()
    )


def merge_scores(scores: DataFrame, base_dir: str) -> DataFrame:
    """Upsert and delete customers so that the stored table matches `scores`, and return the change log.

    The change log is written before the table, so retrying an interrupted run simply overwrites it.
    """
    spark = scores.sparkSession
    table = get_scores_table(spark, base_dir)
    version = table.next_version()
    current = table.read() if version else scores.filter("false")
    changes_path = f"{base_dir}/changes/version={version}"

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "CustomerID", f"struct({', '.join(scores.columns)}) AS {alias}"
        )

    with scratch_scope(spark):
        joined = materialize(
            to_struct(current, "old").join(
                to_struct(scores, "new"), "CustomerID", "full"
            ),
            "rescored",
        )
        changes = joined.selectExpr(
            "CustomerID",
            "old.RFM_Score AS old_score",
            "new.RFM_Score AS new_score",
            f"{_CHANGE_TYPE} AS change_type",
        )
        changes.write.parquet(changes_path, mode="overwrite")
        upserts = joined.filter("new IS NOT NULL AND NOT old <=> new").select("new.*")
        table.upsert(upserts, version, deleted_keys=joined.filter("new IS NULL"))
    return spark.read.schema(changes.schema).parquet(changes_path)
