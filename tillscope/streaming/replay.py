"""Replay an archived table through a streaming job, for backfills or pre-release testing.

Rows are written unchanged to a landing directory, one batch at a time. The job processes each batch
and stops, so every batch after the first also restarts it from its checkpoint.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.sql import all_of, array, double
from tillscope.runtime.scratch import create_scratch_dir
from tillscope.streaming.queries import await_queries

DEFAULT_NUM_BATCHES = 2


def split_into_batches(
    df: DataFrame, order_expr: str, waves: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into consecutive, similarly sized ranges of `order_expr`, a non-null integer expression."""
    if waves == 1:
        return [df]
    quantiles = array(double(i / waves) for i in range(1, waves))
    bounds = (
        df.selectExpr(f"percentile_approx({order_expr}, {quantiles}, 100)").first()[0]
        or []
    )
    return [
        df.filter(
            all_of(
                f"{order_expr} {op} {bound}L"
                for op, bound in ((">", lower), ("<=", upper))
                if bound is not None
            )
        )
        for lower, upper in pairwise([None, *bounds, None])
    ]


def replay(
    waves: Sequence[DataFrame],
    start_job: Callable[[DataFrame], Sequence[StreamingQuery]],
) -> None:
    """Replay each DataFrame in `waves` as one micro-batch through the queries started by `start_job`."""
    spark = waves[0].sparkSession
    landing_dir = create_scratch_dir(spark, "landing")
    stream_df = spark.readStream.schema(waves[0].schema).parquet(landing_dir)
    for batch_df in waves:
        batch_df.write.parquet(landing_dir, mode="append")
        await_queries(start_job(stream_df))
