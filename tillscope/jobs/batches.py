"""Detect new or changed feed batches that have not been applied yet."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillscope.functions.sql import named


class Batch(NamedTuple):
    """Metadata for one batch delivery. The digest is an order-independent hash of its batch number and rows."""

    batch_no: int
    rows: int
    digest: str


def pending_batches(
    feed: DataFrame, applied_digests: Collection[str | None]
) -> list[Batch]:
    """Return the batches whose digest is not in `applied_digests`, in ascending `batch_no` order."""
    digest_expr = "concat_ws('/', count(*), sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28, 0))))"
    batches = (
        feed.groupBy("batch_no")
        .agg(*named(rows="count(*)", digest=digest_expr))
        .collect()
    )
    return sorted(
        Batch(*batch) for batch in batches if batch.digest not in applied_digests
    )
