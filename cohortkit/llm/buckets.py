"""Compare rows that share a bucket, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import stored

# Bucket sizes that every task may hold; more are joined by merging.
BROADCAST_BUCKETS = 100_000


def paired_blocks(members: DataFrame, bucket: Sequence[str], row_id: str, block_rows: int) -> DataFrame:
    """Deal the rows of each bucket into blocks and pair the blocks.

    Buckets with one row are left out. A bucket of n rows is dealt by a hash of
    ``row_id`` into ceil(n / block_rows) blocks. The result has each row once
    for every pair of blocks ``(low, high)`` that its own ``block`` is in, so
    any two rows of a bucket meet in exactly one group of
    ``(*bucket, low, high)`` if they are in different blocks, and in the group
    ``low = high`` of their block if not (there they also meet elsewhere; only
    count them where ``low = high``). No group holds more than about two
    blocks, however large the bucket.

    The planner isn't left to choose the join: ``members`` often come from an
    explode, after which it takes them for far fewer rows than they are, and
    would send them all through the driver.
    """
    sizes = stored(members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("bucket_rows")).where("bucket_rows > 1"), "bucket-sizes")
    sizes = sizes.hint("broadcast" if sizes.count() <= BROADCAST_BUCKETS else "merge")
    blocks = F.ceil(F.col("bucket_rows") / block_rows)
    return (
        members.join(sizes, list(bucket))
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("bucket_rows", "blocks", "other")
    )
