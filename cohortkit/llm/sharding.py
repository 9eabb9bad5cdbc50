"""Pack documents into shards that are equal in bytes, tokens and rows together.

Vector bin packing: groups of equal texts have a size in each dimension, and
each goes to the shard where the dot product of that size with the shard's
residual capacity is highest, the largest groups first. So a group that is
heavy in bytes looks for room in bytes.

Placing is sequential, so it works on size classes: groups whose sizes agree
within a few percent in every dimension can take each other's place. For each
class, the places of its groups are dealt out by the dot product, in a bounded
number of portions; then the groups take them in order, wherever they are. The
number of classes grows only with the logarithm of sizes, not with documents. A
group too large for one shard is first split into equal parts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import positions, stored

# Size classes for each doubling of a size.
CLASSES_PER_DOUBLING = 16
# A class is placed in at most this many portions for each shard.
PORTIONS_PER_SHARD = 8
# A group larger than a shard is split into this many parts for each shard that it fills.
SPLIT_PARTS = 4


def place(counts: np.ndarray, sizes: np.ndarray, shards: int) -> list[tuple[int, list[int]]]:
    """For each class, how many groups make a portion and the shard of each portion.

    ``counts`` are the groups of each class, ``sizes`` their summed sizes (classes by dimensions).
    """
    totals = sizes.sum(axis=0)
    units = sizes / counts[:, None] * shards / np.where(totals > 0, totals, 1)
    residual = np.ones((shards, sizes.shape[1]))
    placed: list[tuple[int, list[int]]] = [(1, [])] * len(counts)
    for i in np.argsort(-units.max(axis=1), kind="stable") if len(counts) else ():
        left, portion, chosen = int(counts[i]), -(-int(counts[i]) // (shards * PORTIONS_PER_SHARD)), []
        while left > 0:
            chosen.append(int(np.argmax(residual @ units[i])))
            residual[chosen[-1]] -= units[i] * min(left, portion)
            left -= portion
        placed[i] = (portion, chosen)
    return placed


def pack(docs: DataFrame, group: str, dimensions: list[str], order_by: list[str], shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows with equal ``group`` share a shard unless they exceed one; nulls are a
    group too. ``dimensions`` are columns of sizes, nulls counting as 0. Slots
    follow ``order_by``; ties are in any order. Columns already named ``shard``
    or ``slot`` are replaced. ``docs`` is read several times, so pass a stored
    table without long columns.
    """
    spark = docs.sparkSession
    group_id = F.xxhash64(group, F.lit(1))
    names = [f"size_{k}" for k in range(len(dimensions))]
    sums = [F.sum(F.coalesce(F.col(d), F.lit(0)).cast("double")).alias(n) for n, d in zip(names, dimensions)]
    groups = stored(docs.groupBy(group_id.alias("packed_group")).agg(*sums), "groups")
    totals = [float(x or 0) for x in groups.agg(*[F.sum(n) for n in names]).first()]

    share = F.greatest(*[F.col(n) * (shards / t if t else 0.0) for n, t in zip(names, totals)], F.lit(0.0))
    parts = F.when(share > 1, F.ceil(share * SPLIT_PARTS)).otherwise(1).cast("int")
    level = lambda size: F.when(size > 0, F.floor(F.log2(size) * CLASSES_PER_DOUBLING)).otherwise(-1)
    units = (
        groups.withColumn("parts", parts)
        .select("packed_group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *[(F.col(n) / F.col("parts")).alias(n) for n in names])
        .withColumn("size_class", F.concat_ws(":", *[level(F.col(n)) for n in names]))
    )
    units = stored(units, "placed-units")
    classes = units.groupBy("size_class").agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in names]).orderBy("size_class").collect()
    counts, sizes = np.array([c.n for c in classes], np.int64), np.array([c[2:] for c in classes], float).reshape(-1, len(names))
    placed = [(c.size_class, *p) for c, p in zip(classes, place(counts, sizes, shards))]
    places = stored(spark.createDataFrame(placed, "size_class string, portion long, portion_shards array<int>"), "class-places")
    ordered = positions(units.select("packed_group", "part", "size_class"), [F.col("packed_group"), F.col("part")], ["size_class"], "place")
    group_shards = (
        ordered.join(places, "size_class")
        .select("packed_group", "part", F.get("portion_shards", F.floor(F.col("place") / F.col("portion")).cast("int")).alias("shard"))
        .groupBy("packed_group")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("part", "shard"))), lambda x: x["shard"]).alias("part_shards"))
    )
    others = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    sharded = (
        docs.select(F.struct(*others).alias("row"), group_id.alias("packed_group"), F.xxhash64(*order_by).alias("deal"))
        .join(stored(group_shards, "group-shards"), "packed_group")
        .select("row.*", F.get("part_shards", F.pmod("deal", F.size("part_shards")).cast("int")).alias("shard"))
    )
    return positions(sharded, [F.col(c) for c in order_by], ["shard"], "slot")
