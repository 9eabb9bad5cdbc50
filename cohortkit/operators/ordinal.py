"""Gap-free numbering 0..n-1 in a total order, globally or per group.

``row_number()`` over an unpartitioned window moves every row into one task,
and over a partitioned window it moves a hot group into one task. Instead:

1. range-partition and sort by (group, order): Spark samples the keys, so a
   hot group is split across many tasks (the sampled key may be a short
   prefix of the order, then each partition is sorted by the full order);
2. tag each row with ``monotonically_increasing_id`` (partition id in the
   high bits, row index within the partition in the low bits) and write the
   tagged rows to the checkpoint folder, so the tags stay fixed even if an
   executor is lost and a stage is recomputed;
3. count rows per (partition, group) — a table with at most one row per
   partition boundary and group — and take running totals over it;
4. join the offsets back: position = offset + index - first index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.config import shared_dir

_MID, _PART, _IDX = "_ck_mid", "_ck_part", "_ck_idx"
_N, _FIRST, _OFF = "_ck_n", "_ck_first", "_ck_off"
_LOW_BITS = 33


def positions(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "pos",
    range_by: Sequence[Column] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based position within its group.

    ``order_by`` should be a total order (end it with a unique key); rows
    that tie still get distinct positions, in an arbitrary order.

    ``range_by``, a prefix of ``order_by`` made of short columns, is what the
    range partitioner samples (the samples travel to the driver); each
    partition is then sorted by the full order. Rows equal in the prefix share
    a partition, so the global order is the same. Use it when the order ends
    in long text.

    ``keep`` names the columns to return, if not all. The others, needed only
    for sorting, are not written.
    """
    groups = list(partition_by)
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    if range_by is None:
        ordered = df.orderBy(*group_order, *order_by)
    else:
        ordered = df.repartitionByRange(*group_order, *range_by).sortWithinPartitions(*group_order, *order_by)
    tagged = ordered.withColumn(_MID, F.monotonically_increasing_id())
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_MID), _LOW_BITS)).withColumn(
        _IDX, F.col(_MID).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    kept = df.columns if keep is None else list(keep)
    tagged = tagged.select(*dict.fromkeys([*kept, *groups]), _MID, _PART, _IDX)
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)

    stats = tagged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias(_N), F.min(_IDX).alias(_FIRST)
    )
    before = (
        Window.partitionBy(*groups)
        .orderBy(_PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = stats.withColumn(_OFF, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    s = stats.select(
        F.col(_PART).alias("_s_part"),
        *[F.col(g).alias(f"_s_{g}") for g in groups],
        _OFF,
        _FIRST,
    )
    cond = F.col(_PART) == F.col("_s_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    out = tagged.join(s, cond, "inner").withColumn(
        name, (F.col(_OFF) + F.col(_IDX) - F.col(_FIRST)).cast("bigint")
    )
    return out.select(*kept, name)
