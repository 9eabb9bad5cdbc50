"""Keep one row per key: the latest version, or the first in a given order.

Both are hash-partitioned aggregates over a struct whose leading fields are
the sort key, so every map task keeps only one row per key before the shuffle
(partial aggregation). A hot key that holds a third of the input therefore
sends one row per map task, not a third of the data, to a single reducer.
The remaining columns follow the sort key inside the struct, which makes the
choice among full ties deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_ck_pick"


def _rest(df: DataFrame, keys: Sequence[str], used: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c not in used]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (nulls count as smallest)."""
    rest = _rest(df, keys, order)
    picked = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias(_PICK)
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nulls_last: Sequence[str] = (),
) -> DataFrame:
    """Per key, the row that is smallest in ascending ``order``.

    Columns named in ``nulls_last`` sort their nulls after every value; the
    others sort nulls first, as Spark does by default.
    """
    rest = _rest(df, keys, order)
    fields: list[Column] = []
    for c in order:
        if c in nulls_last:
            fields.append(F.col(c).isNull().alias(f"_ck_null_{c}"))
        fields.append(F.col(c))
    fields += [F.col(c) for c in rest]
    picked = F.min(F.struct(*fields)).alias(_PICK)
    return (
        df.groupBy(*keys)
        .agg(picked)
        .select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in [*order, *rest]])
        .select(*df.columns)
    )
