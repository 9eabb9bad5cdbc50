"""Repeatable pseudo-random order and round-robin dealing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordinal import positions


def seeded_key(key: Column | str, seed: int) -> Column:
    """A sort key that depends only on the key value and the seed.

    ``rand(seed)`` changes with partitioning and row order; a digest of
    ``"<seed>:<key>"`` does not.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def seeded_order(
    df: DataFrame, key: str, seed: int, partition_by: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Number each group's rows 0..n-1 in a seeded pseudo-random order."""
    return positions(df, [seeded_key(key, seed), F.col(key)], partition_by, name)


def deal(pos: Column | str, k: Column | str) -> tuple[Column, Column]:
    """Round robin: position p goes to group ``p mod k``, seat ``p div k``.

    Unlike ``ntile``, which cuts contiguous blocks, this interleaves, so the
    first groups get the extra members.
    """
    p = F.col(pos) if isinstance(pos, str) else pos
    kk = F.col(k) if isinstance(k, str) else k
    return F.pmod(p, kk).cast("bigint"), F.floor(p / kk).cast("bigint")
