"""Tell where rows are read which of them may have a partner, so that the others needn't be shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of 64 marks each that all tasks get: at most about 60 MB in memory, whatever the number of partners.
MARK_ROWS = 1 << 20


def with_marks(rows: DataFrame, partners: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether their ``keys`` may be in ``partners``.

    It is true for all rows whose keys are there (null keys match) and for few
    others. Each partner sets one of 64 marks in one of at most ``MARK_ROWS``
    rows, by a hash of its keys. The keys must have the same types on both sides.
    """
    mark = F.xxhash64(*keys)
    row, bit = F.shiftrightunsigned(mark, 6).bitwiseAND(F.lit(MARK_ROWS - 1)), mark.bitwiseAND(F.lit(63)).cast("int")
    marks = partners.select(row.alias("mark_row"), bit.alias("bit")).groupBy("mark_row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    marked = rows.withColumn("mark_row", row).join(F.broadcast(marks), "mark_row", "left")
    return marked.select(*rows.columns, F.coalesce(F.getbit("marks", bit) == 1, F.lit(False)).alias(name))


def perhaps_among(rows: DataFrame, partners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``partners``, and few others, without a shuffle of ``rows``."""
    return with_marks(rows, partners, keys, "has_partner").where("has_partner").drop("has_partner")
