"""Mergeable sketches for dashboard-grade estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^14 registers give about 0.8% relative
# standard error; below a few thousand values the sketch stays in its exact
# coupon mode.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (HLL sketch, mergeable)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def approx_quantiles(c: Column | str, fractions: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of estimated quantiles of a numeric column (rank error n/accuracy)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, fractions, accuracy)
