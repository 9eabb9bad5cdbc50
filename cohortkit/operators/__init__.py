"""Reusable DataFrame operators."""

from cohortkit.operators.columns import derive, project, rename
from cohortkit.operators.components import connected_components
from cohortkit.operators.dedup import first_per_key, latest_per_key
from cohortkit.operators.marks import perhaps_among, with_marks
from cohortkit.operators.ordinal import positions
from cohortkit.operators.shuffle import deal, seeded_key, seeded_order
from cohortkit.operators.sketches import approx_distinct, approx_quantiles
from cohortkit.operators.store import stored

__all__ = [
    "approx_distinct",
    "approx_quantiles",
    "connected_components",
    "derive",
    "deal",
    "first_per_key",
    "latest_per_key",
    "perhaps_among",
    "positions",
    "project",
    "rename",
    "seeded_key",
    "seeded_order",
    "stored",
    "with_marks",
]
