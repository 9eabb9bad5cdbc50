"""Column-level operators: project, rename and derive with checked names.

``DataFrame.withColumnsRenamed`` silently ignores names that are absent, and
a projection of a missing column fails late; these helpers fail early with
the list of missing names.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame


def _missing(df: DataFrame, names) -> list[str]:
    have = set(df.columns)
    return [n for n in names if n not in have]


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    missing = _missing(df, cols)
    if missing:
        raise ValueError(f"cannot project missing columns {missing}")
    return df.select(*cols)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; every old name must exist."""
    missing = _missing(df, mapping)
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def derive(df: DataFrame, **fns: Callable[[DataFrame], Column]) -> DataFrame:
    """Add or replace columns computed by functions of the frame.

    Each function returns a native Column expression, so the derived columns
    stay in Spark's generated code rather than in Python.
    """
    return df.withColumns({name: fn(df) for name, fn in fns.items()})
