"""Write an intermediate table once and go on from the written copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.config import run_dir


# Drops the shuffle files of a query when it ends, not when its plan happens to be collected as garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder, and read back.

    This cuts the lineage, so later steps neither repeat the work nor depend
    on the executors that did it, and it gives the planner the table's real
    size, by which it chooses between broadcast and shuffled joins. The shuffle
    files that led to the table are dropped, as the copy replaces them.
    """
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
