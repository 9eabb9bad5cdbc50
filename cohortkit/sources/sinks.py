"""Report and schedule writers, and readers for what they write.

Report CSV conventions: a header row, null written as ``NA``, fields holding
a comma, quote or line break quoted with inner quotes doubled, and leading or
trailing spaces kept (Spark trims them on write unless told not to). Rows are
written in report order: part files follow the global sort, and the reader
recovers the order from file name and position within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import shared_dir
from cohortkit.functions.text import schedule_line
from cohortkit.operators.ordinal import positions
from cohortkit.sources.schedule_files import ScheduleFiles

REPORT_CSV_SCHEMA = (
    "fullname STRING, username STRING, userid BIGINT, email STRING, total_count BIGINT"
)

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write an ordered report as header CSV, replacing any earlier output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str, ordinal: str | None = None) -> DataFrame:
    """Read a written report back; with ``ordinal``, add its 0-based line position."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", "")
        .csv(path)
    )
    if ordinal is None:
        return df
    tagged = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_line"),
    )
    return positions(tagged, [F.col("_file"), F.col("_line")], (), ordinal).drop("_file", "_line")


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV and return it.

    The report is computed once into the checkpoint folder (which keeps its
    partitions and order), written from there, and returned from there, so no
    memory stays pinned after the job.
    """
    shared_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    write_report_csv(kept, path)
    return kept


def write_schedule_text(sched: DataFrame, root: str) -> None:
    """One text file per course, ``<course>_Presentations.txt``, one line per
    member by slot then seat: ``MM-dd-yyyy : name`` (null names as None).

    Each course is written by one task (a schedule is bounded by the capacity
    limit times its slots). The new files take the place of all that ``root`` held
    once every one of them is written; what was there is kept beside it (see
    :mod:`cohortkit.sources.schedule_files`).
    """
    sched.sparkSession.dataSource.register(ScheduleFiles)
    lines = sched.select("course", "slot_idx", "seat", schedule_line("slot_date", "name").alias("line"))
    ordered = lines.repartition("course").sortWithinPartitions("course", "slot_idx", "seat")
    ordered.select("course", "line").write.format("schedule_files").mode("overwrite").save(root)


def read_schedule_text(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every ``<course>_Presentations.txt`` with their 0-based number."""
    df = spark.read.text(f"{root}/*_Presentations.txt").select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)_Presentations\.txt\z", 1).alias("course"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
        F.col("value").alias("line"),
    )
    numbered = positions(df, [F.col("_block"), F.col("_line")], ["course"], "line_no")
    return numbered.select("course", "line_no", "line")
