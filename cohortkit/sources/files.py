"""Readers of landed files: post JSON arrays, the roster survey CSV, the
published schedule CSV and the submission-store listing.

Every reader takes a declared schema; none infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_field
from cohortkit.operators.columns import rename
from cohortkit.sources.submission_store import SubmissionStore

# JSON objects of one landed post, as fetched from the forum.
POST_JSON_SCHEMA = (
    "post_id BIGINT, user STRUCT<login: STRING, id: BIGINT>, title STRING, "
    "body STRING, created_at STRING, updated_at STRING, fetched_at TIMESTAMP_NTZ"
)

# Survey export headers (question texts) and the roster columns they fill.
ROSTER_HEADERS = {
    "GitHub User ID": "username",
    "Full Legal Name (Lastname, First Middle)": "fullname",
    "University Email": "email",
    "Timestamp": "submitted_at",
}


def read_posts_json(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every JSON array of posts under ``<root>/topic=<topic>/``.

    Each file holds one array; an empty array gives no rows. The topic comes
    from the folder name. A JSON array cannot be split, so files are the unit
    of parallelism: land many moderate files rather than a few large ones.
    """
    df = (
        spark.read.schema(f"{POST_JSON_SCHEMA}, topic STRING")
        .option("multiLine", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("recursiveFileLookup", "false")
        .json(root)
    )
    return df.select(
        "topic", "post_id", "user", "title", "body", "created_at", "updated_at", "fetched_at"
    )


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Survey CSV exports as text columns under their own headers.

    Every file must have exactly the expected headers, in order: Spark compares
    each file's header with the schema and fails the read where they differ.
    """
    return (
        spark.read.schema(", ".join(f"`{h}` STRING" for h in ROSTER_HEADERS))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read survey CSV exports into username, fullname, email, submitted_at.

    R conventions: every text field trimmed; empty or ``NA`` after trimming
    is null. A file whose headers differ from the expected ones fails the read.
    """
    raw = read_survey_csv(spark, path)
    named = rename(raw, ROSTER_HEADERS)
    return named.select(
        clean_field("username").alias("username"),
        clean_field("fullname").alias("fullname"),
        clean_field("email").alias("email"),
        clean_field("submitted_at").try_cast("timestamp_ntz").alias("submitted_at"),
    )


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read published schedules (``Date,Name``; bare CR line ends; ``M/d/yy``).

    Every record is a date and, after the first comma, a name; names may hold
    further commas, quotes and newlines, and nothing is quoted. The course is the
    file name before ``_Presentations``/``.csv``; two-digit years are 20yy; the one
    space after the comma is dropped, any further padding of the name is kept, and
    an empty name is null.
    """
    records = spark.read.option("lineSep", "\r").text(path).where(F.col("value") != "Date,Name")
    course = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(_Presentations)?\.csv\z", 1)
    comma = F.locate(",", "value")
    date = F.when(comma > 0, F.substring("value", F.lit(1), comma - 1)).otherwise(F.col("value"))
    name = F.when(comma > 0, F.regexp_replace(F.substring("value", comma + 1, F.length("value")), "^ ", ""))
    return records.select(
        course.alias("course"),
        F.when(date.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), F.try_to_date(date, "M/d/yy")).alias("slot_date"),
        F.nullif(name, F.lit("")).alias("name"),
    )


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The top-level entries of every submission store ``<root>/<assignment>``, one task per store."""
    spark.dataSource.register(SubmissionStore)
    return spark.read.format("submission_store").load(root)
