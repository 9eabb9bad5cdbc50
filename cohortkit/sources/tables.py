"""Declared schemas of the cohort tables and a reader for them.

Readers always pass a schema: inference costs an extra pass over the data and
could turn an all-digit login into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS_SCHEMA = (
    "post_id BIGINT, topic STRING, user STRUCT<login: STRING, id: BIGINT>, "
    "title STRING, body STRING, created_at STRING, updated_at STRING, "
    "fetched_at TIMESTAMP_NTZ"
)
TOPICS_SCHEMA = "topic STRING, speaker STRING, talk_title STRING, cutoff DATE"
ROSTER_SCHEMA = (
    "username STRING, fullname STRING, email STRING, submitted_at TIMESTAMP_NTZ"
)
GRADESHEET_SCHEMA = (
    "row_key BIGINT, full_name STRING, github_handle STRING, ta STRING"
)
LISTING_SCHEMA = (
    "assignment INT, name STRING, is_dir BOOLEAN, size_bytes BIGINT, "
    "modified_at TIMESTAMP_NTZ"
)
HANDLE_LISTS_SCHEMA = "list_id BIGINT, assignment INT, fork STRING, handles STRING"
MEMBERS_SCHEMA = "member_id BIGINT, course STRING, name STRING"
SLOTS_SCHEMA = "course STRING, slot_idx INT, slot_date STRING"

SCHEMAS = {
    "discussion_posts": POSTS_SCHEMA,
    "workshop_topics": TOPICS_SCHEMA,
    "roster_responses": ROSTER_SCHEMA,
    "gradesheet_rows": GRADESHEET_SCHEMA,
    "folder_listing": LISTING_SCHEMA,
    "handle_lists": HANDLE_LISTS_SCHEMA,
    "course_members": MEMBERS_SCHEMA,
    "course_slots": SLOTS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the cohort tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    posts = property(lambda self: read_table(self.spark, self.root, "discussion_posts"))
    topics = property(lambda self: read_table(self.spark, self.root, "workshop_topics"))
    roster = property(lambda self: read_table(self.spark, self.root, "roster_responses"))
    gradesheet = property(lambda self: read_table(self.spark, self.root, "gradesheet_rows"))
    listing = property(lambda self: read_table(self.spark, self.root, "folder_listing"))
    handle_lists = property(lambda self: read_table(self.spark, self.root, "handle_lists"))
    members = property(lambda self: read_table(self.spark, self.root, "course_members"))
    slots = property(lambda self: read_table(self.spark, self.root, "course_slots"))
