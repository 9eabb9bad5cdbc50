"""Collecting submissions: which listed handles are still to be fetched.

Handle lists are free text (logins separated by runs of white space). A
handle counts as collected for an assignment when that assignment's folder
listing has a directory named exactly like it; a plain file of that name
does not count, and renamed folders no longer do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import REPO_BASE_URL
from cohortkit.functions.text import split_tokens, submission_url


def tokens(handle_lists: DataFrame) -> DataFrame:
    """One row per token: list_id, assignment, fork, pos (0-based), handle."""
    return handle_lists.select(
        "list_id",
        "assignment",
        "fork",
        F.posexplode(split_tokens("handles")).alias("pos", "handle"),
    ).withColumn("pos", F.col("pos").cast("bigint"))


def collected_dirs(listing: DataFrame) -> DataFrame:
    """(assignment, name) of every directory in the listing."""
    return listing.where(F.col("is_dir")).select("assignment", "name").distinct()


def listed_handles(handle_lists: DataFrame) -> DataFrame:
    """Distinct (assignment, handle) with the assignment's fork."""
    return (
        tokens(handle_lists)
        .groupBy("assignment", "handle")
        .agg(F.max("fork").alias("fork"))
    )


def with_status(handles: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``status``: ``collected`` when a directory has the handle's name."""
    dirs = collected_dirs(listing).select(
        "assignment", F.col("name").alias("handle"), F.lit(True).alias("_dir")
    )
    return handles.join(dirs, ["assignment", "handle"], "left").withColumn(
        "status", F.when(F.col("_dir"), F.lit("collected")).otherwise(F.lit("pending"))
    ).drop("_dir")


def manifest(handle_lists: DataFrame, listing: DataFrame, base: str = REPO_BASE_URL) -> DataFrame:
    """(assignment, handle, url, status) for every listed handle."""
    rows = with_status(listed_handles(handle_lists), listing)
    return rows.select(
        "assignment", "handle", submission_url(base, "handle", "fork").alias("url"), "status"
    )


def pending(handle_lists: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed (assignment, handle) pairs with no collected directory yet."""
    handles = tokens(handle_lists).select("assignment", "handle").distinct()
    dirs = collected_dirs(listing).withColumnRenamed("name", "handle")
    return handles.join(dirs, ["assignment", "handle"], "left_anti")


def urls(handle_lists: DataFrame, base: str = REPO_BASE_URL) -> DataFrame:
    """Distinct (assignment, handle, fork) with the repository address."""
    return (
        tokens(handle_lists)
        .select("assignment", "handle", "fork")
        .distinct()
        .withColumn("url", submission_url(base, "handle", "fork"))
    )


def progress(handle_lists: DataFrame, listing: DataFrame) -> DataFrame:
    """Per assignment: distinct handles listed, collected, pending and the share."""
    rows = with_status(tokens(handle_lists).select("assignment", "handle").distinct(), listing)
    stats = rows.groupBy("assignment").agg(
        F.count(F.lit(1)).cast("bigint").alias("listed"),
        F.count(F.when(F.col("status") == "collected", 1)).cast("bigint").alias("collected"),
        F.count(F.when(F.col("status") == "pending", 1)).cast("bigint").alias("pending"),
    )
    return stats.withColumn("share", F.col("collected").cast("double") / F.col("listed"))


def handle_reconciliation(handle_lists: DataFrame, gradesheet: DataFrame) -> DataFrame:
    """Listed handles that match a gradesheet handle only loosely.

    Per assignment, each listed handle that equals no gradesheet handle
    exactly but shares a loose key (trimmed, leading ``@`` and URL path
    dropped, lower case) with some gradesheet rows gets one row: the
    candidate sheet row (smallest sheet handle, then row_key) and the number
    of candidate rows. The sheet side is reduced to one row per loose key
    before the join, so a common key never multiplies rows.
    """
    from cohortkit.functions.text import loose_login

    listed = tokens(handle_lists).select("assignment", "handle").distinct()
    sheet = gradesheet.where(F.col("github_handle").isNotNull()).select(
        "row_key", F.col("github_handle").alias("sheet_handle")
    )
    exact = sheet.select(F.col("sheet_handle").alias("handle")).distinct()
    unknown = listed.join(exact, "handle", "left_anti").withColumn("_key", loose_login("handle"))
    by_key = (
        sheet.withColumn("_key", loose_login("sheet_handle"))
        .groupBy("_key")
        .agg(
            F.min(F.struct("sheet_handle", "row_key")).alias("_best"),
            F.count(F.lit(1)).cast("bigint").alias("candidates"),
        )
    )
    return unknown.join(by_key, "_key", "inner").select(
        "assignment",
        "handle",
        F.col("_best.sheet_handle").alias("sheet_handle"),
        F.col("_best.row_key").alias("row_key"),
        "candidates",
    )
