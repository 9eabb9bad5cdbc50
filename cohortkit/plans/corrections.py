"""Participation credits that changed after a topic's report was printed.

A topic's report is printed when the day of its cutoff is over. Posts that land
later, or are moved or edited later, can still give or take a credit. To
compare the two moments, every version of a post gets the time from which it
was the current one and the time when a better version landed. So one pass over
the posts tells both which versions counted when a report was printed and which
count now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import post_date, post_time
from cohortkit.plans.posts import VERSION_TIE_ORDER, body_of_undated


def version_spans(raw: DataFrame) -> DataFrame:
    """Distinct post versions with ``replaced_at``, when a better one had landed.

    A better version has a later ``updated_at``, then ``fetched_at``, then is
    greater in the other fields. ``replaced_at`` is null for the best one. A
    version was the current one from after ``fetched_at`` through ``replaced_at``.
    """
    versions = raw.select(
        "post_id", "updated_at", "fetched_at", "topic",
        F.col("user.login").alias("username"), F.col("user.id").alias("userid"),
        "created_at", "title", body_of_undated().alias("body"),
    ).distinct()
    best_first = [F.col(c).desc() for c in ("updated_at", "fetched_at", *VERSION_TIE_ORDER)]
    better = Window.partitionBy("post_id").orderBy(*best_first).rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("replaced_at", F.min("fetched_at").over(better))


def report_corrections(raw: DataFrame, topics: DataFrame) -> DataFrame:
    """(topic, username, cutoff, change): credits ``gained`` or ``lost`` since the report was printed."""
    printed_at = F.date_add("cutoff", 1).cast("timestamp_ntz")
    dated = topics.where("cutoff is not null").select("topic", "cutoff", printed_at.alias("printed_at"))
    rows = version_spans(raw).where("username is not null").join(dated, "topic")
    printed = (F.col("fetched_at") < F.col("printed_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.col("printed_at")))
    time = post_time("created_at")
    # The earliest post decides; those without a valid time come last.
    place = F.struct(time.isNull().alias("undated"), time.alias("time"), "title", F.col("body").isNull().alias("no_body"), "body", "post_id", post_date("created_at").alias("date"))
    firsts = rows.groupBy("topic", "username", "userid", "cutoff").agg(
        F.min(F.when(printed, place)).alias("printed"), F.min(F.when(F.col("replaced_at").isNull(), place)).alias("final")
    )
    in_time = lambda first: F.max(F.coalesce(F.col(f"{first}.date") <= F.col("cutoff"), F.lit(False)))
    return (
        firsts.groupBy("topic", "username", "cutoff")
        .agg(in_time("printed").alias("printed"), in_time("final").alias("final"))
        .where("printed != final")
        .select("topic", "username", "cutoff", F.when(F.col("final"), "gained").otherwise("lost").alias("change"))
    )
