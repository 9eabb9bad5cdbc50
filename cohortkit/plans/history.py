"""What posts said at earlier moments.

A post is fetched again and again, and each fetch lands as a row of its own. The
version with the latest ``updated_at``, then ``fetched_at``, is the current one.
From the landed rows follows what the posts table held at any moment, and
whether a text that earned a credit was there when its topic closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import post_date
from cohortkit.operators.dedup import latest_per_key
from cohortkit.operators.store import stored
from cohortkit.plans.posts import USER_KEY, VERSION_TIE_ORDER, first_posts_by_digest, on_time, with_body_digests

HISTORY_COLUMNS = [
    "post_id", "valid_from", "valid_to", "topic", "username", "userid", "title", "body", "created_at", "updated_at",
]


def post_history(raw: DataFrame) -> DataFrame:
    """Each post's versions with the time in which they were current.

    One row per post and unbroken span of time in which nothing in the posts
    table changed about it. ``valid_from`` is the fetch that brought the version,
    ``valid_to`` (exclusive) the one that replaced it, null for the current
    version. A version that landed only after a newer one has no row, and rows that
    landed repeatedly add none. Of versions equal in ``updated_at`` and
    ``fetched_at`` always the same one counts.

    Bodies are compared by digest and fetched for the spans only.
    """
    flat = with_body_digests(raw).select(
        "post_id", "updated_at", "fetched_at", "topic", F.col("user.login").alias("username"), F.col("user.id").alias("userid"), "created_at", "title", "body"
    )
    fetched = latest_per_key(flat, ["post_id", "fetched_at"], ["updated_at", *VERSION_TIE_ORDER])
    in_order = Window.partitionBy("post_id").orderBy("fetched_at")
    rank = F.struct("updated_at", "fetched_at")
    current = fetched.withColumn("best", F.max(rank).over(in_order)).where(rank == F.col("best"))
    text = F.struct("updated_at", *VERSION_TIE_ORDER)
    spans = (
        current.withColumn("before", F.lag(text).over(in_order))
        .where(~text.eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("fetched_at").over(in_order))
        .drop("best", "before")
        .withColumn("digest", F.coalesce("body", F.lit("")))
    )
    bodies = (
        raw.select("post_id", "fetched_at", F.coalesce(F.sha2("body", 256), F.lit("")).alias("digest"), F.col("body").alias("text"))
        .groupBy("post_id", "fetched_at", "digest")
        .agg(F.first("text").alias("text"))
    )
    found = spans.join(bodies, ["post_id", "fetched_at", "digest"])
    return found.withColumn("body", F.col("text")).withColumn("valid_from", F.col("fetched_at")).select(*HISTORY_COLUMNS)


def extended_history(history: DataFrame, landed: DataFrame, new: DataFrame) -> DataFrame:
    """``history`` with newly landed rows added; ``landed`` has all landed rows, the new ones too.

    Only posts with new rows are gone through again. Rows may land in any order.
    """
    touched = stored(new.select("post_id").distinct(), "posts-with-news")
    return history.join(touched, "post_id", "left_anti").unionByName(post_history(landed.join(touched, "post_id", "left_semi")))


def late_rewrites(listed: DataFrame, raw: DataFrame) -> DataFrame:
    """Credits whose text was written or replaced only after the topic's cutoff.

    ``listed`` are current posts on listed topics with digests for bodies. A credit
    is a first post that counts as on time. Its text at the cutoff is that of the
    latest version updated by then. ``change`` is ``rewritten`` if the current text
    differs from it and ``unseen`` if no version is that old.

    Only posts whose current version is late are looked up among the landed rows.
    """
    columns = [*USER_KEY, "post_ts", "title", "body", "post_id", "date", "cutoff", "updated_at"]
    firsts = first_posts_by_digest(listed.where("cutoff is not null").select(*columns), raw).where(on_time("date", "cutoff"))
    in_time = F.coalesce(post_date("updated_at") <= F.col("cutoff"), F.lit(False))
    late = stored(firsts.where(~in_time).withColumnRenamed("title", "title_now").withColumnRenamed("body", "digest").drop("updated_at"), "late-credits")
    versions = raw.select("post_id", "updated_at", "fetched_at", "title", "body").join(late.select("post_id", "cutoff", "digest"), "post_id")
    texts = versions.groupBy("post_id").agg(
        F.max(F.when(in_time, F.struct("updated_at", "fetched_at", "title", "body"))).alias("then"),
        F.max(F.when(F.sha2("body", 256) == F.col("digest"), F.col("body"))).alias("body_now"),
    )
    same = F.col("title_now").eqNullSafe(F.col("then.title")) & F.col("body_now").eqNullSafe(F.col("then.body"))
    return late.join(texts, "post_id").where(F.col("then").isNull() | ~same).select(
        *USER_KEY, "post_id", "cutoff",
        F.when(F.col("then").isNull(), "unseen").otherwise("rewritten").alias("change"),
        F.col("then.body").alias("body_then"),
        "body_now",
    )
