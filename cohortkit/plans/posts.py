"""Posts as landed, the current version of each post, and first posts.

A landed post table holds one row per fetched version: the same version may
land twice and an edited post lands again with a later ``updated_at``. The
*current* post is the version with the greatest ``updated_at``, then
``fetched_at``. A user's *first post* on a topic is the earliest current post
by creation time (malformed times last), then title, body (nulls last) and
post id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import post_date, post_time
from cohortkit.operators.dedup import first_per_key, latest_per_key
from cohortkit.operators.store import stored

USER_KEY = ["topic", "username", "userid"]
FIRST_POST_ORDER = ["post_ts", "title", "body", "post_id"]
FIRST_POST_NULLS_LAST = ["post_ts", "body"]


def flatten_posts(raw: DataFrame, with_id: bool = False) -> DataFrame:
    """Lift the author's login and id out of the ``user`` struct.

    One row per input row; a null ``user`` gives null username and userid.
    """
    cols = [
        "topic",
        F.col("user.login").alias("username"),
        F.col("user.id").alias("userid"),
        "title",
        "body",
        "created_at",
    ]
    if with_id:
        cols.insert(1, "post_id")
    return raw.select(*cols)


# Tie order between versions equal in updated_at and fetched_at: the short
# fields first, the body last. A caller that leaves the body out still gets
# the same version's other fields, since they are a prefix of this order.
VERSION_TIE_ORDER = ["topic", "username", "userid", "created_at", "title", "body"]


def body_of_undated() -> Column:
    """The body of a post without a valid time, otherwise null.

    Whether a first post is on time depends on bodies only where posts have no
    valid time to order them by, so only those need to be shuffled.
    """
    return F.when(post_time("created_at").isNull(), F.col("body"))


def without_dated_bodies(raw: DataFrame) -> DataFrame:
    """Landed posts with :func:`body_of_undated` as their body."""
    return raw.withColumn("body", body_of_undated())


def with_body_digests(raw: DataFrame) -> DataFrame:
    """Landed posts with their body's SHA-256 as body, which tells posts apart as well as the body does."""
    return raw.withColumn("body", F.sha2("body", 256))


def current_posts(raw: DataFrame, with_body: bool = True) -> DataFrame:
    """One row per post_id: its latest version, flattened, with time and date.

    Columns: post_id, topic, username, userid, title, body, created_at,
    updated_at, fetched_at, post_ts (TIMESTAMP_NTZ, null when malformed) and
    date (the text's own calendar date, null when malformed).

    With ``with_body=False`` the body is neither read nor shuffled (it comes
    back null): counts and dates need only the short fields. Versions equal
    in updated_at and fetched_at are ordered by ``VERSION_TIE_ORDER``.
    """
    ties = VERSION_TIE_ORDER if with_body else VERSION_TIE_ORDER[:-1]
    slim = raw.select(
        "post_id",
        "updated_at",
        "fetched_at",
        "topic",
        F.col("user.login").alias("username"),
        F.col("user.id").alias("userid"),
        "created_at",
        "title",
        *(["body"] if with_body else []),
    )
    latest = latest_per_key(slim, ["post_id"], ["updated_at", "fetched_at", *ties])
    body = F.col("body") if with_body else F.lit(None).cast("string")
    return latest.select(
        "post_id",
        "topic",
        "username",
        "userid",
        "title",
        body.alias("body"),
        "created_at",
        "updated_at",
        "fetched_at",
        post_time("created_at").alias("post_ts"),
        post_date("created_at").alias("date"),
    )


def on_listed_topics(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Posts whose topic is listed (exact match), with the topic's cutoff.

    The topic table is a small dimension; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    return posts.join(topics.select("topic", "cutoff"), "topic", "inner")


def on_time(date: Column | str = "date", cutoff: Column | str = "cutoff") -> Column:
    """Inclusive whole-day deadline; no cutoff keeps all, a null date fails."""
    d = F.col(date) if isinstance(date, str) else date
    c = F.col(cutoff) if isinstance(cutoff, str) else cutoff
    return c.isNull() | F.coalesce(d <= c, F.lit(False))


def first_posts(posts: DataFrame) -> DataFrame:
    """The first current post per (topic, username, userid); null keys group."""
    return first_per_key(posts, USER_KEY, FIRST_POST_ORDER, FIRST_POST_NULLS_LAST)


def _backwards(digest: str) -> Column:
    """A digest that sorts the other way round; null, the last of all, becomes the first."""
    return F.coalesce(F.translate(digest, "0123456789abcdef", "fedcba9876543210"), F.lit(" "))


def first_posts_by_digest(posts: DataFrame, raw: DataFrame) -> DataFrame:
    """:func:`first_posts` of posts from :func:`with_body_digests`; ``raw`` has the bodies.

    Bodies decide only where a user's earliest posts on a topic have the same time
    and title and different bodies. Only those posts' bodies are fetched.
    """
    known = stored(posts, "posts-by-digest")
    rest = [c for c in posts.columns if c not in (*USER_KEY, *FIRST_POST_ORDER)]
    time = [F.col("post_ts").isNull().alias("undated"), "post_ts", "title"]
    picked = known.groupBy(*USER_KEY).agg(
        F.min(F.struct(*time, F.col("body").isNull().alias("no_body"), "body", "post_id", *rest)).alias("first"),
        F.min(F.struct(*time, _backwards("body").alias("last"))).alias("other"),
    )
    picked = stored(picked.select(*USER_KEY, "first.*", (_backwards("first.body") != F.col("other.last")).alias("tied")), "first-posts")
    tied, key = picked.where("tied"), [*USER_KEY, "post_ts", "title"]
    a, b = known.alias("a"), tied.select(*key).alias("b")
    same = F.lit(True)
    for c in key:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    unclear = stored(a.join(b, same, "left_semi"), "tied-first-posts")
    bodies = raw.select(F.col("post_id").alias("_id"), F.col("body").alias("_body"), F.sha2("body", 256).alias("_digest"))
    found = unclear.join(bodies, (F.col("post_id") == F.col("_id")) & F.col("body").eqNullSafe(F.col("_digest")))
    settled = first_posts(found.select(*[F.col("_body").alias(c) if c == "body" else c for c in posts.columns]))
    return picked.where("not tied").select(*posts.columns).unionByName(with_body_digests(settled))
