"""Audits and dashboards over posts and the roster.

These answer the questions a course team asks around the reports: who is
missing which topic, how many posts came in late, which unlisted logins are
probably roster members under another spelling, which logins belong to one
person, and cheap per-topic estimates for dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import loose_login
from cohortkit.operators.components import connected_components
from cohortkit.operators.ordinal import positions
from cohortkit.operators.sketches import approx_distinct, approx_quantiles
from cohortkit.plans.participation import topic_first_posts
from cohortkit.plans.posts import FIRST_POST_NULLS_LAST, FIRST_POST_ORDER, first_posts, first_posts_by_digest, on_time
from cohortkit.plans.roster import clean_roster, email_key, named_handles


# Columns that decide a first post and whether it is on time.
_FIRST_POST_FIELDS = ["topic", "username", "userid", "post_ts", "title", "body", "post_id", "date", "cutoff"]


def _topics_with_cutoff(topics: DataFrame) -> DataFrame:
    return topics.where(F.col("cutoff").isNotNull()).select("topic", "cutoff")


def count_over(posts: DataFrame, key: str, name: str) -> DataFrame:
    """Attach to each post the number of posts sharing its ``key`` value.

    The count is a partially aggregated group-by joined back on the key
    (null-safe, so nulls form one group); a window would pull a hot key's
    rows into one task.
    """
    counts = posts.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    counts = counts.withColumnRenamed(key, "_ck_key")
    return posts.join(counts, posts[key].eqNullSafe(counts["_ck_key"]), "inner").drop("_ck_key")


def chronological(posts: DataFrame) -> DataFrame:
    """Number each topic's posts from 0, oldest first, with a complete order.

    The range partitioner samples only (time, title); bodies, which can be
    long, are compared only inside a partition and not returned.
    """
    order = []
    for c in FIRST_POST_ORDER:
        order.append(F.col(c).asc_nulls_last() if c in FIRST_POST_NULLS_LAST else F.col(c).asc())
    return positions(posts, order, ["topic"], "pos", range_by=order[:2], keep=["topic", "post_id", "created_at"])


def late_post_audit(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Per topic with a cutoff: first posts on time, late or undated, and users."""
    dated = _topics_with_cutoff(topics)
    firsts = first_posts(posts.join(dated, "topic", "inner").select(*_FIRST_POST_FIELDS))
    stats = firsts.groupBy("topic").agg(
        F.count(F.when(F.col("date") <= F.col("cutoff"), 1)).alias("on_time"),
        F.count(F.when(F.col("date") > F.col("cutoff"), 1)).alias("late"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
        F.count_distinct("username").alias("users"),
    )
    return dated.join(stats, "topic", "left").select(
        "topic",
        "cutoff",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["on_time", "late", "undated", "users"]],
    )


def late_arrivals(posts: DataFrame, topics: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Per topic with a cutoff: on-time first posts that landed after the
    cutoff day, and the longest such wait in whole days.

    This sizes how long a streaming job must keep state open for a topic.
    ``posts`` hold digests in place of bodies; ``raw_posts`` has the bodies.
    """
    dated = _topics_with_cutoff(topics)
    firsts = first_posts_by_digest(posts.join(dated, "topic", "inner").select(*_FIRST_POST_FIELDS, "fetched_at"), raw_posts)
    midnight = F.date_add(F.col("cutoff"), 1).cast("timestamp_ntz")
    delay = F.expr("timestampdiff(DAY, cast(date_add(cutoff, 1) AS TIMESTAMP_NTZ), fetched_at)")
    ok = firsts.where(F.col("date") <= F.col("cutoff"))
    late = F.col("fetched_at") >= midnight
    stats = ok.groupBy("topic").agg(
        F.count(F.lit(1)).alias("on_time"),
        F.count(F.when(late, 1)).alias("landed_late"),
        F.max(F.when(late, delay)).alias("max_delay_days"),
    )
    return dated.join(stats, "topic", "left").select(
        "topic",
        "cutoff",
        F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time"),
        F.coalesce("landed_late", F.lit(0)).cast("bigint").alias("landed_late"),
        F.col("max_delay_days").cast("bigint").alias("max_delay_days"),
    )


def roster_coverage(listed_all_topics: DataFrame, topics: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Per listed topic: named roster handles with an on-time first post.

    ``roster_size`` is a single number, computed once and folded into the
    plan as a literal.
    """
    handles = named_handles(roster_responses)
    roster_size = handles.count()
    posted = (
        topic_first_posts(listed_all_topics.select(*_FIRST_POST_FIELDS))
        .where("on_time")
        .select("topic", "username")
        .distinct()
        .join(handles, "username", "left_semi")
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("posted"))
    )
    out = topics.select("topic", "cutoff").join(posted, "topic", "left")
    posted_col = F.coalesce(F.col("posted"), F.lit(0)).cast("bigint")
    share = (
        F.lit(None).cast("double")
        if roster_size == 0
        else posted_col.cast("double") / F.lit(float(roster_size))
    )
    return out.select(
        "topic",
        "cutoff",
        posted_col.alias("posted"),
        F.lit(roster_size).cast("bigint").alias("roster_size"),
        share.alias("share"),
    )


def missing_posts(listed_all_topics: DataFrame, topics: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Reminder list: (named handle, topic with cutoff) with no on-time first post.

    The output is itself a handle-by-topic grid, so it is built as a product
    of the handle list with the dated topics, less the pairs already done.
    """
    handles = named_handles(roster_responses)
    dated = _topics_with_cutoff(topics)
    done = (
        topic_first_posts(listed_all_topics.select(*_FIRST_POST_FIELDS))
        .where("on_time")
        .select("username", "topic")
        .distinct()
    )
    grid = handles.crossJoin(dated)
    return grid.join(done, ["username", "topic"], "left_anti").select("username", "topic", "cutoff")


def login_candidates(listed: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Roster rows whose handle matches an unlisted poster only loosely.

    Loose key: trimmed, leading ``@`` and URL path removed, lower case.
    Exact matches are already on the roster and are not suggested.
    """
    roster = clean_roster(roster_responses)
    logins = (
        listed.where(F.col("username").isNotNull())
        .select("username")
        .distinct()
        .join(roster.select("username"), "username", "left_anti")
        .select(F.col("username").alias("login"), loose_login("username").alias("_key"))
    )
    rows = roster.select(
        F.col("username").alias("roster_username"), "fullname", "email"
    ).distinct().withColumn("_rkey", loose_login("roster_username"))
    return (
        logins.join(rows, logins["_key"] == rows["_rkey"], "inner")
        .where(F.col("login") != F.col("roster_username"))
        .select("login", "roster_username", "fullname", "email")
    )


def identity_clusters(raw_posts: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Group logins linked by a shared user id or a shared roster email.

    Nodes are typed (``L:`` login, ``U:`` user id, ``E:`` email) so values of
    different kinds never merge by accident. Each login gets the smallest
    login of its component and the number of logins in it.
    """
    post_edges = (
        raw_posts.select(F.col("user.login").alias("login"), F.col("user.id").alias("uid"))
        .where(F.col("login").isNotNull() & F.col("uid").isNotNull())
        .distinct()
        .select(
            F.concat(F.lit("L:"), "login").alias("src"),
            F.concat(F.lit("U:"), F.col("uid").cast("string")).alias("dst"),
        )
    )
    roster = clean_roster(roster_responses)
    mail_edges = (
        roster.select("username", email_key("email").alias("mail"))
        .where(F.col("mail").isNotNull())
        .distinct()
        .select(
            F.concat(F.lit("L:"), "username").alias("src"),
            F.concat(F.lit("E:"), "mail").alias("dst"),
        )
    )
    comps = connected_components(post_edges.unionByName(mail_edges))
    logins = comps.where(F.col("node").startswith("L:")).select(
        F.expr("substring(node, 3)").alias("login"), "component"
    )
    per_comp = logins.groupBy("component").agg(
        F.min("login").alias("cluster"), F.count(F.lit(1)).cast("bigint").alias("n_logins")
    )
    return logins.join(per_comp, "component").select("login", "cluster", "n_logins")


def renamed_logins(posts: DataFrame) -> DataFrame:
    """User ids seen under two or more logins, with each login's time range."""
    per_login = (
        posts.where(F.col("userid").isNotNull() & F.col("username").isNotNull())
        .groupBy("userid", "username")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_posts"),
            F.min("post_ts").alias("first_seen"),
            F.max("post_ts").alias("last_seen"),
        )
    )
    logins_per_id = per_login.groupBy("userid").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_login.join(logins_per_id.where("_n >= 2"), "userid", "left_semi")
        .select("userid", "username", "n_posts", "first_seen", "last_seen")
    )


def top_posters(listed: DataFrame, k: int) -> DataFrame:
    """The ``k`` logins with most posts; ties broken by the smaller login.

    A top-k (each task keeps its best k, then one merge), not a global sort.
    """
    counts = (
        listed.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
    )
    top = counts.orderBy(F.col("n_posts").desc(), F.col("username").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_posts").desc(), F.col("username").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "username", "n_posts")


def distinct_posters(raw_posts: DataFrame) -> DataFrame:
    """Estimated distinct posting logins per topic (HLL sketch; case matters)."""
    return raw_posts.groupBy("topic").agg(
        approx_distinct(F.col("user.login")).alias("posters")
    )


def body_length_quantiles(listed: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of body length per listed topic.

    ``listed`` has the length (Unicode code points) in place of the body; null
    bodies are left out.
    """
    lengths = listed.where(F.col("body").isNotNull()).select("topic", F.col("body").alias("len"))
    stats = lengths.groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        approx_quantiles("len", [0.5, 0.9]).alias("q"),
    )
    return stats.select(
        "topic",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def posts_per_week(listed: DataFrame) -> DataFrame:
    """Per listed topic and week (Monday start): dated current posts, logins
    posting there for the first time that week, and whether the week starts
    after the topic's cutoff. Undated posts are left out."""
    dated = listed.where(F.col("date").isNotNull()).select(
        "topic", "username", "cutoff", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    )
    posts = dated.groupBy("topic", "week_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"), F.max("cutoff").alias("cutoff")
    )
    first_weeks = (
        dated.where(F.col("username").isNotNull())
        .groupBy("topic", "username")
        .agg(F.min("week_start").alias("week_start"))
        .groupBy("topic", "week_start")
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_posters"))
    )
    out = posts.join(first_weeks, ["topic", "week_start"], "left")
    return out.select(
        "topic",
        "week_start",
        "posts",
        F.coalesce("new_posters", F.lit(0)).cast("bigint").alias("new_posters"),
        "cutoff",
        F.coalesce(F.col("week_start") > F.col("cutoff"), F.lit(False)).alias("after_cutoff"),
    )


__all__ = [
    "body_length_quantiles",
    "chronological",
    "count_over",
    "distinct_posters",
    "identity_clusters",
    "late_arrivals",
    "late_post_audit",
    "login_candidates",
    "missing_posts",
    "posts_per_week",
    "on_time",
    "renamed_logins",
    "roster_coverage",
    "top_posters",
]
