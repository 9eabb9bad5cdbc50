"""Participation reports over forum posts.

Three report variants count, per roster member, a different unit of work on
the listed topics:

* ``dated``  — topics whose first post came on or before the topic's cutoff;
* ``single`` — topics posted on at all, ignoring cutoffs;
* ``all``    — distinct posts, ignoring cutoffs.

Counts are per login (``total_count``), then paired with each user id seen
under that login. The roster join keeps every named roster row; members with
no counted posts get null counts. Per roster row, dated <= single <= all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.plans.posts import (
    USER_KEY,
    current_posts,
    first_posts,
    first_posts_by_digest,
    on_listed_topics,
    on_time,
)
from cohortkit.plans.roster import named_roster, roster_handles

VARIANTS = ("dated", "single", "all")
REPORT_COLUMNS = ["fullname", "username", "userid", "email", "total_count"]


def listed_posts(raw_posts: DataFrame, topics: DataFrame, with_body: bool = True) -> DataFrame:
    """Current posts on listed topics, each with its topic's cutoff.

    ``with_body=False`` leaves post bodies out of the read and the shuffles.
    """
    return on_listed_topics(current_posts(raw_posts, with_body), topics)


# Whether each report variant needs post bodies, or their digests (first-post
# tie-break, or telling distinct posts apart).
VARIANT_NEEDS_BODY = {"dated": True, "single": False, "all": True}


def topic_first_posts(listed: DataFrame) -> DataFrame:
    """First post per (topic, username, userid) among listed current posts,
    with an ``on_time`` flag. A later on-time post never replaces a late
    first post."""
    return first_posts(listed).withColumn("on_time", on_time("date", "cutoff"))


# Columns that decide a first post, whether it is on time, and what the daily
# series compares.
FIRST_POST_COLUMNS = [*USER_KEY, "post_ts", "title", "body", "post_id", "created_at", "date", "cutoff"]


def dated_first_posts(listed: DataFrame, raw_posts: DataFrame | None = None) -> DataFrame:
    """First posts of listed current posts, reduced to the columns the dated
    report and the daily series need, with ``on_time``.

    Where ``listed`` holds digests in place of bodies, ``raw_posts`` has the bodies."""
    if raw_posts is None:
        return topic_first_posts(listed.select(*FIRST_POST_COLUMNS))
    firsts = first_posts_by_digest(listed.select(*FIRST_POST_COLUMNS), raw_posts)
    return firsts.withColumn("on_time", on_time("date", "cutoff"))


def counted_units(listed: DataFrame, variant: str, firsts: DataFrame | None = None) -> DataFrame:
    """The rows a report variant counts, one per counted unit.

    ``firsts`` may pass precomputed :func:`dated_first_posts` of ``listed``.
    """
    if variant == "dated":
        firsts = dated_first_posts(listed) if firsts is None else firsts
        return firsts.where("on_time").select(*USER_KEY)
    if variant == "single":
        return listed.select(*USER_KEY).distinct()
    if variant == "all":
        return listed.select(*USER_KEY, "title", "body", "created_at").distinct()
    raise ValueError(f"unknown report variant {variant!r}")


def login_activity(units: DataFrame) -> DataFrame:
    """Distinct (username, userid, total_count): total_count counts the
    login's units over all its user ids. Null logins form one group."""
    per_id = units.groupBy("username", "userid").agg(F.count(F.lit(1)).alias("n"))
    by_login = Window.partitionBy("username")
    return per_id.select(
        "username", "userid", F.sum("n").over(by_login).cast("bigint").alias("total_count")
    )


def login_totals(units: DataFrame) -> DataFrame:
    """(username, total_count) per login; null logins form one group."""
    return units.groupBy("username").agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))


def report_order(df: DataFrame) -> DataFrame:
    """Print order: count descending, then fullname, username, userid; nulls last."""
    return df.orderBy(
        F.col("total_count").desc_nulls_last(),
        F.col("fullname").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("userid").asc_nulls_last(),
    )


def roster_report(
    listed: DataFrame, roster_responses: DataFrame, variant: str, firsts: DataFrame | None = None
) -> DataFrame:
    """Per named roster row, its login's count under one variant.

    One row per distinct (fullname, username, email, userid, total_count),
    in print order.
    """
    activity = login_activity(counted_units(listed, variant, firsts))
    joined = named_roster(roster_responses).join(activity, "username", "left")
    return report_order(joined.select(*REPORT_COLUMNS).distinct())


def unlisted_report(listed: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Counts, ignoring cutoffs, for logins that are not roster handles.

    A handle counts as listed even without a name; a null login is never
    listed. Ordered by count descending.
    """
    activity = login_activity(counted_units(listed, "single"))
    unlisted = activity.join(roster_handles(roster_responses), "username", "left_anti")
    return unlisted.orderBy(
        F.col("total_count").desc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("userid").asc_nulls_last(),
    )


def topic_posts(listed: DataFrame) -> DataFrame:
    """Per listed topic, each user's first post, kept when on time."""
    return (
        topic_first_posts(listed)
        .where("on_time")
        .select(*USER_KEY, "post_id", "title", "body", "created_at", "date", "cutoff")
    )


def participation(listed: DataFrame) -> DataFrame:
    """Pooled first posts (no cutoff) with the login's total count.

    The topic is dropped and rows are made distinct, so equal first posts on
    two topics are one row that still counts twice.
    """
    firsts = first_posts(listed)
    totals = login_totals(firsts).withColumnRenamed("username", "_login")
    pooled = firsts.select("username", "userid", "title", "body", "created_at", "date").distinct()
    return pooled.join(
        totals, pooled["username"].eqNullSafe(totals["_login"]), "inner"
    ).select("username", "userid", "title", "body", "created_at", "date", "total_count")


def daily_contributions(listed: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """On-time first posts per calendar day, roster or not.

    Equal posts (same login, id, title, body and time) on two topics count
    once. Days without posts and undated posts are absent.
    """
    firsts = dated_first_posts(listed) if firsts is None else firsts
    counted = (
        firsts.where("on_time")
        .select("username", "userid", "title", "body", "created_at", "date")
        .distinct()
        .where(F.col("date").isNotNull())
    )
    return counted.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("daily_count"))


def full_roster_match(listed: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Full outer match of participation rows and cleaned roster rows on login."""
    from cohortkit.plans.roster import clean_roster

    activity = login_activity(counted_units(listed, "single"))
    roster = clean_roster(roster_responses).select(
        F.col("username").alias("_r_username"), "fullname", "email"
    )
    joined = activity.join(roster, activity["username"] == roster["_r_username"], "full")
    return joined.select(
        F.coalesce("username", "_r_username").alias("username"),
        "userid",
        "total_count",
        "fullname",
        "email",
    )


def unlisted_posts(listed: DataFrame, roster_responses: DataFrame) -> DataFrame:
    """Listed current posts whose login is not exactly a roster handle."""
    return listed.join(roster_handles(roster_responses), "username", "left_anti").select(
        "post_id", "topic", "username", "userid"
    )


def variants_compare(listed: DataFrame, roster_responses: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Per named roster row, its dated, single and all counts side by side."""
    out = named_roster(roster_responses).distinct()
    for variant in VARIANTS:
        totals = login_totals(counted_units(listed, variant, firsts)).withColumnRenamed(
            "total_count", variant
        )
        out = out.join(totals, "username", "left")
    return out.select(
        "fullname",
        "username",
        "email",
        *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in VARIANTS],
    )


def report_run(
    listed: DataFrame, roster_responses: DataFrame, firsts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """All reports of one reporting run, keyed by report name.

    Pass ``firsts`` (persisted :func:`dated_first_posts`) to compute first
    posts once for the dated report and the daily series.
    """
    out = {v: roster_report(listed, roster_responses, v, firsts) for v in VARIANTS}
    out["unlisted"] = unlisted_report(listed, roster_responses)
    out["daily"] = daily_contributions(listed, firsts)
    return out


def stacked_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The three roster reports and the unlisted report as one table."""
    parts = [
        reports[v].select(F.lit(v).alias("report"), *REPORT_COLUMNS) for v in VARIANTS
    ]
    parts.append(
        reports["unlisted"].select(
            F.lit("unlisted").alias("report"),
            F.lit(None).cast("string").alias("fullname"),
            "username",
            "userid",
            F.lit(None).cast("string").alias("email"),
            "total_count",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", "fullname", "username", "userid", "email", "total_count")
