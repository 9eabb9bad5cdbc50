"""Repair gradesheet logins that match no account or folder.

A student's login is live if it has posted or has a submission folder. One that
isn't live may be mistyped in a way that a looser comparison sees through (case,
padding, a leading ``@``, a profile address), or the student's own answer to the
roster survey, found by name, may have the right one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_field, loose_login, trim_white

_BLANKS = r"[ \t\n\r\f\x0B]+"


def loose_key(login: str) -> Column:
    """The loose form of a login; null, ``NA`` and what has nothing left match nothing."""
    return F.nullif(F.when(clean_field(login).isNotNull(), loose_login(login)), F.lit(""))


def name_key(name: str) -> Column:
    """First and last word of a name in lower case, given names first; null without words."""
    full, comma = F.col(name), F.locate(",", name)
    turned = F.when(comma > 0, F.concat(F.substring(full, comma + 1, F.length(full)), F.lit(" "), F.substring(full, F.lit(1), comma - 1))).otherwise(full)
    words = F.split(trim_white(turned), _BLANKS)
    return F.when(F.element_at(words, 1) != "", F.lower(F.concat_ws(" ", F.element_at(words, 1), F.element_at(words, -1))))


def repaired_handles(gradesheet: DataFrame, responses: DataFrame, posts: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per gradesheet row with ``new_handle`` and ``status``.

    * ``kept``: the login is live;
    * ``repaired``: exactly one live login that is nobody's on the sheet may be
      meant, and no other row may mean it;
    * ``unsure``: there are several, or others may mean the same;
    * ``open``: there is none.

    Only ``repaired`` rows get another login. Repeated survey answers change nothing.
    """
    live = (
        posts.select(F.col("user.login").alias("login")).where("login is not null")
        .unionByName(listing.where("is_dir").select(F.col("name").alias("login")))
        .distinct()
    )
    typed = gradesheet.select(F.col("github_handle").alias("login")).where("login is not null").distinct()
    spare = live.join(typed, "login", "left_anti").select("login", loose_key("login").alias("loose")).where("loose is not null")
    answers = responses.select(name_key("fullname").alias("name_key"), loose_key("username").alias("loose")).where("name_key is not null and loose is not null").distinct()
    by_name = gradesheet.select("row_key", name_key("full_name").alias("name_key")).join(answers, "name_key").select("row_key", "loose")
    keys = gradesheet.select("row_key", loose_key("github_handle").alias("loose")).where("loose is not null").unionByName(by_name)
    pairs = keys.join(spare, "loose").select("row_key", "login").distinct()
    wanted = pairs.groupBy("login").agg(F.count(F.lit(1)).alias("rows"))
    found = pairs.join(wanted, "login").groupBy("row_key").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("login").alias("candidate"), F.max("rows").alias("rows")
    )
    known = gradesheet.join(live.withColumnRenamed("login", "live"), F.col("github_handle") == F.col("live"), "left").join(found, "row_key", "left")
    status = (
        F.when(F.col("live").isNotNull(), "kept")
        .when((F.col("candidates") == 1) & (F.col("rows") == 1), "repaired")
        .when(F.col("candidates") >= 1, "unsure")
        .otherwise("open")
    )
    return known.withColumn("status", status).select(
        "row_key", "full_name", "github_handle",
        F.when(F.col("status") == "repaired", F.col("candidate")).otherwise(F.col("github_handle")).alias("new_handle"),
        "status",
    )
