"""The roster survey: cleaning, handles with and without names, email keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_field, trim_white


def clean_roster(responses: DataFrame) -> DataFrame:
    """Trim login and name; empty or ``NA`` becomes null; drop null logins.

    Case is kept: ``Ann`` and ``ann`` are different handles. Repeats stay.
    Columns: username, fullname, email, submitted_at.
    """
    return responses.select(
        clean_field("username").alias("username"),
        clean_field("fullname").alias("fullname"),
        "email",
        "submitted_at",
    ).where(F.col("username").isNotNull())


def roster_table(responses: DataFrame) -> DataFrame:
    """Distinct (username, fullname, email) of the cleaned roster."""
    return clean_roster(responses).select("username", "fullname", "email").distinct()


def named_roster(responses: DataFrame) -> DataFrame:
    """Roster rows that carry a name, as (fullname, username, email)."""
    return (
        clean_roster(responses)
        .where(F.col("fullname").isNotNull())
        .select("fullname", "username", "email")
    )


def roster_handles(responses: DataFrame) -> DataFrame:
    """Distinct cleaned handles, whether or not a name was given."""
    return clean_roster(responses).select("username").distinct()


def named_handles(responses: DataFrame) -> DataFrame:
    """Distinct cleaned handles that have a name on at least one response."""
    return named_roster(responses).select("username").distinct()


def complete_responses(responses: DataFrame) -> DataFrame:
    """Responses whose cleaned handle and name are both present; repeats kept."""
    return responses.select(
        clean_field("username").alias("username"),
        clean_field("fullname").alias("fullname"),
        "email",
        "submitted_at",
    ).where(F.col("username").isNotNull() & F.col("fullname").isNotNull())


def email_key(email_col: str = "email"):
    """Lower-cased, trimmed email used to link logins of one person."""
    return F.lower(trim_white(email_col))
