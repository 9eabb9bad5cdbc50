"""Dates and times parsed from text, independent of the session time zone.

Post times arrive as text ``yyyy-MM-ddTHH:mm:ssZ``. They are parsed field by
field into ``TIMESTAMP_NTZ`` holding the UTC wall clock: going through a zoned
timestamp would shift times that fall into a daylight-saving gap of the
session zone. Malformed or impossible values become null rather than failing
the job (ANSI mode is on in Spark 4).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of a post time; seconds stop at 59 so that no leap
# second rolls over into the next minute. ``\z`` is the very end of the text;
# ``$`` would also match before a final newline.
UTC_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _int_at(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def utc_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` with a real date and time, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(UTC_TIME_SHAPE) & (F.substring(c, 1, 4) != "0000"),
        F.try_make_timestamp_ntz(
            _int_at(c, 1, 4),
            _int_at(c, 6, 2),
            _int_at(c, 9, 2),
            _int_at(c, 12, 2),
            _int_at(c, 15, 2),
            _int_at(c, 18, 2),
        ),
    )


def post_time(created_at: Column | str = "created_at") -> Column:
    """The post's creation time, or null when the text is malformed."""
    return utc_time(created_at)


def post_date(created_at: Column | str = "created_at") -> Column:
    """The calendar date written in the first ten characters, else null.

    Takes the text's own date with no zone conversion, so a post written at
    23:30 UTC keeps its UTC day whatever the session time zone is.
    """
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(DATE_SHAPE) & (F.substring(head, 1, 4) != "0000"), F.try_to_date(head, "yyyy-MM-dd"))


def slot_date(text: Column | str = "slot_date") -> Column:
    """A slot date written ``MM-dd-yyyy``; null when it is not a real date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(c, "MM-dd-yyyy")
    )
