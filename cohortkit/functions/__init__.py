"""Column expressions: dates, text cleaning, labels, addresses."""

from cohortkit.functions.dates import post_date, post_time, slot_date, utc_time
from cohortkit.functions.text import (
    clean_field,
    fill_template,
    folder_label,
    grader_for,
    loose_login,
    schedule_line,
    split_tokens,
    submission_url,
)

__all__ = [
    "clean_field",
    "fill_template",
    "folder_label",
    "grader_for",
    "loose_login",
    "post_date",
    "post_time",
    "schedule_line",
    "slot_date",
    "split_tokens",
    "submission_url",
    "utc_time",
]
