"""Column expressions, on small made-up rows that include odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.functions import (
    clean_field,
    fill_template,
    folder_label,
    grader_for,
    loose_login,
    post_date,
    post_time,
    schedule_line,
    slot_date,
    split_tokens,
    submission_url,
)


def test_post_time_and_date_ignore_session_zone(spark):
    rows = [
        ("2018-01-12T03:00:00Z",),
        ("2018-03-11T02:30:00Z",),  # inside the US spring-forward gap
        ("2018-02-30T03:00:00Z",),  # impossible date
        ("2018-03-04 10:11:12",),  # space instead of T: no time, but a date
        ("2018-01-12T24:00:00Z",),
        ("2018-01-12T23:59:60Z",),
        ("n/a",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "c string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = [tuple(r) for r in df.select(post_time("c"), post_date("c")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        (dt.datetime(2018, 1, 12, 3, 0), dt.date(2018, 1, 12)),
        (dt.datetime(2018, 3, 11, 2, 30), dt.date(2018, 3, 11)),
        (None, None),
        (None, dt.date(2018, 3, 4)),
        (None, dt.date(2018, 1, 12)),
        (None, dt.date(2018, 1, 12)),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_clean_field(spark):
    df = spark.createDataFrame([(" ann ",), ("\tNA\n",), ("",), ("NA",), ("na",), (None,), ("@Ann",)], "c string")
    assert [r[0] for r in df.select(clean_field("c")).collect()] == ["ann", None, None, None, "na", None, "@Ann"]


def test_fill_template_first_match_only(spark):
    df = spark.createDataFrame([("a_b",), (None,)], "t string")
    got = [r[0] for r in df.select(fill_template("x/NAME/y/NAME", "NAME", F.col("t"))).collect()]
    assert got == ["x/a_b/y/NAME", None]
    same = df.select(fill_template("no token here", "NAME", F.col("t"))).collect()
    assert [r[0] for r in same] == ["no token here", "no token here"]
    col_tpl = df.select(fill_template(F.lit("NAMEzNAME"), F.lit("NAME"), F.col("t"))).collect()
    assert col_tpl[0][0] == "a_bzNAME"


def test_folder_label_and_url(spark):
    df = spark.createDataFrame([(0, "Ann  Lee ", "ann"), (9, "Émile\tO'Neil", None), (3, None, "x")], "i long, n string, h string")
    got = df.select(folder_label("i", "n"), submission_url("https://h", "h", F.lit("hw01"))).collect()
    assert [tuple(r) for r in got] == [
        ("1__ann__lee_", "https://h/ann/hw01"),
        ("10__émile\to'neil", None),
        (None, "https://h/x/hw01"),
    ]


def test_grader_parity_is_mathematical(spark):
    df = spark.createDataFrame([(1,), (2,), (-1,), (-2,), (0,), (None,)], "a int")
    got = [r[0] for r in df.select(grader_for("a", "odd", "even")).collect()]
    assert got == ["odd", "even", "odd", "even", "even", None]


def test_split_tokens(spark):
    df = spark.createDataFrame([("  a\tb\r\n c  a ",), ("",), ("x",)], "h string")
    got = [r[0] for r in df.select(split_tokens("h")).collect()]
    assert got == [["a", "b", "c", "a"], [], ["x"]]


def test_loose_login(spark):
    df = spark.createDataFrame([(" @Ann ",), ("https://github.com/Ann",), ("ANN",), ("a/b/",)], "c string")
    assert [r[0] for r in df.select(loose_login("c")).collect()] == ["ann", "ann", "ann", ""]


def test_slot_date_and_line(spark):
    df = spark.createDataFrame([("03-17-2020", "Ann"), ("02-30-2020", "B"), ("3-7-2020", None)], "d string, n string")
    got = df.select(slot_date("d").alias("d"), "n").select("d", schedule_line("d", "n")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2020, 3, 17), "03-17-2020 : Ann"),
        (None, None),
        (None, None),
    ]


def test_a_time_followed_by_a_newline_is_malformed(spark):
    from cohortkit.functions.dates import utc_time

    got = spark.createDataFrame([("2018-01-12T03:00:00Z",), ("2018-01-12T03:00:00Z\n",)], "t string").select(utc_time("t")).collect()
    assert got[0][0] is not None and got[1][0] is None
