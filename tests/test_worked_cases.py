"""Small made-up cases whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import allocation, corrections, participation, posts, records

POSTS = [
    ("t1", "ann", 1, "q1", "b", "2018-01-10T09:00:00Z"),
    ("t1", "ann", 1, "q1", "b", "2018-01-10T09:00:00Z"),
    ("t1", "ann", 1, "q2", "b", "2018-01-11T10:00:00Z"),
    ("t2", "ann", 1, "q3", "b", "2018-01-18T23:59:59Z"),
    ("t1", "bob", 2, "q4", "b", "2018-01-12T00:00:00Z"),
    ("t1", "cat", 3, "q5", "b", "2018-01-10T12:00:00Z"),
    ("t2", "cat", 3, "q5", "b", "2018-01-10T12:00:00Z"),
    ("t1", "Dan", 4, "q6", None, "2018-01-11T08:00:00Z"),
    ("t2", "eve", 5, "q7", "b", "2018-01-17T08:00:00Z"),
]
ROSTER = [("ann", "Ames, Ann"), ("bob", "Bell, Bob"), ("cat", "Cole, Cat"), ("dan", "Dorn, Dan"), ("eve", None), (None, "Fry, Fay")]


@pytest.fixture(scope="module")
def topics(spark):
    return spark.createDataFrame([("t1", dt.date(2018, 1, 11)), ("t2", dt.date(2018, 1, 18))], "topic string, cutoff date")


def landed(spark, rows):
    """Posts of (post_id, topic, login, id, title, body, created_at, fetched_at)."""
    columns = "post_id long, topic string, login string, id long, title string, body string, created_at string, fetched string"
    return spark.createDataFrame(rows, columns).select(
        "post_id", "topic", F.struct("login", "id").alias("user"), "title", "body", "created_at",
        F.col("fetched").alias("updated_at"), F.col("fetched").cast("timestamp_ntz").alias("fetched_at"),
    )


def test_reports(spark, topics):
    raw = landed(spark, [(i, *row, "2018-02-01 00:00:00") for i, row in enumerate(POSTS)])
    roster = spark.createDataFrame([(u, n, None, None) for u, n in ROSTER], "username string, fullname string, email string, submitted_at timestamp_ntz")
    listed = participation.listed_posts(raw, topics)
    report = lambda variant: [(r.username, r.total_count) for r in participation.roster_report(listed, roster, variant).collect()]
    assert report("dated") == [("ann", 2), ("cat", 2), ("bob", None), ("dan", None)]
    assert report("single") == [("ann", 2), ("cat", 2), ("bob", 1), ("dan", None)]
    assert report("all") == [("ann", 3), ("cat", 2), ("bob", 1), ("dan", None)]
    assert [(r.username, r.total_count) for r in participation.unlisted_report(listed, roster).collect()] == [("Dan", 1)]
    daily = {r.date.isoformat(): r.daily_count for r in participation.daily_contributions(listed).collect()}
    assert daily == {"2018-01-10": 2, "2018-01-11": 1, "2018-01-17": 1, "2018-01-18": 1}


def test_schedule_in_a_saved_order(spark):
    order = [13, 11, 14, 7, 15, 12, 8, 3, 10, 16, 0, 4, 6, 1, 9, 2, 5]
    members = spark.createDataFrame([(i, "DEPT_10001", f"m{i}") for i in range(17)], "member_id long, course string, name string")
    slots = spark.createDataFrame([("DEPT_10001", i, d) for i, d in enumerate(["11-22-2016", "11-29-2016", "12-01-2016"])], "course string, slot_idx int, slot_date string")
    saved = allocation.schedule(members, slots, order_by=[F.array_position(F.array(*map(F.lit, order)), F.col("member_id").cast("int"))])
    by_slot = lambda rows: [[r.member_id for r in rows.where(F.col("slot_idx") == i).orderBy("seat").collect()] for i in range(3)]
    assert by_slot(saved) == [[14, 12, 10, 4, 9], [11, 15, 3, 0, 1, 5], [13, 7, 8, 16, 6, 2]]
    # With no date cancelled, the saved schedule comes back.
    again, rejected = allocation.reschedule(saved, slots, slots.select("course", "slot_idx").limit(0))
    assert by_slot(again) == by_slot(saved) and rejected.isEmpty()
    assert again.where("old_date != slot_date").isEmpty()
    # Two dates for 17 members are too few.
    again, rejected = allocation.reschedule(saved, slots, slots.where("slot_idx = 0").select("course", "slot_idx"))
    assert again.isEmpty() and [r.reason for r in rejected.collect()] == ["more than 6 members per slot"]


def test_cancelled_date_in_the_middle(spark):
    members = spark.createDataFrame([(i, "DEPT_10002", None) for i in range(5)], "member_id long, course string, name string")
    slots = spark.createDataFrame([("DEPT_10002", i, f"03-0{i + 1}-2020") for i in range(3)], "course string, slot_idx int, slot_date string")
    saved = allocation.schedule(members, slots, seed=None)
    again, _ = allocation.reschedule(saved, slots, slots.where("slot_idx = 1").select("course", "slot_idx"))
    assert sorted((r.member_id, r.slot_idx, r.seat) for r in again.collect()) == [(0, 2, 0), (1, 0, 0), (2, 2, 1), (3, 0, 1), (4, 2, 2)]


def test_credits_that_changed_after_printing(spark, topics):
    raw = landed(spark, [
        (1, "t1", "ann", 1, "a", "b", "2018-01-10T09:00:00Z", "2018-01-10 10:00:00"),  # stays
        (2, "t1", "bob", 2, "a", "b", "2018-01-10T09:00:00Z", "2018-01-12 00:00:00"),  # landed too late to be printed
        (3, "t1", "cat", 3, "a", "b", "2018-01-10T09:00:00Z", "2018-01-11 10:00:00"),  # moved to t2 afterwards
        (3, "t2", "cat", 3, "a", "b", "2018-01-10T09:00:00Z", "2018-01-20 10:00:00"),
        (4, "t1", None, 4, "a", "b", "2018-01-10T09:00:00Z", "2018-01-12 10:00:00"),
    ])
    got = {(r.topic, r.username, r.change) for r in corrections.report_corrections(raw.unionByName(raw), topics).collect()}
    assert got == {("t1", "bob", "gained"), ("t1", "cat", "lost"), ("t2", "cat", "gained")}


def test_owners_of_doomed_folders(spark):
    sheet = spark.createDataFrame(
        [(1, "ann", "Kim"), (2, "ann", "Lee"), (3, " @Bob ", "Kim"), (4, None, "Kim")], "row_key long, github_handle string, ta string"
    )
    graders = spark.createDataFrame([(1, "Lee"), (2, None)], "assignment int, grader string")
    purge = spark.createDataFrame([(a, n) for a in (1, 2) for n in ("ann", "BOB", ".git")], "assignment int, name string")
    got = {(r.assignment, r.name): (r.found, r.row_key, r.own) for r in records.purge_review(purge, sheet, graders).collect()}
    both = {"ann": ("exact", 1), "BOB": ("loose", 3), ".git": ("none", None)}
    assert got == {(a, n): (*both[n], (a, n) == (1, "ann")) for a in (1, 2) for n in both}


def test_purge_review_has_the_rows_of_every_purge_plan(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = jobs.purge_review(spark, root).select("assignment", "name").collect()
    for assignment in (1, 2):
        want = sorted(r.name for r in jobs.purge_plan(spark, root, assignment).collect())
        assert sorted(r.name for r in rows if r.assignment == assignment) == want


def test_only_undated_posts_send_bodies(spark, data_dir):
    t = jobs.Tables(spark, f"{data_dir}/odd")
    sent = posts.current_posts(posts.without_dated_bodies(t.posts)).where("body is not null")
    assert not sent.isEmpty() and sent.where("post_ts is not null").isEmpty()
