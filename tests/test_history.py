"""Post history, late rewrites and repaired logins on worked cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cohortkit import jobs
from cohortkit.plans import allocation, handles, history, participation, posts
from cohortkit.sources.tables import GRADESHEET_SCHEMA, LISTING_SCHEMA, MEMBERS_SCHEMA, POSTS_SCHEMA, ROSTER_SCHEMA, SLOTS_SCHEMA, TOPICS_SCHEMA


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day)


def landed(post_id, fetched, updated, body, login="ann", title="t"):
    return post_id, "a_b", (login, 1), title, body, "2024-05-01T10:00:00Z", f"2024-05-{updated:02}T10:00:00Z", at(fetched)


def test_history_has_the_time_in_which_each_version_was_current(spark):
    rows = [
        landed(1, 1, 1, "a"), landed(1, 2, 1, "a"), landed(1, 3, 3, "b"), landed(1, 3, 3, "b"),
        landed(1, 4, 2, "old news"),  # landed after a newer version
        landed(1, 5, 3, "a"), landed(1, 6, 3, "b"),  # the same update time: the later fetch counts
        landed(2, 1, 1, None),
    ]
    got = history.post_history(spark.createDataFrame(rows, POSTS_SCHEMA)).orderBy("post_id", "valid_from").collect()
    assert [(r.post_id, r.valid_from, r.valid_to, r.body) for r in got] == [
        (1, at(1), at(3), "a"), (1, at(3), at(5), "b"), (1, at(5), at(6), "a"), (1, at(6), None, "b"), (2, at(1), None, None),
    ]


def test_added_rows_give_the_history_of_all_rows(spark, data_dir):
    raw = jobs.Tables(spark, f"{data_dir}/odd").posts
    new = raw.where("post_id % 3 = 0 and day(fetched_at) % 2 = 0")
    rest = raw.where("not (post_id % 3 = 0 and day(fetched_at) % 2 = 0)")
    assert not new.isEmpty()
    extended = history.extended_history(history.post_history(rest), raw, new)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(extended) == rows(history.post_history(raw))


def test_text_written_after_the_deadline(spark):
    rows = [
        landed(1, 1, 1, "placeholder"), landed(1, 9, 9, "an answer"),
        landed(2, 1, 1, "same", "bob"), landed(2, 9, 9, "same", "bob"),  # touched, not changed
        landed(3, 9, 9, "new", "cy"),  # no version from before the deadline
        landed(4, 1, 1, "x", "dee"), landed(4, 3, 3, "y", "dee"),  # edited in time
        landed(5, 1, 1, None, "eve"), landed(5, 9, 9, "", "eve"),
    ]
    raw = spark.createDataFrame(rows, POSTS_SCHEMA)
    topics = spark.createDataFrame([("a_b", "A B", "talk", dt.date(2024, 5, 5))], TOPICS_SCHEMA)
    got = history.late_rewrites(participation.listed_posts(posts.with_body_digests(raw), topics), raw).collect()
    assert {(r.post_id, r.change, r.body_then, r.body_now) for r in got} == {
        (1, "rewritten", "placeholder", "an answer"), (3, "unseen", None, "new"), (5, "rewritten", None, ""),
    }


def test_logins_are_repaired_only_where_it_is_clear(spark):
    sheet = spark.createDataFrame(
        [
            (1, "Ann Lee", "ann", "T"), (2, "Bo Ray", " @Bo-R ", "T"), (3, "Cy Fox", "typo", "T"), (4, "Dee Kim", "nobody", "T"),
            (5, "Eve Poe", "EVE", "T"), (6, "Eve  M Poe", "eve ", "T"), (7, None, None, "T"),
        ],
        GRADESHEET_SCHEMA,
    )
    answers = spark.createDataFrame([("https://x.example/CyFox", "Fox, Cy M", "c@x", None)] * 2 + [("NA", "Kim, Dee", "d@x", None)], ROSTER_SCHEMA)
    seen = spark.createDataFrame([landed(i, 1, 1, "x", login) for i, login in enumerate(["ann", "bo-r", "eve"])], POSTS_SCHEMA)
    folders = spark.createDataFrame([(1, "cyfox", True, None, None), (1, "nobody", False, 1, None)], LISTING_SCHEMA)
    got = handles.repaired_handles(sheet, answers, seen, folders).orderBy("row_key").collect()
    assert [(r.new_handle, r.status) for r in got] == [
        ("ann", "kept"), ("bo-r", "repaired"), ("cyfox", "repaired"), ("nobody", "open"), ("EVE", "unsure"), ("eve ", "unsure"), (None, "open"),
    ]


def test_newcomers_take_the_emptiest_slots_and_nobody_moves(spark):
    slots = spark.createDataFrame([(c, i, f"05-0{i + 1}-2024") for c in "ABC" for i in range(3)], SLOTS_SCHEMA)
    old = spark.createDataFrame([(i, "A", f"m{i}") for i in range(7)] + [(50 + i, "B", "b") for i in range(18)], MEMBERS_SCHEMA)
    saved = allocation.schedule(old, slots, seed=None)
    assert allocation.fit_newcomers(saved, old, slots)[0].drop("joined").exceptAll(saved.select("course", "member_id", "name", "slot_idx", "slot_date")).isEmpty()
    gone = old.where("member_id not in (0, 3)")  # both had the last slot, which keeps one member
    new = [(20 + i, "A", "new") for i in range(4)] + [(90 + i, "B", "b") for i in range(3)] + [(99, "C", "c")]
    schedule, rejected = allocation.fit_newcomers(saved, gone.unionByName(spark.createDataFrame(new, MEMBERS_SCHEMA)), slots)
    placed = {r.member_id: r.slot_idx for r in schedule.where("joined").collect()}
    assert placed == {20: 2, 21: 2, 22: 1, 23: 0}
    stayed = {(r.member_id, r.slot_idx) for r in schedule.where("not joined").collect()}
    assert stayed == {(r.member_id, r.slot_idx) for r in saved.where("course = 'A' and member_id not in (0, 3)").collect()}
    assert {(r.course, r.newcomers, r.reason) for r in rejected.collect()} == {("B", 3, "more than 6 members per slot"), ("C", 1, "no saved schedule")}
