"""Schedules: balance and placement laws, checks and the capacity rule."""

from __future__ import annotations

from collections import Counter

import pytest

from cohortkit import jobs
from cohortkit.plans import allocation


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schedule_laws(spark, data_dir, folder):
    t = jobs.Tables(spark, f"{data_dir}/{folder}")
    load = {r["course"]: r for r in allocation.slot_load(t.members, t.slots).collect()}
    sched = allocation.schedule(t.members, t.slots).collect()
    members = {r["member_id"]: r["course"] for r in t.members.collect()}
    seen = Counter(r["member_id"] for r in sched)
    assert all(v == 1 for v in seen.values())
    accepted = {c for c, r in load.items() if r["n_slots"] > 0 and r["ratio"] <= 6}
    assert set(seen) == {m for m, c in members.items() if c in accepted}
    for c in accepted:
        n, k = load[c]["n_members"], load[c]["n_slots"]
        rows = [r for r in sched if r["course"] == c]
        for s in range(k):
            seats = sorted(r["seat"] for r in rows if r["slot_idx"] == s)
            size = n // k + (1 if k - 1 - s < n % k else 0)
            assert seats == list(range(size)), (c, s)
            assert all(r["slot_date"] is not None for r in rows)


def test_capacity_uses_the_floor(spark):
    # Made-up course: 20 members in 3 slots pass a limit of 6; 21 in 3 do not.
    members = [(i, "A", f"m{i}") for i in range(20)] + [(100 + i, "B", None) for i in range(21)]
    slots = [(c, i, f"03-1{i}-2020") for c in "AB" for i in range(3)] + [("C", 0, "01-01-2020")]
    m = spark.createDataFrame(members, "member_id long, course string, name string")
    s = spark.createDataFrame(slots, "course string, slot_idx int, slot_date string")
    sched, rejected, warned = allocation.check_and_schedule(m, s)
    assert {r["course"] for r in sched.collect()} == {"A"}
    assert {r["course"]: r["reason"] for r in rejected.collect()} == {"B": "more than 6 members per slot"}
    assert warned.count() == 1  # course C: no members, ratio 0
    lines = allocation.schedule_lines(allocation.schedule(m, s, seed=None)).collect()
    assert all(" : " in r["line"] for r in lines)


def test_schedule_text_round_trip(spark, data_dir):
    got = jobs.sink_schedule_text(spark, f"{data_dir}/odd").collect()
    sched = jobs.replay_schedule(spark, f"{data_dir}/odd").collect()
    assert len(got) == len(sched)
    by_course = Counter(r["course"] for r in got)
    assert by_course == Counter(r["course"] for r in sched)


def test_every_rejected_course_is_written_with_its_reason(spark):
    members = spark.createDataFrame([(i, f"DEPT_{i:05d}", "Ann") for i in range(30)], "member_id bigint, course string, name string")
    slots = spark.createDataFrame([], "course string, slot_idx int, slot_date string")
    _, rejected, warned = allocation.check_and_schedule(members, slots)
    assert {(r["course"], r["reason"]) for r in rejected.collect()} == {(f"DEPT_{i:05d}", "no slots") for i in range(30)}
    assert warned.isEmpty()
