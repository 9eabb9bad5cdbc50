"""Grading-day plans against a step-by-step simulation of the folder moves."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import submissions


def simulate(entries: dict[str, bool], rows: list[tuple]) -> tuple[dict[int, str], dict[str, bool]]:
    """Apply worklist rows one by one, as the folder script would."""
    names = dict(entries)
    status = {}
    for row_key, handle, label in rows:
        if handle is None or handle not in names:
            status[row_key] = "missing"
        elif label is None or label in names:
            status[row_key] = "conflict"
        else:
            names[label] = names.pop(handle)
            status[row_key] = "rename"
    return status, names


def test_rename_plan_with_chained_names(spark):
    # Made-up sheet: row 2's handle is row 1's label, row 5's label is taken
    # only after row 4 runs, and row 6 repeats a handle already moved.
    entries = {"ann": True, "bob": True, "1__c": False, "eve": True, "4__d": True, "zed": True}
    rows = [
        (1, "ann", "1__a"),
        (2, "1__a", "2__b"),
        (3, "bob", "1__c"),
        (4, "4__d", "9__q"),
        (5, "eve", "4__d"),
        (6, "ann", "6__a"),
        (7, None, "7__x"),
        (8, "zed", None),
    ]
    work = spark.createDataFrame(
        [(1, rk, h, lab) for rk, h, lab in rows], "assignment int, row_key long, handle string, label string"
    )
    listing = spark.createDataFrame(
        [(1, n, d) for n, d in entries.items()], "assignment int, name string, is_dir boolean"
    )
    plan = submissions.rename_plans(work, listing)
    got = {r["row_key"]: r["status"] for r in plan.collect()}
    want, final = simulate(entries, rows)
    assert got == want
    purge = {r["name"] for r in submissions.purge_plans(listing, plan).collect()}
    assert purge == {n for n, is_dir in final.items() if is_dir and not n[:1].isdigit()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rename_plans_match_simulation_for_every_assignment(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = jobs.Tables(spark, root)
    odd, even = submissions.graders(t.gradesheet)
    by_assignment = submissions.rotation(t.listing, odd, even)
    work = submissions.worklists(submissions.labelled_gradesheet(t.gradesheet), by_assignment)
    plans = submissions.rename_plans(work, t.listing).toPandas()
    work_pd = work.toPandas()
    listing = pd.read_parquet(f"{root}/folder_listing.parquet")
    for a, rows in work_pd.groupby("assignment"):
        entries = {n: bool(d) for n, d in listing[listing.assignment == a][["name", "is_dir"]].itertuples(index=False)}
        ordered = rows.sort_values("row_key")
        seq = [
            (int(r.row_key), None if pd.isna(r.handle) else r.handle, None if pd.isna(r.label) else r.label)
            for r in ordered.itertuples(index=False)
        ]
        want, final = simulate(entries, seq)
        got = dict(zip(plans[plans.assignment == a].row_key.astype(int), plans[plans.assignment == a].status))
        assert got == want, a
        purge = {r["name"] for r in submissions.purge_plans(t.listing, spark.createDataFrame(plans)).where(F.col("assignment") == int(a)).collect()}
        assert purge == {n for n, d in final.items() if d and not n[:1].isdigit()}, a


def test_grader_load_law_and_housekeeping(spark, data_dir):
    root = f"{data_dir}/odd"
    load = jobs.grader_load(spark, root).collect()
    assert load
    for r in load:
        assert r["n_work"] == r["n_rename"] + r["n_conflict"] + r["n_missing"]
    plan = jobs.rename_plan(spark, root).collect()
    purge = jobs.purge_plan(spark, root).collect()
    actions = jobs.submission_housekeeping(spark, root).collect()
    assert len(actions) == len(plan) + len(purge)
    assert {a["action"] for a in actions} <= {"rename", "conflict", "missing", "delete"}
    one = [r for r in load if r["assignment"] == 1][0]
    assert one["n_work"] == len(plan)
    assert one["n_rename"] == sum(1 for p in plan if p["status"] == "rename")
