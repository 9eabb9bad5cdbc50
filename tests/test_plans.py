"""Physical plans: no Python UDFs, and nothing full-size in a single partition."""

from __future__ import annotations

import pytest

from cohortkit import jobs
from cohortkit.plans import participation, reference_sql

ALIASES = {"participation": "participation_pooled"}
NAMES = sorted(reference_sql.QUERIES) + [
    "identity_clusters",
    "rename_plan",
    "purge_plan",
    "grader_load",
    "approx_body_length_quantiles",
    "approx_distinct_posters_per_topic",
]


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_dir, name):
    df = getattr(jobs, ALIASES.get(name, name))(spark, f"{data_dir}/sf0.001")
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in lines if "EvalPython" in line], "row-at-a-time Python in the plan"
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            # Only the per-partition offset table of gap-free numbering (one
            # row per partition) may be gathered into one task.
            assert "HashAggregate(keys=[_ck_part" in below, below


def _single_report(spark, root):
    t = jobs.Tables(spark, root)
    listed = participation.listed_posts(t.posts, t.topics, participation.VARIANT_NEEDS_BODY["single"])
    return participation.roster_report(listed, t.roster, "single")


def _unlisted_report(spark, root):
    t = jobs.Tables(spark, root)
    listed = participation.listed_posts(t.posts, t.topics, participation.VARIANT_NEEDS_BODY["single"])
    return participation.unlisted_report(listed, t.roster)


COUNTING = {
    "single report": _single_report,
    "unlisted report": _unlisted_report,
    **{
        name: getattr(jobs, name)
        for name in [
            "join_full_roster",
            "join_anti_roster",
            "count_over_user",
            "count_over_date",
            "top_posters",
            "renamed_logins",
            "filter_cutoff",
            "posts_per_week",
        ]
    },
}


@pytest.mark.parametrize("name", sorted(COUNTING))
def test_counting_jobs_do_not_read_bodies(spark, data_dir, name):
    df = COUNTING[name](spark, f"{data_dir}/sf0.001")
    scans = [
        line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
        if "FileScan" in line and "discussion_posts" in line
    ]
    assert scans
    for line in scans:
        read_schema = line[line.index("ReadSchema:"):]
        assert "body:" not in read_schema, read_schema
