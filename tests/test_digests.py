"""Jobs that only tell posts apart shuffle digests, and fetch bodies only where they decide.

All posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortkit.operators.dedup import first_per_key
from cohortkit.plans import participation, posts
from cohortkit.sources.tables import POSTS_SCHEMA, ROSTER_SCHEMA, TOPICS_SCHEMA

DAY = dt.date(2024, 5, 1)


def _post(post_id, topic, login, body, created_at="2024-05-01T10:00:00Z", title="t"):
    return post_id, topic, (login, 1) if login else None, title, body, created_at, created_at, dt.datetime(2024, 5, 2)


def _exchanges(plan):
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _exchanges(plan.executedPlan())
        return
    if name.endswith("QueryStageExec"):
        yield from _exchanges(plan.plan())
        return
    if name == "ShuffleExchangeExec":
        yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _exchanges(children.apply(i))


def test_all_posts_report_shuffles_no_bodies(spark):
    pick = random.Random(1)
    raw = spark.createDataFrame([_post(i, "a_b", f"u{i % 7}", "%x" % pick.getrandbits(80_000)) for i in range(200)], POSTS_SCHEMA)
    topics = spark.createDataFrame([("a_b", "A B", "talk", DAY)], TOPICS_SCHEMA)
    roster = spark.createDataFrame([("u1", "One, A", "a@x", None)], ROSTER_SCHEMA)

    def shuffled(source):
        report = participation.roster_report(participation.listed_posts(source, topics), roster, "all")
        assert [r["total_count"] for r in report.collect()] == [29]
        found = list(_exchanges(report._jdf.queryExecution().executedPlan()))
        assert found
        return max(e.metrics().apply("dataSize").value() for e in found)

    assert shuffled(raw) > 200 * 20_000  # the measure sees bodies where there are some
    assert shuffled(posts.with_body_digests(raw)) < 200 * 500


def test_bodies_are_fetched_only_for_tied_first_posts(spark, monkeypatch):
    rows = [
        # Equal in time and title: the body decides, and its digest would choose otherwise.
        *[_post(i, "a_b", "ann", body) for i, body in enumerate(["b", "a", None, "c"])],
        # A null body comes last.
        _post(10, "a_b", "bob", None), _post(11, "a_b", "bob", "z"),
        # Equal bodies: the smaller post_id comes first without a look at them.
        _post(21, "a_b", "cy", "same"), _post(20, "a_b", "cy", "same"),
        # Undated posts come last; without an author they are one user's.
        _post(30, "c_d", None, "y", "soon"), _post(31, "c_d", None, "x", "soon"), _post(32, "c_d", "dee", "late", "soon"), _post(33, "c_d", "dee", "in time"),
    ]
    raw = spark.createDataFrame(rows, POSTS_SCHEMA)
    written = {}
    keep = posts.stored
    monkeypatch.setattr(posts, "stored", lambda df, name: written.setdefault(name, keep(df, name)))
    got = posts.first_posts_by_digest(posts.current_posts(posts.with_body_digests(raw)), raw)
    want = posts.with_body_digests(first_per_key(posts.current_posts(raw), posts.USER_KEY, posts.FIRST_POST_ORDER, posts.FIRST_POST_NULLS_LAST))
    order = lambda df: sorted(map(str, df.select(*want.columns).collect()))
    assert order(got) == order(want)
    assert {r["post_id"] for r in got.collect()} == {1, 11, 20, 31, 33}
    assert {r["post_id"] for r in written["tied-first-posts"].collect()} == {0, 1, 2, 3, 10, 11, 30, 31}
    assert got.where(F.col("body") == F.sha2(F.lit("a"), 256)).count() == 1
