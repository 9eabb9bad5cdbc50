"""Reports do not depend on input partitioning or the session time zone."""

from __future__ import annotations

from cohortkit import jobs
from cohortkit.plans import participation


def _report(t, posts):
    listed = participation.listed_posts(posts, t.topics)
    return sorted(map(tuple, participation.roster_report(listed, t.roster, "dated").collect()), key=repr)


def test_report_survives_repartitioning_and_time_zone(spark, data_dir):
    t = jobs.Tables(spark, f"{data_dir}/odd")
    base = _report(t, t.posts)
    assert base == _report(t, t.posts.repartition(1))
    assert base == _report(t, t.posts.repartition(7, "topic"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert base == _report(t, t.posts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
