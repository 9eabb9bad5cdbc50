"""Erasing students' data on a worked case. All names, logins and addresses are made up for the test."""

from __future__ import annotations

import datetime as dt

from cohortkit.plans import erasure
from cohortkit.sources.tables import SCHEMAS

NOW = dt.datetime(2024, 5, 1)


def _post(post_id, user):
    return post_id, "a_b", user, "t", "text", "c", "u", NOW


def test_all_traces_go_and_the_rest_stays(spark):
    rows = {
        "discussion_posts": [
            _post(1, ("ann", 7)), _post(1, ("ann", 7)), _post(1, None), _post(2, ("ann-new", 7)), _post(3, ("bo", 8)), _post(4, None), _post(5, ("Ann", 9)),
        ],
        "roster_responses": [("@Ann", "Lee, Ann", " ANN@x ", NOW), ("typo", "Lee, A", "ann@x", NOW), ("bo", "Ray, Bo", None, NOW), (None, None, None, NOW)],
        "folder_listing": [(1, "ann", True, None, NOW), (2, "1__ann_lee", True, None, NOW), (1, "bo", True, None, NOW), (1, "ann2", True, None, NOW)],
        "handle_lists": [(1, 1, "hw01", " ann\tbo\n ann-new ann\n"), (2, 1, "hw01", "ann"), (3, 1, "hw01", "bo  cy"), (4, 1, "hw01", None)],
        "gradesheet_rows": [(10, "Ann Lee", "ann", "T"), (11, "Bo Ray", "bo", "T")],
    }
    tables = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    requests = spark.createDataFrame([(10, "ann", "1__ann_lee"), (20, None, None)], "row_key long, login string, label string")
    work = erasure.Erasure(requests, tables)
    removed = {(r.row_key, r.table_name): r.removed for r in work.removed().collect()}
    assert removed == {
        (10, "discussion_posts"): 4, (10, "roster_responses"): 2, (10, "folder_listing"): 2, (10, "handle_lists"): 4, (10, "gradesheet_rows"): 1,
        (20, "discussion_posts"): 0, (20, "roster_responses"): 0, (20, "folder_listing"): 0, (20, "handle_lists"): 0, (20, "gradesheet_rows"): 1,
    }
    left = {name: df.collect() for name, df in work.remaining().items()}
    assert sorted(r.post_id for r in left["discussion_posts"]) == [3, 4, 5]
    assert {r.username for r in left["roster_responses"]} == {"bo", None}
    assert {r.name for r in left["folder_listing"]} == {"bo", "ann2"}
    assert {r.list_id: r.handles for r in left["handle_lists"]} == {1: "\tbo\n", 2: "", 3: "bo  cy", 4: None}
    assert sorted(map(tuple, left["gradesheet_rows"])) == [(10, None, None, None), (11, "Bo Ray", "bo", "T")]
    assert work.left_in(work.remaining()).isEmpty()
    assert {r.table_name for r in work.left_in(tables).collect()} == set(rows)
