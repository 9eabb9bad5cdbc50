"""Writers and readers: exact round trips on made-up rows with odd values."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cohortkit import config, jobs
from cohortkit.functions.text import clean_field
from cohortkit.sources import files, sinks


def _fresh(spark, name):
    return f"{config.shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_report_csv_round_trip_keeps_order_and_values(spark):
    # Made-up report rows with commas, quotes, line breaks, padding and nulls.
    rows = [
        ("Lee, Ann", "ann", 1, 'a"b@x.edu', 5),
        (" padded ", "bob", None, None, 3),
        ("line\nbreak", "c,d", 7, "", 3),
        (None, "", 2, "e@x", None),
    ]
    df = spark.createDataFrame(rows, sinks.REPORT_CSV_SCHEMA).orderBy(
        F.col("total_count").desc_nulls_last(), F.col("fullname").asc_nulls_last()
    ).repartition(1).orderBy(F.col("total_count").desc_nulls_last(), F.col("fullname").asc_nulls_last())
    path = _fresh(spark, "csv")
    sinks.write_report_csv(df, path)
    sinks.write_report_csv(df, path)  # a second write replaces the first
    back = sinks.read_report_csv(spark, path, sinks.REPORT_CSV_SCHEMA, ordinal="pos").orderBy("pos").collect()
    assert [r["pos"] for r in back] == [0, 1, 2, 3]
    assert [tuple(r)[:-1] for r in back] == [tuple(r) for r in df.collect()]


def test_sink_report_csv_matches_report(spark, data_dir):
    root = f"{data_dir}/odd"
    back = jobs.sink_report_csv(spark, root).orderBy("pos").collect()
    ordered = jobs.sort_report(spark, root).orderBy("pos").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in ordered]


def test_posts_json_reader(spark):
    root = _fresh(spark, "json")
    topic_dir = f"{root}/topic=a_b"
    os.makedirs(topic_dir, exist_ok=True)
    # Made-up landed posts: a deleted account, a quote, a newline and Unicode.
    with open(f"{topic_dir}/one.json", "w", encoding="utf-8") as f:
        f.write(
            '[{"post_id": 1, "user": {"login": "Ann", "id": 7}, "title": "q\\"t", "body": "l1\\nl2 é 😀",'
            ' "created_at": "2018-01-12T03:00:00Z", "updated_at": "x", "fetched_at": "2018-01-12T04:00:00.000001"},'
            ' {"post_id": 2, "user": null, "title": "t", "body": null, "created_at": "", "updated_at": "y",'
            ' "fetched_at": "2018-01-13T00:00:00"}]'
        )
    with open(f"{topic_dir}/empty.json", "w", encoding="utf-8") as f:
        f.write("[]")
    got = files.read_posts_json(spark, root).orderBy("post_id").collect()
    assert [r["topic"] for r in got] == ["a_b", "a_b"]
    assert got[0]["user"]["login"] == "Ann" and got[0]["body"] == "l1\nl2 é 😀" and got[0]["title"] == 'q"t'
    assert got[0]["fetched_at"] == dt.datetime(2018, 1, 12, 4, 0, 0, 1)
    assert got[1]["user"] is None and got[1]["body"] is None


def test_every_roster_csv_file_needs_the_headers(spark):
    right = list(files.ROSTER_HEADERS)
    row = [("ann", "Lee, Ann", "ann@example.edu", "2018-01-01T00:00:00")]  # made up
    for wrong in (right[::-1], ["X", *right[1:]], right[:2]):
        path = _fresh(spark, "roster")
        spark.createDataFrame(row, right).write.mode("append").option("header", "true").csv(path)
        assert files.read_roster_csv(spark, path).count() == 1
        spark.createDataFrame([row[0][: len(wrong)]], wrong).write.mode("append").option("header", "true").csv(path)
        with pytest.raises(Exception, match="header"):
            files.read_roster_csv(spark, path).collect()


def test_schedule_files_of_an_earlier_run_go(spark):
    root = _fresh(spark, "schedules")
    schema = "course string, slot_idx int, slot_date date, seat bigint, member_id bigint, name string"
    rows = [(c, 0, dt.date(2020, 3, 17), 0, i, "Ann") for i, c in enumerate(("DEPT_00001", "DEPT_00002"))]
    for written in (rows, rows[:1]):
        sinks.write_schedule_text(spark.createDataFrame(written, schema), root)
        assert {r["course"] for r in sinks.read_schedule_text(spark, root).collect()} == {r[0] for r in written}


def test_failed_schedule_run_leaves_the_old_files(spark):
    root = _fresh(spark, "schedules")
    schema = "course string, slot_idx int, slot_date date, seat bigint, member_id bigint, name string"
    rows = [(f"DEPT_{i:05}", 0, dt.date(2020, 3, 17), 0, i, "Ann") for i in range(40)]
    table = spark.createDataFrame(rows, schema).repartition(4)
    sinks.write_schedule_text(table, root)
    before = sorted(os.listdir(root))
    assert before == [f"DEPT_{i:05}_Presentations.txt" for i in range(40)]
    failing = table.withColumn("name", F.when(F.col("member_id") == 39, F.raise_error(F.lit("made to fail"))).otherwise("Bo"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_schedule_text(failing, root)
    assert sorted(os.listdir(root)) == before
    assert {r["line"] for r in sinks.read_schedule_text(spark, root).collect()} == {"03-17-2020 : Ann"}
    assert not [n for n in os.listdir(os.path.dirname(root)) if n.startswith(os.path.basename(root)) and ".next-" in n]


def test_store_listing_comes_in_batches(spark, monkeypatch):
    from cohortkit.sources import submission_store

    root = _fresh(spark, "stores")
    names = [f"student{i}" for i in range(25)] + [".git", "_template", "a b"]
    for name in names:
        os.makedirs(f"{root}/3/{name}")
    os.makedirs(f"{root}/4")
    with open(f"{root}/3/notes.txt", "w") as f:
        f.write("12345")
    monkeypatch.setattr(submission_store, "BATCH_ENTRIES", 10)
    reader = submission_store.SubmissionStoreReader(root)
    stores = {p.assignment: p for p in reader.partitions()}
    assert set(stores) == {3, 4} and [b.num_rows for b in reader.read(stores[3])] == [10, 10, 9]
    got = files.read_inventory(spark, root)
    assert sorted(tuple(r) for r in got.drop("modified_at").collect()) == sorted([(3, n, True, None) for n in names] + [(3, "notes.txt", False, 5)])
    changed = dt.datetime.fromtimestamp(os.stat(f"{root}/3/notes.txt").st_mtime, dt.timezone.utc).replace(tzinfo=None)
    assert abs(got.where("not is_dir").first()["modified_at"] - changed) < dt.timedelta(milliseconds=1)


def test_survey_fields_lose_outer_white_space_only(spark):
    # Made-up logins that end in line separators, which are not white space here.
    rows = [(" ann\t", "ann"), ("ann \u2028", "ann \u2028"), ("ann \x85", "ann \x85"), ("ann \n", "ann"), ("\u00a0ann", "\u00a0ann"), (" NA ", None), ("\n", None)]
    got = spark.createDataFrame(rows, "typed string, want string").withColumn("got", clean_field("typed")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_schedule_csv_reader(spark):
    root = _fresh(spark, "sched")
    os.makedirs(root, exist_ok=True)
    # Made-up published schedule: bare CR line ends, padded and missing names, commas and quotes.
    with open(f"{root}/DEPT_12345.csv", "wb") as f:
        f.write(b'Date,Name\r3/17/20, Ann Lee\r3/17/20,  Bo\r3/17/20, Lee, Ann\r3/17/20, "Bo", \nJr\r12/1/19, ')
    got = [tuple(r) for r in files.read_schedule_csv(spark, f"{root}/*.csv").collect()]
    assert got == [
        ("DEPT_12345", dt.date(2020, 3, 17), "Ann Lee"),
        ("DEPT_12345", dt.date(2020, 3, 17), " Bo"),
        ("DEPT_12345", dt.date(2020, 3, 17), "Lee, Ann"),
        ("DEPT_12345", dt.date(2020, 3, 17), '"Bo", \nJr'),
        ("DEPT_12345", dt.date(2019, 12, 1), None),
    ]
