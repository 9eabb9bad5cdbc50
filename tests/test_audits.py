"""Audits without reference SQL: checked against brute force or exact values."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from cohortkit import jobs


def _clean(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = re.sub(r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$", "", v)
    return None if t in ("", "NA") else t


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    posts = pd.read_parquet(f"{root}/discussion_posts.parquet")
    roster = pd.read_parquet(f"{root}/roster_responses.parquet")
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for u in posts["user"]:
        if u is not None and u["login"] is not None and u["id"] is not None:
            link(("L", u["login"]), ("U", u["id"]))
    for name, mail in zip(roster["username"], roster["email"]):
        login = _clean(name)
        key = None if mail is None else re.sub(r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$", "", mail).lower()
        if login is not None and key is not None:
            link(("L", login), ("E", key))
    comps: dict = {}
    for node in list(parent):
        if node[0] == "L":
            comps.setdefault(find(node), []).append(node[1])
    want = {login: (min(ls), len(ls)) for ls in comps.values() for login in ls}
    got = {r["login"]: (r["cluster"], r["n_logins"]) for r in jobs.identity_clusters(spark, root).collect()}
    assert got == want


def test_distinct_posters_estimate(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    posts = pd.read_parquet(f"{root}/discussion_posts.parquet")
    logins = posts["user"].map(lambda u: None if u is None else u["login"])
    exact = pd.DataFrame({"topic": posts["topic"], "login": logins}).dropna().groupby("topic")["login"].nunique()
    got = {r["topic"]: r["posters"] for r in jobs.approx_distinct_posters_per_topic(spark, root).collect()}
    assert set(got) == set(posts["topic"])
    for topic, n in exact.items():
        if n < 100:
            assert got[topic] == n, topic
        else:
            assert abs(got[topic] - n) <= 0.05 * n, topic


def test_body_length_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cur = jobs.participation.listed_posts(jobs.Tables(spark, root).posts, jobs.Tables(spark, root).topics)
    lengths = {}
    for r in cur.select("topic", "body").collect():
        if r["body"] is not None:
            lengths.setdefault(r["topic"], []).append(len(r["body"]))
    got = {r["topic"]: r for r in jobs.approx_body_length_quantiles(spark, root).collect()}
    assert set(got) == set(lengths)
    for topic, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert got[topic]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[topic][col]
            lo = sum(1 for x in ls if x < v)
            hi = sum(1 for x in ls if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (topic, col)


def test_report_laws(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = jobs.report_variants_compare(spark, root).collect()
    assert rows
    for r in rows:
        assert r["dated"] <= r["single"] <= r["all"]
        assert (r["all"] == 0) == (r["single"] == 0)
