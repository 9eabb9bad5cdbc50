"""Operators: gap-free numbering, keep-one-per-key, seeded order, components."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortkit.operators import (
    approx_distinct,
    connected_components,
    first_per_key,
    latest_per_key,
    positions,
    seeded_order,
)


def test_positions_global_and_grouped_with_hot_group(spark):
    rnd = random.Random(3)
    # Made-up rows: group "hot" holds most of them, two groups are tiny.
    rows = [("hot" if i % 10 else f"g{i % 3}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = positions(df, [F.col("v"), F.col("id")], ["g"], "pos").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["v"], r["id"], r["pos"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for _, _, p in items] == list(range(len(items))), g
    flat = positions(df, [F.col("v"), F.col("id")], (), "pos").collect()
    assert sorted(r["pos"] for r in flat) == list(range(3000))
    ordered = sorted(flat, key=lambda r: (r["v"], r["id"]))
    assert [r["pos"] for r in ordered] == list(range(3000))


def test_positions_empty(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert positions(df, [F.col("v")], ["g"]).count() == 0


def test_first_per_key_nulls_last_and_null_keys(spark):
    rows = [
        ("a", None, "z", 1),
        ("a", 5, None, 2),
        ("a", 5, "b", 3),
        (None, 9, "x", 4),
        (None, 1, "y", 5),
    ]
    df = spark.createDataFrame(rows, "k string, t int, b string, id int")
    got = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["t", "b", "id"], ["t", "b"]).collect()}
    assert got == {"a": 3, None: 5}


def test_latest_per_key(spark):
    rows = [(1, "2020", 1, "old"), (1, "2021", 0, "new"), (1, "2021", 0, "new"), (2, "2019", 5, "only")]
    df = spark.createDataFrame(rows, "id int, u string, f int, body string")
    got = {r["id"]: r["body"] for r in latest_per_key(df, ["id"], ["u", "f"]).collect()}
    assert got == {1: "new", 2: "only"}


def test_seeded_order_ignores_partitioning_and_row_order(spark):
    rows = [(f"c{i % 4}", i) for i in range(500)]
    a = spark.createDataFrame(rows, "course string, member_id long").repartition(1)
    b = spark.createDataFrame(list(reversed(rows)), "course string, member_id long").repartition(9)
    pa = {r["member_id"]: r["pos"] for r in seeded_order(a, "member_id", 7, ["course"]).collect()}
    pb = {r["member_id"]: r["pos"] for r in seeded_order(b, "member_id", 7, ["course"]).collect()}
    assert pa == pb
    pc = {r["member_id"]: r["pos"] for r in seeded_order(a, "member_id", 8, ["course"]).collect()}
    assert pc != pa
    for c in range(4):
        assert sorted(p for m, p in pa.items() if m % 4 == c) == list(range(125))


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_brute_force(spark):
    rnd = random.Random(5)
    edges = [(f"n{rnd.randint(0, 300)}", f"n{rnd.randint(0, 300)}") for _ in range(260)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(30)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = _union_find(edges)
    comp_of = {}
    for node, root in want.items():
        comp_of.setdefault(root, []).append(node)
    expected = {n: min(members) for members in comp_of.values() for n in members}
    assert got == expected


def test_approx_distinct_exact_when_small(spark):
    rows = [("t", f"u{i % 97}") for i in range(5000)] + [("t", None), ("s", "A"), ("s", "a")]
    df = spark.createDataFrame(rows, "t string, u string")
    got = {r["t"]: r["n"] for r in df.groupBy("t").agg(approx_distinct("u").alias("n")).collect()}
    assert got == {"t": 97, "s": 2}


def test_positions_sampling_a_short_prefix_keeps_the_full_order(spark):
    rnd = random.Random(9)
    # Made-up rows: many share the short prefix, the long text breaks ties.
    rows = [(f"t{i % 2}", rnd.randint(0, 5), "x" * rnd.randint(0, 3000) + str(rnd.randint(0, 9)), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, v int, text string, id int").repartition(5)
    order = [F.col("v").asc(), F.col("text").asc(), F.col("id").asc()]
    got = positions(df, order, ["g"], "pos", range_by=order[:1]).collect()
    for g in ("t0", "t1"):
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: (r["v"], r["text"], r["id"]))
        assert [r["pos"] for r in mine] == list(range(len(mine)))


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    from cohortkit.operators import components

    rounds = []
    write = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: rounds.append(name) or write(df, name))
    nodes = [0, *range(2, 1024), 1]  # the two smallest ids at opposite ends
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    got = connected_components(edges)
    assert got.where("component != 0").isEmpty() and got.count() == 1024
    assert len(rounds) - 2 <= 20
