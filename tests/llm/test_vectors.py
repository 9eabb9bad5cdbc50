"""Clusters and nearest neighbours of vectors against plain versions."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import clustering, neighbours

NAN, INF = float("nan"), float("inf")


def _table(spark, rows, extra: str = ""):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<double>{extra}")


def _grouped(count: int, size: int, seed: int = 3) -> np.ndarray:
    """Made-up vectors around a few middles, some of them repeated."""
    r = np.random.default_rng(seed)
    vectors = r.standard_normal((12, size))[r.integers(0, 12, count)] + 0.2 * r.standard_normal((count, size))
    vectors[count // 2 : count // 2 + count // 4] = vectors[0]
    return vectors


# ------------------------------------------------------------- clustering


def _plain_clusters(ids, vectors, clusters, rounds, scale):
    whole = np.floor(vectors * scale).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = whole[order[:clusters]]
    for round_ in range(rounds + 1):
        far = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if round_ < rounds:
            own = [whole[nearest == c] for c in range(len(centroids))]
            centroids = np.stack([o.sum(axis=0) // len(o) if len(o) else old for o, old in zip(own, centroids)])
    return sorted(zip(ids, nearest.tolist(), far.min(axis=1).tolist())), centroids


def test_curve_visits_every_cell_in_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = clustering.curve_places(cells, 3)
    assert sorted(places.tolist()) == list(range(512))
    walk = cells[np.argsort(places)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_box_keeps_every_nearest_centroid_and_drops_most_others():
    vectors = np.floor(64 * _grouped(4000, 16)).astype(np.int64)
    centroids = vectors[:16]
    turned = clustering.turn(vectors[:500])
    order = np.argsort(turned.places(vectors))
    kept = []
    for at in range(0, len(order), 64):
        block = vectors[order[at : at + 64]]
        inside = turned(block)
        possible = clustering.candidates(inside.min(axis=0), inside.max(axis=0), turned(centroids))
        far = clustering.squared_distances(block, centroids)
        assert set(far.argmin(axis=1)) <= set(possible)
        kept.append(len(possible))
    assert np.mean(kept) < 8


@pytest.mark.parametrize("count, clusters", [(700, 16), (5, 16), (1, 3)])
def test_clusters_equal_a_plain_version(spark, count, clusters):
    vectors, ids = _grouped(count, 6), [3 * i for i in range(count)]
    found = clustering.cluster(_table(spark, list(zip(ids, vectors.tolist()))).repartition(5), clusters, 3, size=6, scale=20)
    want, centroids = _plain_clusters(ids, vectors, clusters, 3, 20)
    assert sorted(map(tuple, found.members.collect())) == want
    assert (found.centroids == centroids).all()
    rows = clustering.with_inertia(found).collect()
    assert {r["inertia"] for r in rows} == {sum(w[2] for w in want)}
    assert all(r["cluster_inertia"] == sum(w[2] for w in want if w[1] == r["cluster"]) for r in rows)
    assert all(r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest() for r in rows)


def test_clusters_of_odd_rows(spark):
    rows = [(1, [0.5, 1.0], 9), (1, [0.5, 1.0], 9), (None, [0.25, 1.0], 9), (2, None, 9), (3, [1.0], 9), (4, [NAN, 1.0], 9), (5, [INF, 0.0], 9), (6, [1e12, 0.0], 9), (7, [None, 1.0], 9), (8, [-0.5, 0.0], None)]
    table = _table(spark, rows, ", cluster int")
    found = clustering.with_inertia(clustering.cluster(table, size=2)).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"]) for r in found if r["vec_id"] is not None) == [(False, 1), (False, 1), (False, 8)]
    assert len(found) == 4
    assert clustering.with_inertia(clustering.cluster(table.limit(0), size=2)).collect() == []


# ------------------------------------------------------ nearest neighbours


def _plain_neighbours(ids, vectors, i, count):
    far = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
    others = [j for j in range(len(ids)) if j != i]
    return sorted((far[j], ids[j]) for j in others)[:count]


def test_neighbours_are_exact_where_one_part_holds_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_SAMPLE", 10_000)
    vectors, ids = _grouped(300, 8), [7 * i for i in range(300)]
    found = neighbours.nearest_neighbours(_table(spark, list(zip(ids, vectors.tolist()))), F.col("vec_id") % 5 == 0, count=4)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(got) == {i for i in ids if i % 5 == 0}
    for q, pairs in got.items():
        want = _plain_neighbours(ids, vectors, q // 7, 4)
        assert [p[1] for p in pairs] == [w[1] for w in want]
        assert np.allclose([p[0] for p in pairs], [w[0] for w in want], rtol=1e-12, atol=0)


@pytest.mark.parametrize("spread", ["grouped", "even"])
def test_most_neighbours_are_found_over_many_parts(spark, spread, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 2000)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "LANE_BLOCKS", 2)
    vectors = _grouped(6000, 16) if spread == "grouped" else np.random.default_rng(5).standard_normal((6000, 16))
    ids = list(range(6000))
    found = neighbours.nearest_neighbours(_table(spark, list(zip(ids, vectors.tolist()))), F.col("vec_id") % 100 == 0).collect()
    assert len(found) == 600 and {r["rank"] for r in found} == set(range(1, 11))
    hits = sum(len({r["vec_id"] for r in found if r["query_id"] == q} & {j for _, j in _plain_neighbours(ids, vectors, q, 10)}) for q in range(0, 6000, 100))
    assert hits / 600 >= 0.9


def test_graph_is_cut_into_parts_of_nearly_equal_size():
    vectors = _grouped(1024, 8)
    graph = neighbours.neighbour_graph(vectors, 5)
    labels = neighbours.balanced_parts(vectors, graph, 8)
    assert np.bincount(labels, minlength=8).max() <= np.ceil(1.05 * 1024 / 8)
    random = np.random.default_rng(1).permutation(labels)
    apart = lambda of: (of[graph] != of[:, None]).mean()
    assert apart(labels) < apart(random) / 2


def test_neighbours_of_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (2, [0.0, 0.0], 1), (3, None, 1), (4, [NAN, 1.0], 1), (5, [1.0], 1), (6, [None, 1.0], 1), (7, [0.0, 1.0], 1), (8, [1e200, 1e200], 1)]
    table = _table(spark, rows, ", row int")
    found = neighbours.nearest_neighbours(table, F.lit(True), count=3).collect()
    assert {r["query_id"] for r in found} == {1, None, 7, 8} and len(found) == 15
    twin = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == 1 and r["rank"] == 1)
    assert twin == [(1, 1, 0.0), (1, 1, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
    assert neighbours.nearest_neighbours(table.limit(1), F.lit(True)).collect() == []
