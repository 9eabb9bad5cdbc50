"""Nearest neighbours of vectors, found through learned partitions.

1. The neighbour graph of a bounded sample is cut into parts of equal size with
   as few neighbours apart as possible.
2. A small classifier (softmax regression) learns which parts the neighbours of
   a vector lie in.
3. Every row is put into its most probable part. A query goes to its most
   probable parts, as many as it takes for their probabilities to add up to a
   certain share. That share is the one with which sample vectors that the
   classifier was not trained on find enough of their neighbours.
4. In those parts the query is compared with every row, exactly.

Parts are stored in blocks of bounded size, and so are the queries sent to
them. A part that holds a third of all rows is dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators import stored

# Most vectors that the parts and the classifier are fitted on, and fewest of them in a part.
SAMPLE_ROWS, PART_SAMPLE = 4096, 64
# Neighbours of each sample vector in the graph.
GRAPH_DEGREE = 10
# Rows in a block of stored vectors or of queries, and blocks of a part that one task compares.
BLOCK_ROWS, QUERY_ROWS, LANE_BLOCKS = 1024, 256, 64
SEED = 7


class Router(NamedTuple):
    """The classifier, and the share of probability that a query covers."""

    weights: np.ndarray
    scale: float
    share: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """How likely each part is to hold the neighbours of each vector."""
        scores = _features(vectors, self.scale) @ self.weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def routes(self, chances: np.ndarray) -> list[list[int]]:
        """The most probable parts of each row that together reach the share."""
        order = np.argsort(-chances, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1) - np.take_along_axis(chances, order, axis=1)
        return [row[:n].tolist() for row, n in zip(order, np.maximum(1, (before < self.share).sum(axis=1)))]


def _features(vectors: np.ndarray, scale: float) -> np.ndarray:
    x = np.clip(vectors / scale, -1e3, 1e3)
    return np.column_stack((x, np.square(x).sum(axis=1), np.ones(len(x))))


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Row numbers of the nearest other rows of each row."""
    norms = np.square(vectors).sum(axis=1)
    found = []
    for at in range(0, len(vectors), 512):
        part = vectors[at : at + 512]
        far = norms - 2 * part @ vectors.T
        far[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        found.append(np.argpartition(far, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def halves(vectors: np.ndarray, members: np.ndarray, parts: int, first: int, into: np.ndarray) -> None:
    """Number the parts of the members, halving them along their longest direction."""
    if parts == 1:
        into[members] = first
        return
    own = vectors[members] - vectors[members].mean(axis=0)
    along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
    order = members[np.argsort(along, kind="stable")]
    halves(vectors, order[: len(order) // 2], parts // 2, first, into)
    halves(vectors, order[len(order) // 2 :], parts // 2, first + parts // 2, into)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """Parts of nearly equal size that few edges of the graph lead out of; ``parts`` is a power of 2."""
    labels = np.zeros(len(vectors), np.int64)
    halves(vectors, np.arange(len(vectors)), parts, 0, labels)
    ends = np.concatenate((graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])))
    starts = np.concatenate((np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()))
    near = np.split(ends[np.argsort(starts, kind="stable")], np.cumsum(np.bincount(starts, minlength=len(graph)))[:-1])
    sizes, room = np.bincount(labels, minlength=parts), int(np.ceil(1.05 * len(vectors) / parts))
    links = np.stack([np.bincount(labels[n], minlength=parts) for n in near])
    order = np.random.default_rng(SEED)
    for _ in range(sweeps):
        moved = 0
        for i in order.permutation(len(vectors)):
            old = labels[i]
            new = int(np.where((sizes < room) | (np.arange(parts) == old), links[i], -1).argmax())
            if links[i, new] > links[i, old]:
                np.add.at(links, (near[i], new), 1)
                np.add.at(links, (near[i], old), -1)
                labels[i], moved = new, moved + 1
                sizes[old] -= 1
                sizes[new] += 1
        if not moved:
            break
    return labels


def fit(vectors: np.ndarray, parts: int, recall: float, steps: int = 150) -> Router:
    """A router for as many parts, from a sample in random order; the last quarter sets the share."""
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 2, 1)), 1.0, 1.0)
    scale = float(np.median(np.abs(vectors))) * np.sqrt(vectors.shape[1]) or 1.0
    scaled = np.clip(vectors / scale, -1e3, 1e3)
    graph = neighbour_graph(scaled, min(GRAPH_DEGREE, len(vectors) - 1))
    labels = balanced_parts(scaled, graph, parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(graph)), graph.shape[1]), labels[graph].ravel()), 1 / graph.shape[1])
    known = len(vectors) * 3 // 4
    x, y = _features(vectors[:known], scale), wanted[:known]
    weights = np.zeros((x.shape[1], parts))
    slope, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # the Adam method
        gradient = x.T @ (Router(weights, scale, 1.0).probabilities(vectors[:known]) - y) / known + 1e-4 * weights
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights = weights - 0.2 * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, scale, 1.0)
    chances = router.probabilities(vectors)
    order = np.argsort(-chances, axis=1, kind="stable")
    sorted_chances = np.take_along_axis(chances, order, axis=1)
    before = np.empty_like(chances)
    np.put_along_axis(before, order, np.cumsum(sorted_chances, axis=1) - sorted_chances, axis=1)
    needed = np.sort(np.take_along_axis(before[known:], chances.argmax(axis=1)[graph[known:]], axis=1).ravel())
    return router._replace(share=float(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1e-9)


def nearest_in_block(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int, same: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and exact distances of the nearest rows of each query, smaller ids first if tied.

    ``same`` marks the pairs of a query with its own row, which don't count.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        norms, own = np.square(rows).sum(axis=1), np.square(queries).sum(axis=1)
        rough = norms + own[:, None] - 2 * queries @ rows.T
        slack = 1e-12 * rows.shape[1] * (norms.max() + own)
        rough[same] = np.inf
        reach = np.partition(rough, min(count, len(rows)) - 1, axis=1)[:, min(count, len(rows)) - 1] + 2 * slack
        for i, query in enumerate(queries):
            close = np.flatnonzero(~(rough[i] > reach[i]) & ~same[i])  # those that can't be told apart stay
            exact = np.sqrt(np.square(rows[close] - query).sum(axis=1))
            best = np.lexsort((ids[close], exact))[:count]
            yield close[best], exact[best]


def _matrix(packed, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, packed)), np.float64).reshape(-1, size)


def _in_blocks(rows: DataFrame, rows_each: int) -> DataFrame:
    """``rows(part, row, vec_id, packed)`` dealt into blocks of about ``rows_each`` per part."""
    sizes = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / rows_each).alias("blocks"))
    return (
        rows.join(sizes, "part")
        .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
        .groupBy("part", "block")
        .agg(F.collect_list(F.struct("row", "vec_id", "packed")).alias("members"), F.first("blocks").alias("blocks"))
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``count`` nearest other rows of each row of ``vectors(vec_id, embedding)`` for which ``is_query`` holds.

    Returns ``(query_id, rank, vec_id, score)``: ranks from 1, the score is the
    Euclidean distance, and the smaller vec_id comes first if tied (nulls last).
    ``recall`` is the share of neighbours that the search aims to find; those
    that it finds have their exact distance. With fewer other rows than
    ``count``, a query has as many.

    Vectors that are null, empty, zero or hold null or non-finite components take
    no part, nor do those of another length than most have. Repeated rows are
    rows of their own, so they find each other. Other columns are ignored.
    """
    usable = "embedding is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    known = vectors.withColumn("_asked", F.coalesce(is_query, F.lit(False))).select("vec_id", "embedding", "_asked").where(usable)
    lengths = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = lengths if lengths else (1, 0)
    known = known.where(F.size("embedding") == size)
    sample = known.sample(min(1.0, SAMPLE_ROWS / max(1, total)), SEED).select("embedding").limit(SAMPLE_ROWS).toPandas()["embedding"]
    points = np.stack([np.asarray(v, np.float64) for v in sample]) if len(sample) else np.zeros((0, size))
    points = points[np.random.default_rng(SEED).permutation(len(points))]
    # As many parts as a quarter of the root of the rows, and enough sample vectors in each.
    parts = 1 << max(0, round(np.log2(max(1, min(np.sqrt(total) / 4, len(points) / PART_SAMPLE)))))
    router = fit(points, parts, recall)

    @F.pandas_udf("struct<packed:binary,part:int,routes:array<int>>")
    def place(embeddings: pd.Series, asked: pd.Series) -> pd.DataFrame:
        rows = np.stack([np.asarray(v, np.float64) for v in embeddings]) if len(embeddings) else np.zeros((0, size))
        chances = router.probabilities(rows)
        routes = np.full(len(rows), None, object)
        for i, found in zip(np.flatnonzero(asked), router.routes(chances[asked.to_numpy(bool)])):
            routes[i] = found
        return pd.DataFrame({"packed": [r.tobytes() for r in rows], "part": chances.argmax(axis=1).astype(np.int32), "routes": routes})

    placed = stored(
        known.select("vec_id", F.monotonically_increasing_id().alias("row"), place("embedding", "_asked").alias("placed")).select("vec_id", "row", "placed.*"),
        "placed-vectors",
    )
    lane = F.floor(F.col("block") / LANE_BLOCKS)
    index = _in_blocks(placed.select("part", "row", "vec_id", "packed"), BLOCK_ROWS)
    lanes = index.groupBy("part").agg(F.max(lane).alias("last"))
    asked = _in_blocks(placed.where("routes is not null").select(F.explode("routes").alias("part"), "row", "vec_id", "packed"), QUERY_ROWS)
    sent = asked.join(lanes, "part").select("part", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("lane"), F.col("members").alias("queries"))
    pairs = index.select("part", lane.alias("lane"), "members").join(sent, ["part", "lane"]).select("queries", "members")
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                asked, rows = (batch.column(c)[i].values for c in ("queries", "members"))
                a, b = (_matrix(x.field("packed").to_pylist(), size) for x in (asked, rows))
                row_a, row_b = (x.field("row").to_numpy() for x in (asked, rows))
                ids = rows.field("vec_id")
                by_id = pa.compute.rank(ids, null_placement="at_end").to_numpy()
                found = list(nearest_in_block(a, b, by_id, count, row_a[:, None] == row_b))
                query = np.repeat(np.arange(len(a)), [len(places) for places, _ in found])
                places, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row_a[query]), asked.field("vec_id").take(pa.array(query)), ids.take(pa.array(places)), pa.array(scores)], ["row", "query_id", "vec_id", "score"]
                )

    found = pairs.mapInArrow(compare, f"row long, query_id {id_type}, vec_id {id_type}, score double")
    order = Window.partitionBy("row").orderBy("score", F.col("vec_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
