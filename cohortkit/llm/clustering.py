"""Exact k-means clusters of vectors, with zone maps along a space-filling curve.

The vectors are turned so that the directions in which they vary most come
first, put in the order of a Hilbert curve through those directions, and cut
into blocks of neighbours. Each block carries its box: the least and greatest
value in every direction. The difference between the squared distances to two
centroids is linear in the vector, so its bounds within a box are known without
looking at the vectors. A centroid that is farther than another one everywhere
in the box is no candidate for the block, and only the candidates are compared
with the block's vectors.

Components are scaled and floored to integers first. All sums and distances are
then exact, and the clusters don't depend on how the rows are partitioned. Boxes
only save comparisons: vectors without any structure leave most centroids as
candidates, and the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import stored

# Vectors in a block.
BLOCK_ROWS = 64
# Vectors that the directions are taken from; any directions give right results.
SAMPLE_ROWS = 1024
# Directions that the curve runs through, and bits of each; together a 64-bit place.
CURVE_AXES, CURVE_BITS = 8, 8
# Largest scaled component: sums of squared differences stay within 64 bits for up to 64 components.
MAX_VALUE = 1 << 27


class Clusters(NamedTuple):
    """``members(vec_id, cluster, distance)``, and the centroids that they were compared with."""

    members: DataFrame
    centroids: np.ndarray


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, integers of this many bits."""
    x = cells.T.astype(np.uint64)
    low = [np.uint64((1 << b) - 1) for b in range(bits)]
    for b in range(bits - 1, 0, -1):
        for axis in range(len(x)):
            is_set = (x[axis] >> np.uint64(b)) & np.uint64(1) == 1
            swapped = np.where(is_set, np.uint64(0), (x[0] ^ x[axis]) & low[b])
            x[0] ^= np.where(is_set, low[b], swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint64(b)) & np.uint64(1) == 1, low[b], np.uint64(0))
    x ^= flips
    places = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            places = (places << np.uint64(1)) | ((axis >> np.uint64(b)) & np.uint64(1))
    return places


class Turn(NamedTuple):
    """New axes for vectors, those of the greatest variance first."""

    axes: np.ndarray
    middle: np.ndarray
    reach: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.middle) @ self.axes.T

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where the vectors lie on the curve through the first axes."""
        along = self(vectors)[:, :CURVE_AXES] / self.reach[:CURVE_AXES]
        cells = np.clip((along + 1) * (1 << (CURVE_BITS - 1)), 0, (1 << CURVE_BITS) - 1)
        return curve_places(cells.astype(np.uint64), CURVE_BITS)


def turn(sample: np.ndarray) -> Turn:
    middle = sample.mean(axis=0)
    axes = np.linalg.svd((sample - middle).T @ (sample - middle))[2]
    return Turn(axes, middle, np.abs((sample - middle) @ axes.T).max(axis=0) + 1e-9)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid, all of 64-bit integers."""
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector in the box, in ascending order; all are turned alike."""
    norms = np.square(centroids).sum(axis=1)
    best = np.square((low + high) / 2 - centroids).sum(axis=1).argmin()
    apart = 2 * (centroids - centroids[best])
    most = np.maximum(low * apart, high * apart).sum(axis=1)
    return np.flatnonzero(norms - norms[best] - most <= 1e-9 * (norms + norms[best] + np.abs(most)))


def assigned(vectors: np.ndarray, possible: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of the possible centroids for each vector, the smaller number if tied, and the squared distance."""
    distances = squared_distances(vectors, centroids[possible])
    nearest = distances.argmin(axis=1)
    return possible[nearest], distances[np.arange(len(vectors)), nearest]


def _whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Usable vectors as packed 32-bit integers; ``row`` tells equal rows apart."""

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        def one(v) -> bytes | None:
            if v is None or len(v) != size or any(x is None for x in v):
                return None
            scaled = np.floor(np.asarray(v, np.float64) * scale)
            return scaled.astype("<i4").tobytes() if (np.abs(scaled) <= MAX_VALUE).all() else None  # also false for NaN

        return pd.Series([one(v) for v in values], dtype=object)

    rows = vectors.select("vec_id", pack("embedding").alias("packed"), F.monotonically_increasing_id().alias("row"))
    return stored(rows, "whole-number-vectors").where("packed is not null")


def _blocks(rows: DataFrame, turned: Turn) -> DataFrame:
    """The rows in curve order, in blocks with their boxes."""
    size = len(turned.middle)

    @F.pandas_udf("long")
    def place(packed: pd.Series) -> pd.Series:
        places = turned.places(_matrix(packed, size))
        return pd.Series((places ^ np.uint64(1 << 63)).view(np.int64))  # keeps the order when signed

    id_type = rows.schema["vec_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = range(0, batch.num_rows, BLOCK_ROWS)
            if not starts:
                continue
            vectors = batch.column("packed").to_pylist()
            boxes = [turned(_matrix(vectors[at : at + BLOCK_ROWS], size)) for at in starts]
            offsets = pa.array([*starts, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(offsets, batch.column("vec_id")),
                    pa.array([b"".join(vectors[at : at + BLOCK_ROWS]) for at in starts], pa.binary()),
                    pa.array([b.min(axis=0).tobytes() for b in boxes], pa.binary()),
                    pa.array([b.max(axis=0).tobytes() for b in boxes], pa.binary()),
                ],
                ["ids", "vectors", "low", "high"],
            )

    # Equal vectors have one place; the row number lets them be dealt to several tasks.
    ordered = rows.withColumn("place", place("packed")).repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return stored(ordered.select("vec_id", "packed").mapInArrow(cut, f"ids array<{id_type}>, vectors binary, low binary, high binary"), "vector-blocks")


def _matrix(packed, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, packed)), "<i4").astype(np.int64).reshape(-1, size)


def _on_blocks(batch: pa.RecordBatch, centroids: np.ndarray, turned: Turn) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, nearest centroids and distances of each block in a batch."""
    ends = turned(centroids)
    for vectors, low, high in zip(*(batch.column(c).to_pylist() for c in ("vectors", "low", "high"))):
        vectors = _matrix([vectors], centroids.shape[1])
        yield vectors, *assigned(vectors, candidates(np.frombuffer(low), np.frombuffer(high), ends), centroids)


def _partial_sums(centroids: np.ndarray, turned: Turn) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for vectors, nearest, _ in _on_blocks(batch, centroids, turned):
                counts += np.bincount(nearest, minlength=len(counts))
                for c in np.unique(nearest):
                    total[c] += vectors[nearest == c].sum(axis=0)
        cluster, part = (x.ravel() for x in np.indices(total.shape))
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "part": part, "total": total.ravel(), "n": np.repeat(counts, total.shape[1])})

    return sums


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> Clusters:
    """Clusters of ``vectors(vec_id, embedding)`` after some rounds of k-means.

    Component x counts as floor(scale * x). The first centroids are the vectors
    whose SHA-256 of ``<seed>:<vec_id>`` is smallest; rows without vec_id come
    last there, and rows equal in vec_id are ordered by their vectors. Each round
    assigns every vector to the nearest centroid, the smaller number if tied, and
    then moves each centroid to the floor of its vectors' mean; one without
    vectors stays. At the end, vectors are assigned once more.

    Vectors that are null, have another length than ``size``, or hold null or
    non-finite components are left out, as are those with a scaled component
    beyond ``MAX_VALUE``. Repeated rows all count and are returned. With fewer
    vectors than ``clusters`` there are fewer centroids; with none, no rows.
    Other columns are ignored.
    """
    rows = _whole_numbers(vectors, size, scale)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = rows.orderBy(by_hash, "packed").limit(max(clusters, SAMPLE_ROWS)).select("packed").collect()
    sample = _matrix([r["packed"] for r in first], size)
    centroids = sample[:clusters]
    id_type = rows.schema["vec_id"].dataType.simpleString()
    if not first:
        return Clusters(rows.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids)
    turned = turn(sample)
    blocks = _blocks(rows, turned)
    for _ in range(rounds):
        parts = blocks.mapInArrow(_partial_sums(centroids, turned), "cluster long, part long, total long, n long")
        sums = parts.groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas()
        centroids = centroids.copy()
        centroids[sums["cluster"], sums["part"]] = sums["total"].to_numpy() // sums["n"].to_numpy()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(nearest, distance) for _, nearest, distance in _on_blocks(batch, centroids, turned)]
            if found:
                nearest, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column("ids").flatten(), pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return Clusters(blocks.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids)


def with_inertia(found: Clusters) -> DataFrame:
    """The members with their cluster's and the total sum of squared distances, and the centroid's SHA-256.

    The digest is that of the centroid's components in decimal, joined by commas.
    """
    members = stored(found.members, "cluster-members")
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row for each centroid at most
    total = sum(r["cluster_inertia"] for r in sums)
    digest = lambda c: hashlib.sha256(",".join(map(str, found.centroids[c].tolist())).encode()).hexdigest()
    known = [(r["cluster"], r["cluster_inertia"], total, digest(r["cluster"])) for r in sums]
    about = members.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
