"""Near-duplicate embeddings by randomised-rotation binary codes.

Each vector is scaled to length 1, rotated at random and reduced to the signs
of its components, with one stored correction factor: the dot product of the
rotated vector with its own sign vector. Dividing a dot product with the signs
by that factor gives an unbiased estimate of the inner product with the vector
itself, with a known error bound. Within a group, pairs whose upper bound is
below the threshold are dropped; all others are computed exactly.

Groups come from the same kind of code: vectors that agree in some run of sign
bits meet. The run is about as long as leaves ``GROUP_ROWS`` vectors in a group,
and there are as many runs as find a pair right at the threshold with
probability ``recall``; closer pairs are found more surely.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.buckets import paired_blocks
from cohortkit.operators import connected_components, stored

# Vectors that share a run of sign bits by chance, on average.
GROUP_ROWS = 512
# Vectors compared with as many others in one task.
BLOCK_ROWS = 2048
# Width of the confidence bounds in standard errors; one pair in ten million falls outside.
ERROR_WIDTH = 5.3
SEED = 7

LINKS_TYPE = "vector string, links long, linked string"


class Plan(NamedTuple):
    """How many sign bits make a run, and how many runs there are."""

    bits: int
    runs: int


def plan(vectors: int, threshold: float, recall: float) -> Plan:
    bits = max(0, math.ceil(math.log2(max(1, vectors) / GROUP_ROWS)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return Plan(bits, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together)))


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same one for each ``number`` in every task."""
    q, r = np.linalg.qr(np.random.default_rng((SEED, size, number)).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def packed(vector) -> bytes | None:
    """The components as doubles; None for a vector that is null, zero or has null or non-finite components."""
    if vector is None or not len(vector) or any(x is None for x in vector):
        return None
    values = np.asarray(vector, np.float64) + 0.0  # -0.0 becomes 0.0
    return values.tobytes() if np.isfinite(values).all() and values.any() else None


def run_keys(units: np.ndarray, how: Plan) -> np.ndarray:
    """The key of each vector in each run: its sign bits there, as a number."""
    size = units.shape[1]
    rotations = range(-(-how.bits * how.runs // size))
    signs = np.concatenate([units @ rotation(size, 1 + k).T > 0 for k in rotations] or [np.zeros((len(units), 0), bool)], axis=1)
    runs = signs[:, : how.bits * how.runs].reshape(len(units), how.runs, how.bits)
    return runs @ (1 << np.arange(how.bits, dtype=np.int64))


def linked(units: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of the unit vectors have a cosine of at least ``threshold``."""
    size = units.shape[1]
    turned = others @ rotation(size, 0).T
    signs = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factors = np.einsum("ij,ij->i", signs, turned)
    estimate = (units @ rotation(size, 0).T) @ signs.T / factors
    bound = ERROR_WIDTH * np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors**2 / max(1, size - 1))
    near = estimate + bound + 1e-9 >= threshold
    a, b = np.nonzero(near)
    for at in range(0, len(a), 1 << 18):
        part = slice(at, at + (1 << 18))
        near[a[part], b[part]] = np.einsum("ij,ij->i", units[a[part]], others[b[part]]) >= threshold
    return near


def spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all that the symmetric matrix ``near`` connects."""
    rest, pairs = np.ones(len(near), bool), []
    for root in range(len(near)):
        if not rest[root]:
            continue
        rest[root], reached = False, [root]
        while reached:
            found = np.flatnonzero(near[reached.pop()] & rest)
            rest[found] = False
            reached.extend(found.tolist())
            pairs.extend((root, x) for x in found.tolist())
    return pairs


def embedding_groups(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.9999) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> ``(vec_id, n_links, component_id)``, one row per input row.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component_id`` is the smallest vec_id that links lead to, the row's own
    included. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Equal
    vectors are compared as one. Other columns are ignored.
    """

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        return pd.Series([packed(v) for v in values], dtype=object)

    rows = stored(vectors.select("vec_id", pack("embedding").alias("packed")), "packed-vectors")
    digest = F.sha2("packed", 256).alias("vector")
    known = rows.where("packed is not null").groupBy(digest).agg(
        F.first("packed").alias("packed"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    known = stored(known.withColumn("size", F.octet_length("packed")), "distinct-vectors")
    how = plan(known.count(), threshold, recall)

    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        keys: list[list[int]] = [[]] * len(values)
        for _, same in values.reset_index(drop=True).groupby(values.map(len).to_numpy()):
            for i, own in zip(same.index, run_keys(_units(same), how).tolist()):
                keys[i] = own
        return pd.Series(keys, dtype=object)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one_block, run = group["low"].iloc[0] == group["high"].iloc[0], int(group["run"].iloc[0])
        first = group["block"] == group["low"]
        a, b = (group, group) if one_block else (group[first], group[~first])
        if a.empty or b.empty:
            return pd.DataFrame({"vector": [], "links": [], "linked": []})
        near = linked(_units(a["packed"]), _units(b["packed"]), threshold)
        keys_a, keys_b = (np.stack(x["keys"].to_numpy()) for x in (a, b))
        for earlier in range(run):  # a pair counts only in the first run that it shares
            near &= keys_a[:, earlier, None] != keys_b[None, :, earlier]
        copies_a, copies_b = a["copies"].to_numpy(), b["copies"].to_numpy()
        if one_block:
            near |= near.T
            np.fill_diagonal(near, False)
            names, links, pairs = a["vector"].to_numpy(), near @ copies_a, spanning(near)
        else:
            names = np.concatenate((a["vector"], b["vector"]))
            links = np.concatenate((near @ copies_b, copies_a @ near))
            whole = np.zeros((len(names), len(names)), bool)
            whole[: len(a), len(a) :] = near
            pairs = spanning(whole | whole.T)
        root = {x: names[r] for r, x in pairs}
        out = pd.DataFrame({"vector": names, "links": links, "linked": [root.get(i) for i in range(len(names))]})
        return out[out["links"] > 0]

    members = known.select("vector", "packed", "copies", "size", keys_of("packed").alias("keys"))
    members = members.select("*", F.posexplode("keys").alias("run", "key"))
    found = stored(
        paired_blocks(members, ["size", "run", "key"], "vector", BLOCK_ROWS)
        .groupBy("size", "run", "key", "low", "high")
        .applyInPandas(compare, LINKS_TYPE),
        "vector-links",
    )
    counts = found.groupBy("vector").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vector").alias("src"), F.col("linked").alias("dst")))
    grouped = known.join(components, F.col("vector") == F.col("node"), "left").join(counts, "vector", "left").select(
        "vector", "first_id", F.coalesce("component", "vector").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        rows.select("vec_id", digest)
        .join(grouped.join(firsts, "component").select("vector", "n_links", "component_id"), "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )


def _units(values: pd.Series) -> np.ndarray:
    """Packed vectors of one size as rows of length 1."""
    rows = np.frombuffer(b"".join(map(bytes, values)), np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
