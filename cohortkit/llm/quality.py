"""Reject unwanted documents: evidence in the text, with priors learnt per site.

A document's evidence is the log-likelihood ratio that a sparse logistic model
gives for its whole text. Every word present counts, as do the stems of words, so
that inflected and compound forms are known by their beginnings, and a few
measures of form (symbols, capitals, repeated words). Every labelled document is
learnt from: they are dealt into parts of bounded size, each part gives a model,
and the mean of these models is used.

The prior comes from where the document was found, by hierarchical empirical
Bayes: the unwanted share of all documents is shrunk toward that of the labelled
ones, each host's toward the global share, and each path's toward its host's, with
a strength estimated from how much hosts really differ. Sparse sites so fall
back on what is known above them. A document's own text is left out of the
shares that make its prior, so it counts once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import plain_words
from cohortkit.operators import perhaps_among, stored

# Labelled documents that one task learns from, about; so many parts as that needs are learnt from in parallel.
TRAINING_ROWS = 10_000
# A feature needs so many labelled documents to count.
LEAST_SUPPORT = 3
# Weights that gain less than this in mean log-likelihood are 0; steps in which they are learnt.
PENALTY, LEARNING_STEPS = 3e-4, 400
# Numbers that are summed at once while learning.
BLOCK = 1 << 16
# Bytes of a word's beginnings that are features.
STEM_BYTES = (4, 6, 8)
# Steps in which measures of form become features: at least 1/2, 1/4, ... of the text.
FORM_STEPS = 7
# Bounds of the prior's strength, in documents.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 10_000.0
REJECT_FROM = 0.5

_SYMBOLS = b"#$%&*!|@^~<>{}[]\\+=_"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def features(text: str | None) -> set[int]:
    """32-bit hashes of a text's words, their stems and the steps that its form reaches."""
    raw, words = (text or "").encode(), plain_words(text)
    names = set(words)
    names |= {word[:size] for word in names for size in STEM_BYTES}
    shares = {
        b"symbols": (len(raw) - len(raw.translate(None, _SYMBOLS))) / max(1, len(raw)),
        b"capitals": (len(raw) - len(raw.translate(None, _CAPITALS))) / max(1, len(raw)),
        b"repeats": sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words)),
    }
    names |= {b"%s >= 1/%d" % (name, 1 << k) for name, share in shares.items() for k in range(1, FORM_STEPS + 1) if share >= 0.5**k}
    return set(map(xxhash.xxh32_intdigest, names))


class Model(NamedTuple):
    """What each feature adds to the log odds of being unwanted."""

    weights: dict[int, float]
    intercept: float
    base: float  # log odds of being unwanted among the labelled documents

    def evidence(self, present: set[int]) -> float:
        return math.fsum(self.weights[f] for f in present & self.weights.keys()) + self.intercept - self.base


def _log_odds(unwanted: int, rows: int) -> float:
    return float(np.log((unwanted + 0.5) / (rows - unwanted + 0.5)))


def _totals(index: np.ndarray, sizes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Of values, the sums of ``values[index]`` over consecutive groups of these sizes, in blocks that stay in the processor's cache."""
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    cuts = np.flatnonzero(np.diff(starts // BLOCK, prepend=-1))
    blocks = [(index[at[0] : end], at - at[0]) for at, end in zip(np.split(starts, cuts[1:]), [*starts[cuts[1:]], len(index)])]

    def totals(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(sizes))
        out[filled] = np.concatenate([np.add.reduceat(values[part], at) for part, at in blocks])
        return out

    return totals


def learn(features: np.ndarray, sizes: np.ndarray, unwanted: np.ndarray) -> Model:
    """Fit the features of all documents, one after another, how many each has, and which are unwanted.

    Logistic regression with an absolute-value penalty, by accelerated proximal gradient steps.
    """
    rows, base = len(sizes), _log_odds(unwanted.sum(), len(sizes))
    known, column, support = np.unique(features, return_inverse=True, return_counts=True)
    often = support >= LEAST_SUPPORT
    if not often.any():
        return Model({}, base, base)
    row = np.repeat(np.arange(rows), sizes)[often[column]]
    column = (np.cumsum(often) - 1)[column[often[column]]]
    known = known[often]
    total_by_row = _totals(column, np.bincount(row, minlength=rows))
    total_by_feature = _totals(row[np.argsort(column, kind="stable")], np.bincount(column))

    direction = np.ones(len(known))
    for _ in range(20):  # the largest curvature bounds the step
        direction = total_by_feature(total_by_row(direction / np.linalg.norm(direction)))
    step = 1 / (np.linalg.norm(direction) / 4 / rows + 1)

    weights = ahead = np.zeros(len(known))
    intercept = intercept_ahead = base
    momentum = 1.0
    for _ in range(LEARNING_STEPS):
        error = 1 / (1 + np.exp(-(total_by_row(ahead) + intercept_ahead))) - unwanted
        moved = ahead - step * total_by_feature(error) / rows
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        intercept_moved = intercept_ahead - step * error.mean()
        following = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / following
        ahead, intercept_ahead = moved + push * (moved - weights), intercept_moved + push * (intercept_moved - intercept)
        weights, intercept, momentum = moved, intercept_moved, following
    used = weights != 0
    return Model(dict(zip(known[used].tolist(), weights[used].tolist())), float(intercept), base)


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from all ``docs(doc_id, text)`` that have ``labels(doc_id, quality, toxic)``.

    Unwanted means quality 0 or toxic 1. Rows with neither label are no labels.
    ``training_rows`` is about how many documents a part has; weights are the
    means over all parts, by their numbers of documents. Texts stay where they
    are: only the features of labelled documents are shuffled, once, and meet
    their labels in the part that learns from them.
    """

    @F.pandas_udf("array<int>")
    def features_of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(list(features(t)), np.uint32).view(np.int32) for t in texts], dtype=object)

    unwanted = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    doc_id = F.col("doc_id").cast("string").alias("doc_id")
    labelled = labels.where("doc_id is not null and coalesce(quality, toxic) is not null").select(doc_id, unwanted.alias("unwanted"))
    texts = docs.select(doc_id, "text")
    total, n_unwanted = texts.join(labelled, "doc_id").agg(F.count(F.lit(1)), F.coalesce(F.count_if("unwanted"), F.lit(0))).first()
    base = _log_odds(n_unwanted, total)

    def learn_part(docs: pa.Table, labels: pa.Table) -> pa.Table:
        rows = docs.select(["doc_id"]).append_column("row", pa.array(np.arange(docs.num_rows)))
        rows = rows.join(labels.select(["doc_id", "unwanted"]), "doc_id", join_type="inner").sort_by("row")
        lists = docs["features"].combine_chunks().take(rows["row"].combine_chunks())
        model = learn(lists.flatten().to_numpy().view(np.uint32), lists.value_lengths().to_numpy(), rows["unwanted"].to_numpy().astype(bool))
        weights = np.array([model.intercept, *model.weights.values()]) * (rows.num_rows / max(1, total))
        return pa.table({"feature": pa.array([None, *model.weights], pa.int64()), "weight": weights})

    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-total // training_rows)))).alias("part")
    known = perhaps_among(texts, labelled, ["doc_id"]).select(part, "doc_id", features_of("text").alias("features"))
    parts = known.groupBy("part").cogroup(labelled.select(part, "doc_id", "unwanted").groupBy("part"))
    learnt = stored(parts.applyInArrow(learn_part, "feature long, weight double").groupBy("feature").agg(F.sum("weight").alias("weight")), "learnt-weights")
    found = learnt.toArrow()
    weights = dict(zip(found["feature"].to_pylist(), found["weight"].to_pylist()))
    return Model(weights, weights.pop(None, base), base)


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _share(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def with_evidence(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the ``evidence`` in their ``text``; null and empty texts have no features."""

    @F.pandas_udf("double")
    def evidence_of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(features(t)) for t in texts], dtype="float64")

    return docs.withColumn("evidence", evidence_of("text"))


def with_posterior(docs: DataFrame, base: float, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` that have ``evidence`` with ``prior``, ``posterior`` and ``rejected``.

    ``posterior`` is the probability that the document is unwanted, and
    ``rejected`` whether it is at least one half. ``base`` is the model's. Null
    hosts and paths count as empty ones. Columns already named like the new
    ones are replaced. ``docs`` is read twice, so pass a stored table.
    """
    site_host, site_path, own = F.coalesce(docs[host], F.lit("")), F.coalesce(docs[path], F.lit("")), _share(docs["evidence"] + base)
    paths = stored(
        docs.groupBy(site_host.alias("site_host"), site_path.alias("site_path")).agg(F.sum(own).alias("path_unwanted"), F.count(F.lit(1)).alias("path_n")),
        "site-paths",
    )
    hosts = stored(paths.groupBy("site_host").agg(F.sum("path_unwanted").alias("host_unwanted"), F.sum("path_n").alias("host_n")), "site-hosts")
    share = F.col("host_unwanted") / F.col("host_n")
    seen = hosts.agg(
        F.coalesce(F.sum("host_unwanted"), F.lit(0.0)).alias("unwanted"),
        F.coalesce(F.sum("host_n"), F.lit(0)).alias("n"),
        F.coalesce(F.var_pop(share), F.lit(0.0)).alias("spread"),
        F.coalesce(F.avg(1 / F.col("host_n")), F.lit(0.0)).alias("noise"),
    ).first()
    mean = min(max(seen["unwanted"] / max(1, seen["n"]), 1e-4), 1 - 1e-4)
    between = seen["spread"] - mean * (1 - mean) * seen["noise"]
    strength = min(max(mean * (1 - mean) / max(between, 1e-9) - 1, LEAST_STRENGTH), MOST_STRENGTH)

    def of_others(unwanted: Column, n: Column, toward: Column) -> Column:
        return (F.greatest(unwanted - own, F.lit(0.0)) + strength * toward) / (n - 1 + strength)

    labelled = 1 / (1 + math.exp(-base))
    prior = of_others(F.lit(seen["unwanted"]), F.lit(seen["n"]), F.lit(labelled))
    for level in ("host", "path"):
        prior = of_others(F.col(f"sites.{level}_unwanted"), F.col(f"sites.{level}_n"), prior)
    sites = paths.join(hosts, "site_host").select("site_host", "site_path", F.struct("path_unwanted", "path_n", "host_unwanted", "host_n").alias("sites"))
    new = ("prior", "posterior", "rejected")
    return (
        docs.join(sites, (site_host == sites["site_host"]) & (site_path == sites["site_path"]), "left")
        .select(*[docs[c] for c in docs.columns if c.lower() not in new], prior.alias("prior"))
        .withColumn("posterior", _share(_odds(F.col("prior")) + F.col("evidence")))
        .withColumn("rejected", F.col("posterior") >= REJECT_FROM)
    )


def score(docs: DataFrame, model: Model, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with ``evidence``, ``prior``, ``posterior`` and ``rejected``; each text is scored once."""
    return with_posterior(stored(with_evidence(docs, model), "text-evidence"), model.base, host, path)
