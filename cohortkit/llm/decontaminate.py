"""Find and remove passages of benchmark items in documents.

The benchmark's word windows go to every task as a hash set. A document is
scanned in steps of half a window: each window that occurs in it holds one of
the half-windows at those steps whole, so only where a half-window of the
benchmark is met are the whole windows around it looked up. The set is sent
only up to a fixed number of windows; a larger benchmark is scanned for in
several passes, each with a set of that size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import WORD, plain_words
from cohortkit.operators import stored

WINDOW_WORDS = 13
# Windows sent to every task at once, about 100 bytes each.
WINDOWS_PER_PASS = 1_000_000
# A document goes as a whole if at least one in so many of its words is hit.
HIT_WORDS_LIMIT = 20

FOUND_TYPE = "struct<n_words:long,spans:array<struct<first:long,last:long>>,items:array<string>,rest:string>"


class Windows(NamedTuple):
    """By length in words: each window's items, and the half-windows that announce one."""

    items: dict[int, dict[bytes, set[str]]]
    halves: dict[int, set[bytes]]


def windows_of(text: str | None, size: int) -> list[bytes]:
    """All runs of ``size`` words; the whole text if it has fewer; none without words."""
    words = plain_words(text)
    size = min(size, len(words))
    return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if size else []


def lookup(rows: list[tuple[bytes, str | None]]) -> Windows:
    found = Windows(defaultdict(lambda: defaultdict(set)), defaultdict(set))
    for window, item in rows:
        words = bytes(window).split(b" ")
        n, half = len(words), (len(words) + 1) // 2
        found.items[n][bytes(window)] |= set() if item is None else {item}
        found.halves[n].update(b" ".join(words[i : i + half]) for i in range(n - half + 1))
    return Windows({n: dict(x) for n, x in found.items.items()}, dict(found.halves))


def occurrences(words: list[bytes], windows: Windows) -> Iterator[tuple[int, int, set[str]]]:
    """First word, last word + 1 and items of each window of the benchmark in ``words``."""
    for n, halves in windows.halves.items():
        half, looked_up = (n + 1) // 2, 0
        for i in range(0, len(words) - half + 1, half):
            if b" ".join(words[i : i + half]) in halves:
                for start in range(max(looked_up, i + half - n), min(i, len(words) - n) + 1):
                    items = windows.items[n].get(b" ".join(words[start : start + n]))
                    if items is not None:
                        yield start, start + n, items
                looked_up = i + 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in the fewest spans, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``docs`` with a column ``found``: number of words, hit spans, item ids and the rest of the text.

    A word is hit if it is in any occurrence of a window of ``benchmark(item_id,
    text)``: ``window_words`` consecutive words of an item, or all words of a
    shorter one. Spans are half-open word positions, merged and in order; items
    are distinct, sorted as strings. The rest is null where nothing is hit. Null and empty texts have no words. Items
    without id count for hits only. A column already named ``found`` is replaced.
    """

    @F.pandas_udf("array<binary>")
    def item_windows(texts: pd.Series) -> pd.Series:
        return pd.Series([windows_of(t, window_words) for t in texts], dtype=object)

    windows = stored(
        benchmark.select(F.explode(item_windows("text")).alias("window"), F.col("item_id").cast("string").alias("item")).distinct(),
        "benchmark-windows",
    )
    passes = max(1, -(-windows.count() // windows_per_pass))
    docs = docs.withColumn("found", F.lit(None).cast(FOUND_TYPE))
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).collect()
        known = docs.sparkSession.sparkContext.broadcast([(bytes(r.window), r.item) for r in part])
        docs = docs.withColumn("found", _scan(known)("text", "found"))
        if k + 1 < passes:
            docs = stored(docs, "partly-scanned")
    return docs


def _scan(known):
    @F.pandas_udf(FOUND_TYPE)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        windows = lookup(known.value)
        for texts, before in batches:
            rows = []
            for text, spans, items in zip(texts, before["spans"], before["items"]):
                words = plain_words(text)
                hits = [(s["first"], s["last"]) for s in spans] if isinstance(spans, np.ndarray) else []
                names = set(items) if isinstance(items, np.ndarray) else set()
                for first, last, found in occurrences(words, windows):
                    hits.append((first, last))
                    names |= found
                hits = merged(hits)
                rest = without_spans(text, hits) if hits else None
                rows.append((len(words), [{"first": a, "last": b} for a, b in hits], sorted(names), rest))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items", "rest"])

    return scan.asNondeterministic()  # so that a filter on the result doesn't scan again


def hit_words(found: str = "found") -> Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def is_contaminated(found: str = "found") -> Column:
    """At least one word in ``HIT_WORDS_LIMIT`` is hit."""
    return (hit_words(found) > 0) & (hit_words(found) * HIT_WORDS_LIMIT >= F.col(f"{found}.n_words"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words and what lies between the words of each."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : words[first][0]])
        at = words[last - 1][1]
    return "".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without contaminated documents, and without the passages hit in the others."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = find_overlaps(rows, benchmark, window_words).where(~is_contaminated())
    return found.select(*[F.coalesce("found.rest", "text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
