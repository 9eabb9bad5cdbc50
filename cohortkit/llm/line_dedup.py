"""Remove lines that repeat earlier lines, exactly or nearly.

A line is a set of word shingles. An exact set-similarity join finds the pairs
with a Jaccard similarity of at least ``SIMILARITY``:

* The shingles of a line are ordered by how rare they are in all lines. Two
  sets that similar share a shingle in their first few, so only that prefix is
  looked up (prefix filter).
* A shared shingle's places in the two orders, and the sizes of the sets, bound
  what they can have in common (positional and length filters).
* Each set has a sketch of 256 bits. Every bit in which two sketches differ stands
  for a shingle that only one set has, so too many rule a pair out (bitmap filter).
* The pairs left are compared in full.

A line needs only one earlier match to go. So each line is first compared with
the earliest line that shares a shingle with it, which settles most lines of a
large group of variants; only those left are compared with all the others.

Rarity is counted over all lines of all texts, in a fixed number of hashed
counters. Any order that is the same for all lines gives the same result; a good
one only saves comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators import perhaps_among, stored, with_marks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bits of a shingle's hash that choose its counter.
COUNTER_BITS = 16
# Flags of the lines that need comparing: 8 MB, whatever the number of lines.
FLAG_BITS = 26
# Text that is hashed at once, in bytes; a longer line is hashed alone.
CHUNK_BYTES = 1 << 18
# Lines that are hashed at once; their numbers take 12 bits of a sort key.
CHUNK_LINES = 1 << 12

# Postings (a shingle, its line's key, its place) travel packed, in as many buckets of shingles.
BUCKET_BITS = 10
# Postings that are looked through at once; a quarter of them is packed at once, as that takes more memory for each.
ROUND_ROWS = 1 << 20

# Columns of a line's sketch, of 64 bits each.
SKETCH = ("bits_0", "bits_1", "bits_2", "bits_3")

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    if size > 2 * CHUNK_BYTES:
        return np.multiply.accumulate(np.full(size, base, np.uint64))
    if base not in _known_powers:
        _known_powers[base] = np.multiply.accumulate(np.full(2 * CHUNK_BYTES, base, np.uint64))
    return _known_powers[base][:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Line number and 64-bit hash of each shingle of lines of words with single blanks between.

    A line of fewer words than a shingle is one shingle.
    """
    text = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    ends = np.flatnonzero((text == 32) | (text == 10))
    starts = np.concatenate(([0], ends[:-1] + 1))
    products = text * _powers(_BASE, len(text))
    words = _mixed((np.add.reduceat(products, starts) - products[ends]) * _powers(pow(_BASE, -1, 1 << 64), len(text))[starts])
    runs = words.copy()  # of SHINGLE_WORDS words from each word on
    for k in range(1, SHINGLE_WORDS):
        runs[:-k] = runs[:-k] * np.uint64(_STEP) + words[k:]
    closes = np.flatnonzero(text[ends] == 10)
    length = np.diff(closes, prepend=-1)
    first = closes - length + 1
    own = np.maximum(1, length - SHINGLE_WORDS + 1)
    before = np.cumsum(own) - own
    hashes = runs[np.arange(own.sum()) + np.repeat(first - before, own)]
    short = np.flatnonzero(length < SHINGLE_WORDS)
    whole = words[first[short]]
    for k in range(1, SHINGLE_WORDS - 1):
        longer = length[short] > k
        whole[longer] = whole[longer] * np.uint64(_STEP) + words[first[short[longer]] + k]
    hashes[before[short]] = whole
    return np.repeat(np.arange(len(lines)), own), _mixed(hashes)


# What tells that some line may not have its words with single blanks between.
_UNEVEN = (b"  ", b" \n", b"\n ", b"\t", b"\r", b"\x0b", b"\x0c")


def plain_lines(text: bytes | None) -> list[bytes]:
    """Each line's words in lower case (A-Z), with single blanks between."""
    text = (text or b"").lower()
    lines = text.split(b"\n")
    if text[:1] == b" " or text[-1:] == b" " or any(x in text for x in _UNEVEN):
        return [b" ".join(line.split()) for line in lines]
    return lines


def rarest_first(line: np.ndarray, rarity: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """The order by line, then rarity (in steps of an eighth), then hash."""
    size = np.frexp(rarity.astype(np.float64))
    step = ((size[1].astype(np.uint64) << np.uint64(3)) | (size[0] * 16).astype(np.uint64) & np.uint64(7)) & np.uint64(511)
    key = (line.astype(np.uint64) << np.uint64(52)) | (step << np.uint64(43)) | (shingle >> np.uint64(21))
    by = np.argsort(key)
    tied = key[by[1:]] == key[by[:-1]]
    if np.any(tied & (shingle[by[1:]] != shingle[by[:-1]])):  # all bits are needed, very rarely
        return np.lexsort((shingle, step, line))
    return by


def _chunks(texts: pd.Series, seen: set[int], wanted: Callable[[int], bool]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Lines with words and their 64-bit keys, for keys that are wanted and not yet seen."""
    lines, keys, size = [], [], 0
    for text in texts:
        for line in plain_lines(text):
            key = xxhash.xxh3_64_intdigest(line)
            if not line or key in seen or not wanted(key):
                continue
            seen.add(key)
            lines.append(line)
            keys.append(key)
            size += len(line)
            if size >= CHUNK_BYTES or len(lines) == CHUNK_LINES:
                yield lines, np.array(keys, np.uint64)
                lines, keys, size = [], [], 0
    if lines:
        yield lines, np.array(keys, np.uint64)


def sketches(shingle: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """A bit for each of 256 groups of shingles, set if a line has one of them; lines begin at ``starts``."""
    bit, word = np.uint64(1) << (shingle & np.uint64(63)), shingle >> np.uint64(6) & np.uint64(3)
    return [np.bitwise_or.reduceat(np.where(word == w, bit, np.uint64(0)), starts).view(np.int64) for w in range(len(SKETCH))]


def _common(size_a: Column, size_b: Column) -> Column:
    """Fewest shared shingles with which two sets of these sizes are similar enough."""
    return F.ceil((size_a + size_b) * SIMILARITY / (1 + SIMILARITY) - 1e-9)


class Counters:
    """How many shingles of the added lines fall to each counter."""

    def __init__(self) -> None:
        self.total, self.lines, self.size = np.zeros(1 << COUNTER_BITS, np.int64), [], 0

    def add(self, line: bytes) -> None:
        self.lines.append(line)
        self.size += len(line)
        if self.size >= CHUNK_BYTES:
            self.count()

    def count(self) -> None:
        if self.lines:
            self.total += np.bincount((shingles(self.lines)[1] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(self.total))
            self.lines, self.size = [], 0


def packed_postings(parts: list[np.ndarray]) -> pd.DataFrame:
    """Postings, as columns of three rows each, in one packed row per bucket."""
    rows = np.concatenate(parts, axis=1)
    bucket = (rows[0].view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
    by = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[by], return_index=True)
    return pd.DataFrame({"bucket": used.astype(np.int32), "postings": [x.tobytes() for x in np.split(rows[:, by], starts[1:], axis=1)]})


def in_several_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of packed postings dealt by bucket, those whose shingle has several keys; one may come more than once.

    Between rounds one posting per shingle is kept, however many lines share it.
    """
    waiting: list[np.ndarray] = []
    held, is_shared = np.zeros((3, 0), np.int64), np.zeros(0, bool)

    def settle() -> pd.DataFrame:
        nonlocal held, is_shared
        rows = np.concatenate((held, *waiting), axis=1)
        known = np.concatenate((is_shared, np.zeros(rows.shape[1] - len(is_shared), bool)))
        by = np.argsort(rows[0])
        rows, known = rows[:, by], known[by]
        starts = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        shared = np.minimum.reduceat(rows[1], starts) != np.maximum.reduceat(rows[1], starts)
        shared |= np.logical_or.reduceat(known, starts)
        new = np.repeat(shared, np.diff(starts, append=len(by))) & ~known
        held, is_shared = rows[:, starts], shared  # those of shared shingles have been handed on
        waiting.clear()
        return pd.DataFrame(dict(zip(("shingle", "key", "size_and_place"), rows[:, new])))

    for batch in batches:
        for postings in batch["postings"]:
            waiting.append(np.frombuffer(postings, np.int64).reshape(3, -1))
            if sum(w.shape[1] for w in waiting) >= ROUND_ROWS:
                yield settle()
    if waiting:
        yield settle()


def _flags(keys: DataFrame) -> bytes:
    """A bit for each value of the first ``FLAG_BITS`` bits of a key, set if some key has it."""
    place = F.shiftrightunsigned("key", 64 - FLAG_BITS)
    words = keys.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    flags = np.zeros(1 << (FLAG_BITS - 6), "<i8")
    flags[found["word"].to_numpy()] = found["bits"].to_numpy()
    return flags.tobytes()


def similar_lines(docs: DataFrame, order: DataFrame, counts: np.ndarray) -> DataFrame:
    """Keys of the lines in ``docs(text)`` that are similar to an earlier, different line.

    ``order(line, first)`` has the place of each line's first occurrence; ``counts``
    are those of :class:`Counters`.
    """
    context = docs.sparkSession.sparkContext
    counts = context.broadcast(counts)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        waiting: list[np.ndarray] = []
        for batch in batches:
            for lines, keys in _chunks(batch["text"], seen, lambda key: True):
                line, shingle = shingles(lines)
                rarity = counts.value[(shingle >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                by = rarest_first(line, rarity, shingle)
                line, shingle = line[by], shingle[by]
                new = np.concatenate(([True], (line[1:] != line[:-1]) | (shingle[1:] != shingle[:-1])))
                line, shingle = line[new], shingle[new]
                size = np.bincount(line, minlength=len(lines))
                place = np.arange(len(line)) - (np.cumsum(size) - size)[line]
                short = place < (size - np.ceil(size * SIMILARITY - 1e-9) + 1)[line]
                waiting.append(np.stack((shingle[short].view(np.int64), keys[line[short]].view(np.int64), size[line[short]] << 32 | place[short])))
                if sum(w.shape[1] for w in waiting) >= ROUND_ROWS // 4:
                    yield packed_postings(waiting)
                    waiting.clear()
        if waiting:
            yield packed_postings(waiting)

    postings = docs.select("text").mapInPandas(prefixes, "bucket int, postings binary")
    shared = stored(
        postings.repartition("bucket").mapInPandas(in_several_lines, "shingle long, key long, size_and_place long"),
        "shared-shingles",
    )
    wanted = context.broadcast(_flags(shared))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        flags, shift = wanted.value, 64 - FLAG_BITS
        for batch in batches:
            for lines, keys in _chunks(batch["text"], seen, lambda key: flags[key >> shift + 3] >> (key >> shift & 7) & 1):
                line, shingle = shingles(lines)
                starts = np.flatnonzero(np.diff(line, prepend=-1))
                yield pd.DataFrame({
                    "key": keys.view(np.int64), "line": [xxhash.xxh3_128_digest(x) for x in lines],
                    **dict(zip(SKETCH, sketches(shingle, starts))), "shingles": np.split(shingle.view(np.int64), starts[1:]),
                })

    bits = ", ".join(f"{word} long" for word in SKETCH)
    lines = stored(docs.select("text").mapInPandas(sets, f"key long, line binary, {bits}, shingles array<long>"), "line-shingles")
    known = lines.drop("shingles").dropDuplicates(["line"]).join(order, "line")
    size, place = F.shiftright("size_and_place", 32).alias("size"), F.col("size_and_place").bitwiseAND(F.lit((1 << 32) - 1)).alias("place")
    places = shared.select("shingle", "key", size, place).join(known, "key").drop("key")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct(), "likely-pairs")
        either = pairs.select(F.explode(F.array("later", "earlier")).alias("line")).distinct()
        either = stored(either, "lines-to-compare")
        compared = perhaps_among(lines.select("line", "shingles"), either, ["line"]).join(either, "line", "left_semi").dropDuplicates(["line"])
        compared = stored(compared.select("line", F.array_distinct("shingles").alias("shingles")), "compared-lines")
        a, b = (compared.select(F.col("line").alias(n), F.col("shingles").alias(f"{n}_set")) for n in ("later", "earlier"))
        both = F.size(F.array_intersect("later_set", "earlier_set"))
        return (
            pairs.join(a, "later").join(b, "earlier")
            .where(both >= _common(F.size("later_set"), F.size("earlier_set")))
            .select(F.col("later").alias("line"))
            .distinct()
        )

    def likely(x: str, y: str) -> Column:
        """Whether lines that share a shingle may be similar, and the second is the earlier one."""
        size_x, size_y = F.col(f"{x}.size"), F.col(f"{y}.size")
        common, rest = _common(size_x, size_y), F.least(size_x - F.col(f"{x}.place"), size_y - F.col(f"{y}.place"))
        differing = reduce(add, [F.bit_count(F.col(f"{x}.{word}").bitwiseXOR(F.col(f"{y}.{word}"))) for word in SKETCH])
        return (
            (F.col(f"{y}.first") < F.col(f"{x}.first"))
            & (F.least(size_x, size_y) >= F.greatest(size_x, size_y) * SIMILARITY - 1e-9)
            & (rest >= common)
            & (differing <= size_x + size_y - 2 * common)
        )

    sharing = Window.partitionBy("shingle")
    posting = F.struct("first", "line", "size", "place", *SKETCH)
    places = places.select("shingle", posting.alias("x")).select("*", F.min("x").over(sharing).alias("y"), F.count(F.lit(1)).over(sharing).alias("n"))
    places = places.select("shingle", "x.*", F.when(likely("x", "y"), F.col("y.line")).alias("earliest"), ((F.col("n") > 2) & (F.col("x.first") != F.col("y.first"))).alias("has_others"))
    places = stored(places, "placed-shingles")
    settled = stored(similar(places.where("earliest is not null").select(F.col("line").alias("later"), F.col("earliest").alias("earlier"))), "similar-lines")
    rest = places.where("has_others").drop("earliest", "has_others")  # the earliest of each shingle have been compared with all
    x, y = rest.join(settled, "line", "left_anti").alias("x"), rest.alias("y")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & likely("x", "y"))
    others = stored(similar(pairs.select(F.col("x.line").alias("later"), F.col("y.line").alias("earlier"))), "similar-lines")
    return settled.unionByName(others)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with columns ``n_lines`` and ``repeated``, the numbers of the lines to remove.

    Lines end at newlines and are compared by their words, A-Z in lower case. A
    line goes if the same words, or a similar line, occur earlier: in a document
    with a smaller doc_id (nulls last), or further up. Lines without words
    stay. Rows equal in doc_id and text count as one document. Null texts have
    no lines. Columns already named like the new ones are replaced.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = Counters()
        for batch in batches:
            at, numbers, keys = [], [], []
            for i, text in enumerate(batch["text"]):
                for n, line in enumerate(plain_lines(text)):
                    if line:
                        at.append(i)
                        numbers.append(n)
                        keys.append(xxhash.xxh3_128_digest(line))
                        counters.add(line)
            out = batch[["doc_id", "digest"]].iloc[at].reset_index(drop=True)
            yield out.assign(number=numbers, line=keys, counter=None, n=None)
        counters.count()
        used = np.flatnonzero(counters.total)
        yield pd.DataFrame({"doc_id": None, "digest": None, "number": None, "line": None, "counter": used, "n": counters.total[used]})

    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    place = F.when(F.col("line").isNotNull(), F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest", "number"))
    found = stored(
        texts.mapInPandas(occurrences, f"doc_id {id_type}, digest long, number int, line binary, counter long, n long").select("line", place.alias("place"), "counter", "n"),
        "line-places",
    )
    known = found.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[known["counter"].to_numpy()] = known["n"].to_numpy()
    lines = found.where("line is not null").select("line", "place")
    order = stored(lines.groupBy("line").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")), "distinct-lines")
    near = similar_lines(texts, order.select("line", "first"), counts)
    # Of a similar line every occurrence goes, of others all but the first; a line may be here for both reasons.
    suspects = stored(order.where("times > 1").select("line", "first").unionByName(near.select("line", F.lit(None).cast(order.schema["first"].dataType).alias("first"))), "suspected-lines")
    gone = (
        perhaps_among(lines, suspects, ["line"]).join(suspects, "line")
        .where(F.col("first").isNull() | (F.col("place") != F.col("first")))
        .groupBy("place.doc_id", "place.digest")
        .agg(F.sort_array(F.collect_set("place.number")).alias("repeated"))
    )
    gone = stored(gone.withColumnRenamed("digest", "text_digest"), "repeated-lines")
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "repeated")]
    rows = docs.select(F.struct(*others).alias("row"), "doc_id", F.xxhash64("text").alias("text_digest"))
    # Only documents that may have repeated lines are shuffled to them.
    rows = with_marks(rows, gone, ["doc_id", "text_digest"], "has_repeats")
    same = rows["doc_id"].eqNullSafe(gone["doc_id"]) & (rows["text_digest"] == gone["text_digest"])
    changed = rows.where("has_repeats").join(gone, same, "left").select("row", "repeated")
    return changed.unionByName(rows.where("not has_repeats").select("row", F.lit(None).cast("array<int>").alias("repeated"))).select(
        "row.*",
        F.coalesce(F.size(F.split("row.text", "\n", -1)), F.lit(0)).alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"),
    )


def without_lines(text: str | Column, numbers: str | Column) -> Column:
    """The text without the lines of these numbers; null stays null."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        out = []
        for t, gone in zip(texts, map(set, dropped)):
            out.append("\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone) if gone else t)
        return pd.Series(out, dtype=object)

    return cut.asNondeterministic()(text, numbers)  # so that a filter on the result doesn't run it again


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed; documents of which no word is left go.

    Documents that had no words before stay as they are.
    """
    rows = repeated_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    rows = rows.withColumn("text", without_lines("text", "repeated")).where((F.size("repeated") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
