"""Near-duplicate documents by SimHash, linked through covering tables.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Documents link if their fingerprints differ in few bits. Covering
locality-sensitive hashing finds those pairs: each of the 64 bit positions is
given a non-zero vector over GF(2) of radius + 1 components, and each non-zero
vector v of the same length makes a mask of the positions whose vector has an
odd dot product with v. Any ``radius`` positions span less than the whole
space, so some v is orthogonal to them all: its mask ignores exactly the bits
in which such a pair differs, and the pair collides in that table. Nothing is
left to chance, and every collision is checked by its bit distance.

Equal fingerprints are collapsed before the search, so groups of copies cost
one row, and each bucket sends on a spanning set of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.buckets import paired_blocks
from cohortkit.operators import connected_components, stored

BITS = 64
HASH_SEED = 42
# Fingerprints compared in one go; larger buckets are split into pairs of blocks.
BLOCK_ROWS = 8192
# Fingerprints that one task looks up in all tables, which bounds the buckets that it counts.
TASK_PRINTS = 1 << 14
# Shingles whose bits are counted at once, which bounds the memory of a very long text.
COUNT_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle. Repeated shingles count repeatedly.
    """
    line = b" ".join((text or "").encode().lower().split())
    if not line:
        return 0
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    size = min(shingle_words, len(blanks) + 1)
    starts = np.concatenate(([0], blanks + 1))
    ends = np.concatenate((blanks, [len(line)]))
    total = len(starts) - size + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, COUNT_ROWS):
        spans = zip(starts[at : min(at + COUNT_ROWS, total)].tolist(), ends[at + size - 1 : at + size - 1 + COUNT_ROWS].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """One signed 64-bit mask per table; any two fingerprints within ``radius`` agree under one of them."""
    vectors = (1 << (radius + 1)) - 1
    return [
        int(np.packbits([(1 + i % vectors & v).bit_count() % 2 for i in range(BITS)], bitorder="little").view("<i8")[0])
        for v in range(1, vectors + 1)
    ]


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs (as signed numbers) that connect all that links within ``radius`` bits connect, fewer than there are prints."""
    rest = prints  # unsigned, as the sign of a number isn't counted among its bits
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found = rest[near]
                yield from ((int(root.view(np.int64)), x) for x in found.view(np.int64).tolist())
                reached.extend(found)
                rest = rest[~near]


def simhash_groups(docs: DataFrame, shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, fingerprint, component_id)``, one row per input row.

    ``fingerprint`` is a signed 64-bit number. ``component_id`` is the smallest
    doc_id that can be reached over links, the document's own included; rows
    without doc_id take part in links and are null only where no linked row has
    an id. Null and empty texts have fingerprint 0, linked like any other. Any
    other columns of ``docs`` are ignored, whatever their names.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def links_of(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"src": a, "dst": b} for a, b in spanning_links(np.asarray(g, np.int64).view(np.uint64), max_distance)] for g in groups])

    marked = stored(docs.select("doc_id", prints_of("text").alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # Fingerprints are so small that Spark would give them all to one task, and each becomes a row per table.
    masked = prints.repartition(-(-marked.count() // TASK_PRINTS) or 1).select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(max_distance)])).alias("table", "bucket"),
    )
    links = (
        paired_blocks(masked, ["table", "bucket"], "fingerprint", BLOCK_ROWS)
        .repartition("table", "bucket", "low", "high")  # else one task may get all blocks of a large bucket
        .groupBy("table", "bucket", "low", "high")
        .agg(F.collect_list("fingerprint").alias("group"))
        .select(F.explode(links_of("group")).alias("link"))
        .select("link.*")
        .distinct()
    )
    grouped = prints.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their near-duplicate group, with all columns.

    Rows that share a doc_id are one document: they stay if any of them is the
    first of its group. Of a group in which no row has a doc_id, one row
    stays; other rows without doc_id go.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.where("doc_id is not null")
    groups = simhash_groups(docs.select("doc_id", "text"), shingle_words, max_distance)
    # Few documents go, as a rule: looking those up leaves the texts where they are.
    gone = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("gone_id")).agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    gone = stored(gone.where("not kept").select("gone_id"), "dropped-ids")
    first = known.join(gone, known["doc_id"] == gone["gone_id"], "left_anti")
    unknown = stored(docs.where("doc_id is null"), "documents-without-id")
    if unknown.isEmpty():
        return first
    # Texts stand in for the ids that are missing, after all real ones.
    name = F.when(F.col("doc_id").isNull(), F.concat(F.lit("1"), F.sha2(text, 256))).otherwise("0")
    named = simhash_groups(docs.select(name.alias("doc_id"), "text"), shingle_words, max_distance)
    alone = named.where("doc_id = component_id and doc_id != '0'").select(F.col("doc_id").alias("kept_id")).distinct()
    ones = unknown.join(alone, F.concat(F.lit("1"), F.sha2(text, 256)) == F.col("kept_id"), "left_semi")
    return first.unionByName(ones.dropDuplicates(["text"]))
