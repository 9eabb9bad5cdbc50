"""Byte-pair encoding of whole texts, long ones in parallel, and decoding.

A long text is halved until its pieces are short. The pieces are encoded
wherever Spark runs them, then joined two by two, as a tree. At each join the
text around the seam is encoded again, in a window that grows until its first
tokens are the left side's own and its last tokens the right side's. From
there on both sides stand as they are: in byte-pair encoding a sequence of
tokens is the encoding of its text if each neighbouring pair is, and all pairs
then come from one of the three encodings. So the ids equal those of encoding
the text in one go.

Ids are packed as little-endian unsigned 32-bit integers, the form in which
token files are usually stored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text into words, and their one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKEN = "<|endoftext|>"

# Bytes of the longest text, or piece of one, that is encoded in one go.
PIECE_BYTES = 1 << 15
# Bytes of the first window on each side of a seam; it covers the special token.
SEAM_BYTES = 64
# Tokens in which a window must agree with each side.
AGREEING_TOKENS = 4


class Codec:
    """Encodes and decodes with a rank file: lines of a token in base 64 and its id."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, rank_file.splitlines())}
        special = len(ranks)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: special})
        self.lengths = np.zeros(special + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.lengths[special] = len(SPECIAL_TOKEN)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())

    def boundaries(self, ids: np.ndarray, start: int) -> np.ndarray:
        """First byte of each token, and the end of the last."""
        return start + np.concatenate(([0], np.cumsum(self.lengths[ids])))


def join_encoded(codec: Codec, text: bytes, left: np.ndarray, right: np.ndarray, start: int, seam: int, end: int) -> np.ndarray:
    """The ids of ``text[start:end]`` from those of its parts before and after ``seam``."""

    def begins_character(at: int) -> bool:
        return at == end or text[at] & 0xC0 != 0x80

    starts, stops = codec.boundaries(left, start), codec.boundaries(right, seam)
    reach, n = SEAM_BYTES, AGREEING_TOKENS
    while True:
        i = max(0, int(np.searchsorted(starts, seam - reach, "right")) - 1)
        while not begins_character(starts[i]):
            i -= 1
        j = min(len(right), int(np.searchsorted(stops, seam + reach)))
        while not begins_character(stops[j]):
            j += 1
        window = codec.encode(text[starts[i] : stops[j]].decode())
        agrees_left = i == 0 or np.array_equal(window[:n], left[i : i + n])
        agrees_right = j == len(right) or (j >= n and np.array_equal(window[-n:], right[j - n : j]))
        if agrees_left and agrees_right:
            return np.concatenate((left[:i], window, right[j:]))
        reach *= 2


def middle(text: bytes, start: int, end: int) -> int:
    """About half way from ``start`` to ``end``, where a character begins."""
    at = (start + end) // 2
    while text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def pieces(text: bytes, start: int, end: int) -> list[tuple[int, int]]:
    """Halves of halves, until none is longer than ``PIECE_BYTES``."""
    if end - start <= PIECE_BYTES:
        return [(start, end)]
    at = middle(text, start, end)
    return pieces(text, start, at) + pieces(text, at, end)


def join_tree(codec: Codec, text: bytes, encoded: dict[int, np.ndarray], start: int, end: int) -> np.ndarray:
    """Join the ids of the pieces of ``text[start:end]``, which ``encoded`` holds by first byte."""
    if end - start <= PIECE_BYTES:
        return encoded[start]
    at = middle(text, start, end)
    left, right = join_tree(codec, text, encoded, start, at), join_tree(codec, text, encoded, at, end)
    return join_encoded(codec, text, left, right, start, at, end)


def encode(docs: DataFrame, rank_file: str, text: str = "text", into: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the packed ids of its ``text`` column in a binary column ``into``.

    With ``decoded``, a column of that name has the text that the ids decode to,
    to check the round trip in the same pass. The special token's string in a
    text becomes that token; none is added. Null and empty texts have empty ids.
    Equal long texts are encoded once. Columns already named like the new ones
    are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def results(codec: Codec, ids: Iterator[np.ndarray]) -> pd.DataFrame:
        rows = [(x.astype("<u4").tobytes(), codec.decode(x) if decoded else None) for x in ids]
        return pd.DataFrame(rows, columns=["ids", "back"], dtype=object)

    @F.pandas_udf("struct<ids:binary,back:string>")
    def short_ids(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for texts in batches:
            yield results(codec, (codec.encode(t or "") for t in texts))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, whole in zip(batch["digest"], map(str.encode, batch["whole"])):
                for a, b in pieces(whole, 0, len(whole)):
                    yield pd.DataFrame({"digest": [digest], "start": [a], "piece": [whole[a:b].decode()]})

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for batch in batches:
            yield batch.assign(ids=[codec.encode(p).tobytes() for p in batch["piece"]])

    def join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)

        def joined(rows: list) -> np.ndarray:
            rows = sorted(rows, key=lambda r: r["start"])
            whole = "".join(r["piece"] for r in rows).encode()
            return join_tree(codec, whole, {r["start"]: np.frombuffer(r["ids"], "<u4") for r in rows}, 0, len(whole))

        for batch in batches:
            yield results(codec, map(joined, batch["pieces"])).assign(digest=batch["digest"])

    is_long = F.coalesce(F.octet_length(text), F.lit(0)) > PIECE_BYTES
    whole = docs.where(is_long).select(F.sha2(text, 256).alias("digest"), F.col(text).alias("whole")).dropDuplicates(["digest"])
    cut_up = whole.mapInPandas(cut, "digest string, start long, piece string").repartition("digest", "start")
    joined_up = (
        cut_up.mapInPandas(encode_pieces, "digest string, start long, piece string, ids binary")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "piece", "ids")).alias("pieces"))
        .mapInPandas(join_pieces, "ids binary, back string, digest string")
        .select("digest", F.struct("ids", "back").alias("encoded"))
    )
    names = [into, *([decoded] if decoded else [])]
    row = F.struct(*[c for c in docs.columns if c.lower() not in [n.lower() for n in names]]).alias("row")
    short = docs.where(~is_long).select(row, short_ids(text).alias("encoded"))
    long = docs.where(is_long).select(row, F.sha2(text, 256).alias("digest")).join(joined_up, "digest").select("row", "encoded")
    return short.unionByName(long).select("row.*", *[F.col(f"encoded.{x}").alias(n) for x, n in zip(("ids", "back"), names)])


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of its packed ``ids`` in a column ``into``, special tokens included.

    Null ids give an empty text. A column already named ``into`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks.value)
        for packed in batches:
            yield pd.Series([codec.decode(np.frombuffer(p or b"", "<u4")) for p in packed], dtype=object)

    return docs.withColumn(into, text_of(ids))


def token_count(ids: str | Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
