"""Fill-in-the-middle examples from texts stored as seekable compressed frames.

A text is stored as a row of zstandard frames that each hold some whole lines,
with the number of lines and characters up to the end of each frame. To cut a
text after a certain line, only the frame with that line is decompressed; all
other frames go into the result as they are. Digests and texts are read frame by
frame. New cuts (another seed, another rate) need the stored frames only.

An example is again a row of frames, markers being frames of their own:

* ``plain``: the text;
* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Characters from which on a frame ends with the next line; a longer line is not split.
FRAME_CHARS = 1 << 16

FRAMED_TYPE = "struct<frames:array<binary>,lines:array<long>,chars:array<long>,marked:boolean>"


def packed(text: str) -> bytes:
    return zstandard.compress(text.encode())


def unpacked(frame: bytes) -> bytes:
    return zstandard.decompress(frame)


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of whole lines."""
    start = 0
    while start < len(text):
        end = text.find("\n", start + FRAME_CHARS - 1) + 1 or len(text)
        yield text[start:end]
        start = end


class Frames:
    """A stored text: its frames, and the lines and characters up to the end of each."""

    def __init__(self, frames: Sequence[bytes], lines: Sequence[int], chars: Sequence[int]) -> None:
        self.frames, self.lines, self.chars = frames, [0, *lines], [0, *chars]
        self._open: tuple[int, str] = (-1, "")

    def text(self, k: int) -> str:
        if self._open[0] != k:
            self._open = (k, unpacked(self.frames[k]).decode())
        return self._open[1]

    def line_end(self, lines: int) -> int:
        """Characters in the first so many lines."""
        k = bisect_left(self.lines, lines)
        if self.lines[k] == lines:
            return self.chars[k]
        text, at = self.text(k - 1), 0
        for _ in range(lines - self.lines[k - 1]):
            at = text.index("\n", at) + 1
        return self.chars[k - 1] + at

    def between(self, start: int, end: int) -> list[bytes]:
        """Frames of the characters from ``start`` to ``end``; whole frames stay as they are."""
        out, k = [], bisect_right(self.chars, start) - 1
        while start < end:
            stop = min(end, self.chars[k + 1])
            whole = start == self.chars[k] and stop == self.chars[k + 1]
            out.append(self.frames[k] if whole else packed(self.text(k)[start - self.chars[k] : stop - self.chars[k]]))
            start, k = stop, k + 1
        return out


def original(frames: Sequence[bytes], form: str) -> list[bytes]:
    """The frames of the text that an example was made from, in their first order."""
    if form == "plain":
        return list(frames)
    markers = {packed(m): m for m in MARKERS}
    parts: dict[str, list[bytes]] = {}
    for frame in frames:
        if frame in markers:
            part = parts.setdefault(markers[frame], [])
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def store_frames(docs: DataFrame, text: str = "text", into: str = "framed") -> DataFrame:
    """``docs`` with the compressed frames of its ``text`` column in place of the text.

    The new column also says whether the text holds a marker. A null text counts
    as empty and has no frames. A column already named ``into`` is replaced.
    """

    @F.pandas_udf(FRAMED_TYPE)
    def frame(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(whole: str) -> tuple:
            parts = list(pieces(whole))
            lines = [p.count("\n") + (p[-1] != "\n") for p in parts]
            return [packed(p) for p in parts], list(accumulate(lines)), list(accumulate(map(len, parts))), any(m in whole for m in MARKERS)

        for texts in batches:
            yield pd.DataFrame([one(t or "") for t in texts], columns=["frames", "lines", "chars", "marked"])

    return docs.select(*[c for c in docs.columns if c.lower() not in (text.lower(), into.lower())], frame(text).alias(into))


def examples(docs: DataFrame, seed: int = 7, infill_percent: int = 100, spm_percent: int = 50, framed: str = "framed") -> DataFrame:
    """Stored texts as fill-in-the-middle examples, cut after lines that the seed and ``doc_id`` decide.

    The numbers h1 to h4 are the first four groups of 8 hexadecimal digits in the
    SHA-256 of ``<seed>:<doc_id>`` (null: empty). Of n lines, the prefix takes the
    smaller of h1 % (n + 1) and h2 % (n + 1), and the middle ends after the larger.
    Texts that are empty or hold a marker stay plain, as do those with h3 % 100 of
    at least ``infill_percent``; of the others, those with h4 % 100 below
    ``spm_percent`` have the suffix first. Rows equal in ``doc_id`` are cut by the
    same numbers.

    The columns ``n_lines``, ``form``, ``example`` (its frames), ``prefix_chars`` and
    ``middle_chars`` (null if plain) replace the frames and any columns named like them.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    n = F.coalesce(F.try_element_at(f"{framed}.lines", F.lit(-1)), F.lit(0)).cast("long")
    plain = (n == 0) | F.col(f"{framed}.marked") | (h[2] % 100 >= infill_percent)
    form = F.when(plain, "plain").when(h[3] % 100 < spm_percent, "spm").otherwise("psm")
    ends = [h[0] % (n + 1), h[1] % (n + 1)]

    @F.pandas_udf("struct<frames:array<binary>,prefix_chars:long,middle_chars:long>")
    def arrange(stored: pd.DataFrame, forms: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        markers = {m: packed(m) for m in MARKERS}

        def one(frames, lines, chars, form: str, first: int, last: int) -> tuple:
            if form == "plain":
                return list(frames), None, None
            whole = Frames(frames, lines, chars)
            a, b, end = whole.line_end(first), whole.line_end(last), whole.chars[-1]
            parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, end)}
            return [f for m in ORDERS[form] for f in (markers[m], *whole.between(*parts[m]))], a, b - a

        rows = [one(*row) for row in zip(stored["frames"], stored["lines"], stored["chars"], forms, firsts, lasts)]
        return pd.DataFrame(rows, columns=["frames", "prefix_chars", "middle_chars"], dtype=object)

    new = ("n_lines", "form", "example", "prefix_chars", "middle_chars", framed.lower())
    kept = [c for c in docs.columns if c.lower() not in new]
    made = arrange(framed, form, F.least(*ends), F.greatest(*ends)).alias("made")
    return docs.select(*kept, n.alias("n_lines"), form.alias("form"), made).select(
        *kept, "n_lines", "form", F.col("made.frames").alias("example"), "made.prefix_chars", "made.middle_chars"
    )


def text_of(frames: str | Column) -> Column:
    """The text that a row of frames holds."""

    @F.pandas_udf("string")
    def joined(rows: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(unpacked, frames)).decode() for frames in rows], dtype=object)

    return joined(frames)


def original_text(frames: str | Column, form: str | Column) -> Column:
    """The text that an example was made from, rebuilt from the example."""

    @F.pandas_udf("array<binary>")
    def reordered(rows: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(*row) for row in zip(rows, forms)], dtype=object)

    return text_of(reordered(frames, form))


def digests(frames: str | Column, form: str | Column) -> Column:
    """SHA-256 of an example's text and of the text rebuilt from it, as ``struct<output, restored>``.

    Frames are decompressed one at a time; no text is put together.
    """

    @F.pandas_udf("struct<output:string,restored:string>")
    def hashed(rows: pd.Series, forms: pd.Series) -> pd.DataFrame:
        def digest(frames: Sequence[bytes]) -> str:
            total = hashlib.sha256()
            for frame in frames:
                total.update(unpacked(frame))
            return total.hexdigest()

        return pd.DataFrame([(digest(f), digest(original(f, form))) for f, form in zip(rows, forms)], columns=["output", "restored"])

    return hashed(frames, form)
