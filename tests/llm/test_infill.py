"""Fill-in-the-middle examples against a plain version on whole strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cohortkit.llm import infill


def _plain(doc_id, text, seed=7, infill_percent=100, spm_percent=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, digest = len(lines), hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in infill.MARKERS) or h[2] % 100 >= infill_percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_percent:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [1, 5, 1 << 16])
def test_examples_equal_a_plain_version_and_can_be_undone(spark, monkeypatch, frame_chars):
    monkeypatch.setattr(infill, "FRAME_CHARS", frame_chars)
    pick = random.Random(frame_chars)
    texts = ["".join(pick.choice(["a", "\n", "é", "\r", " ", " ", "😀", "<P>" if i % 9 == 0 else "b"]) for _ in range(pick.randint(0, 40))) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = infill.examples(infill.store_frames(docs), seed=3, infill_percent=80, spm_percent=30)
    columns = ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars"]
    rows = made.select(*columns, infill.text_of("example").alias("text"), infill.original_text("example", "form").alias("back"), infill.digests("example", "form").alias("sha256")).collect()
    assert len(rows) == 300 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    sha256 = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in rows:
        assert tuple(r)[1:6] == _plain(r["doc_id"], texts[r["doc_id"]], 3, 80, 30)
        assert r["back"] == texts[r["doc_id"]]
        assert tuple(r["sha256"]) == (sha256(r["text"]), sha256(r["back"]))


def test_odd_texts(spark):
    long = "x" * 200_000 + "\n" + "some words\n" * 30_000
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (None, "a\nb", 5), (3, long, 5), (3, long, None), (4, "\n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, framed int")
    framed = infill.store_frames(docs)
    assert framed.columns == ["doc_id", "framed"]
    got = infill.examples(framed).select("doc_id", "n_lines", "form", "prefix_chars", "middle_chars", infill.text_of("example")).collect()
    key = lambda row: (row[0] is None, *map(str, row))
    assert sorted((tuple(r) for r in got), key=key) == sorted(((i, *_plain(i, t)) for i, t, _ in rows), key=key)
    assert infill.examples(infill.store_frames(docs.limit(0))).collect() == []


def test_only_frames_with_a_cut_are_written_anew():
    lines = [f"line {i}\n" for i in range(100)]
    frames = [infill.packed("".join(lines[at : at + 10])) for at in range(0, 100, 10)]
    chars = [len("".join(lines[: at + 10])) for at in range(0, 100, 10)]
    whole = infill.Frames(frames, list(range(10, 101, 10)), chars)
    part = whole.between(whole.line_end(15), whole.line_end(70))
    assert part[1:] == frames[2:7]
    assert b"".join(map(infill.unpacked, part)).decode() == "".join(lines[15:70])
