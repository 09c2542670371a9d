"""Repeated word windows against a plain version on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from quoteflow.llm import repeated_windows
from quoteflow.llm.repeated_windows import remove_repeated_windows

SCHEMA = "doc_id long, text string, ids string, chunk int, live string, kept string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"w{draw.randrange(60)}" for _ in range(400)]
    passages = [" ".join(words[a : a + n]) for a, n in ((0, 19), (30, 20), (60, 21), (90, 90), (200, 200))]
    texts = [f"{draw.choice('abc')} {draw.choice(passages)}\n\n{draw.choice(passages)} {draw.randrange(9)}" for _ in range(60)]
    return [*texts, None, "", " \t ", "one", "é " * 25, "z " * 19, "z " * 20, "z " * 21, " ".join(words) * 30, " ".join(words)]


def plain_version(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                gone[k : k + size] = [True] * size
            seen.add(window)
        found[doc_id] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    return found


@pytest.mark.parametrize(("chunk_bytes", "bucket_words", "size"), [(1 << 20, 1_000_000, 20), (1500, 500, 20), (1500, 500, 33)])
def test_repeated_windows_equal_a_plain_version(spark, monkeypatch, chunk_bytes, bucket_words, size):
    monkeypatch.setattr(repeated_windows, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeated_windows, "BUCKET_WORDS", bucket_words)
    monkeypatch.setattr(repeated_windows, "RANGES", 64)
    texts = {i * 7 - 100: t for i, t in enumerate(made_up_texts())} | {2**50: "w1 " * 40}
    docs = spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in texts.items()], SCHEMA).repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_windows(docs, size).collect()}
    assert found == plain_version(texts, size)


def test_one_of_equal_rows_keeps_its_words(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string").repartition(3)
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_windows(docs).collect()) == [(0, 0), (1, 30), (1, 30)]


def test_no_rows_and_short_windows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_windows(empty).count() == 0
    with pytest.raises(ValueError, match="at least 19"):
        remove_repeated_windows(empty, 18)
