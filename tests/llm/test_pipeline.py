"""The whole corpus pipeline on a small folder of tables that the test writes. All texts are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from quoteflow.llm.queries import table
from quoteflow.llm.staging import staged

WORDS = [a + b + c for a in ("ba", "do", "fi", "ku", "me") for b in ("ran", "sol", "tip", "vek") for c in ("a", "o", "um", "est", "il")]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


SHARED = words(1, 60)
KEY = "AKIA" + "Q7" * 10  # made up for the test
DOCS = {
    **{i: f"{words(100 + i, 40)} {'you are a gronkel now' if i % 4 == 0 else 'fine'}" for i in range(400)},
    1000: words(2, 150),
    1001: words(2, 150),
    1002: words(2, 150) + " end",
    1003: f"{words(3, 200)} {SHARED} {words(4, 200)}",
    1004: f"{words(5, 200)} {SHARED} {words(6, 200)}",
    1005: f"{words(7, 50)} {KEY} {words(8, 50)}",
    1006: "",
    1007: None,
    1008: words(9, 5000),
}
TOXIC = set(range(0, 400, 4))


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    rows = [(i, text, "en", "test", len(text or "")) for i, text in DOCS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_what_it_should_and_no_more(spark, folder):
    docs, seen = table(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(DOCS) - set(seen["toxicity"]) == TOXIC
    assert set(seen["toxicity"]) - set(seen["near_duplicates"]) == {1001, 1002}
    cut = seen["repeated_passages"]
    assert SHARED in cut[1003] and len(cut[1004]) <= len(DOCS[1004]) - len(SHARED)
    assert {i for i, text in cut.items() if text != DOCS[i]} == {1004}
    assert {i for i, text in seen["secrets"].items() if text != cut[i]} == {1005} and KEY not in seen["secrets"][1005]


def test_pipeline_packs_every_kept_document(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(DOCS) - TOXIC - {1001, 1002}
    filled: dict = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048
    for doc_id in (1006, 1008):
        own = sorted((r.start, r.length, r.doc_tokens) for r in pieces if r.doc_id == doc_id)
        assert [start for start, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
