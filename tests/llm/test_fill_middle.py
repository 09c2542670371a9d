"""Fill-in-the-middle against a plain version on made-up texts, and its exact way back."""

from __future__ import annotations

import hashlib
import re

from quoteflow.llm.fill_middle import fill_in_middle, restored

SCHEMA = "doc_id long, text string, n int, form string, output string, draw0 string"
TOKEN = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
TEXTS = ["", None, " ", " \n\t", "one", "one two  three\n", "  é́ ½ 🎉\x0b\x0cſK wide", "a <P> b", "a<S", "<M>", "x y " * 5000]


def plain_version(doc_id: int | None, text: str) -> tuple:
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if fourth % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], 1, "x", "y", "z") for i in range(-3, 150)]
    docs = spark.createDataFrame([*rows, rows[9], (None, "one two", 1, None, None, None)], SCHEMA).repartition(3)
    found = fill_in_middle(docs).select("*", restored().alias("back")).collect()
    assert len(found) == len(rows) + 2
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    texts = {r[0]: r[1] or "" for r in rows} | {None: "one two"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, texts[r.doc_id])
        assert r.back == texts[r.doc_id]


def test_no_rows_give_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
