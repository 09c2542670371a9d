"""The manifest of a dataset against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest

from quoteflow.llm import merkle
from quoteflow.llm.queries import verified_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string, place int"


def joined_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return joined_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def grown(nodes: list[tuple[str, list[int]]], proofs: dict[int, list]) -> tuple[str, list[int]]:
    """The top of a tree over (hash, rows below); each row's proof gets a step per level."""
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), merkle.FAN):
            run = nodes[at : at + merkle.FAN]
            hashes = [h for h, _ in run]
            for k, (_, below) in enumerate(run):
                for row in below:
                    proofs[row].append((hashes[:k], hashes[k + 1 :]))
            above.append((joined_hash(*hashes), [row for _, below in run for row in below]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_version(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.FAN**levels)
    sizes = {None: 9, "": 1, "de": 8, "en": 150, "é": 65}
    rows = []
    for lang, size in sizes.items():
        for k in range(size):
            text = (None, "", f"Text {k} é")[k % 3]
            rows.append((1000 * len(rows) - 5000, None if k % 4 else "web", lang, k, text, text and text.lower(), "x", 1))
    proofs = {r[0]: [] for r in rows}
    tops = [grown([(leaf(r, r[4]), [r[0]]) for r in rows if r[2] == lang], proofs) for lang in sizes]
    subroots = {lang: top for lang, (top, _) in zip(sizes, tops)}
    root, _ = grown(tops, proofs)
    found = {r.doc_id: r for r in verified_rows(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(found) == len(rows)
    for row in rows:
        r, node = found[row[0]], leaf(row, row[5])
        for before, after in proofs[row[0]]:
            node = joined_hash(*before, node, *after)
        assert (r.leaf, r.subroot, r.root) == (leaf(row, row[4]), subroots[row[2]], root)
        assert r.proof_sha256 == joined_hash(*(h for before, after in proofs[row[0]] for h in (*before, *after)))
        assert (r.folded_root, r.verified) == (node, row[4] == row[5])


def test_repeated_rows_and_no_rows(spark):
    row = (1, "web", "en", 3, "abc", "abc", None, None)
    found = verified_rows(spark.createDataFrame([row] * 10 + [(None, *row[1:])], SCHEMA)).collect()
    assert len(found) == 11 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert verified_rows(spark.createDataFrame([], SCHEMA)).count() == 0
