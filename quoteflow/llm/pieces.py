"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes each space as a marker and starts the text with one. Where
no piece of the model holds a marker after another character, no merge can cross
the start of a marked word. Each distinct marked word is then segmented once per
worker, and a document's ids are its words' ids joined in order of position.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import map_slices, texts_of

MARKER = "▁"
#: A worker's table is emptied when it holds this many words.
TABLE_WORDS = 400_000
#: Longer words are segmented each time and not kept, so that the table's memory is bounded.
KEPT_CHARS = 64

MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


class WordTable(dict):
    """Ids of each distinct marked word, as little-endian 32-bit integers; keys lack the first marker."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(len(self.model)))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("a piece of this model crosses words; the word table can't give its ids")
        if self.model.decode(self.model.encode(" a  b ")) != " a  b ":
            raise ValueError("this model changes white space; the word table can't give its ids")
        self.marker_id = np.array([self.model.piece_to_id(MARKER)], "<i4").tobytes()

    def add(self, words: list[str]) -> dict[str, bytes]:
        """Segment words that the table lacks, and keep the short ones."""
        found = {w: np.array(ids, "<i4").tobytes() for w, ids in zip(words, self.model.encode(words, num_threads=1))}
        if "" in found:
            found[""] = self.marker_id
        if len(self) + len(found) > TABLE_WORDS:
            self.clear()
        self.update((w, ids) for w, ids in found.items() if len(w) <= KEPT_CHARS)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text; words that the table lacks are segmented together, each once."""
        words = [marked_words(t) for t in texts]
        ids = [[*map(self.get, w)] for w in words]
        missing = {w for own, known in zip(words, ids) if None in known for w, x in zip(own, known) if x is None}
        new = self.add(list(missing)) if missing else {}
        return [b"".join([new[w] if x is None else x for w, x in zip(own, known)] if None in known else known) for own, known in zip(words, ids)]


def marked_words(text: str) -> list[str]:
    """The text's marked words without their first marker, the text's own first marker included."""
    if not text:
        return []
    if text[0] != " " and "  " not in text and MARKER not in text:
        return text.split(" ")
    marked = MARKER + text.replace(" ", MARKER)
    return [w[1:].replace(MARKER, " ") for w in MARKED_WORD.findall(marked)]


@cache
def word_table(model_file: str) -> WordTable:
    """The worker's table, kept for its later tasks."""
    return WordTable(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: the model's ids of each whole text, without begin or end ids.

    A null or empty text has no ids. Repeated rows give repeated results, and an
    empty table an empty one. Columns other than ``doc_id`` and ``text`` are left out.
    """

    def start():
        table = word_table(model_file)

        def encode(batch: pa.RecordBatch) -> dict[str, object]:
            coded = table.encode(texts_of(batch))
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            return {"doc_id": batch.column("doc_id"), "ids": ids}

        return encode

    return map_slices(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), start, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the text that the model gives for the ids; null ids give an empty text."""

    def start():
        model = word_table(model_file).model

        def decode(batch: pa.RecordBatch) -> dict[str, object]:
            ids = batch.column("ids")
            return {"doc_id": batch.column("doc_id"), "ids": ids, "decoded": [model.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in ids]}

        return decode

    return map_slices(encoded.select("doc_id", "ids"), start, "doc_id long, ids array<int>, decoded string")
