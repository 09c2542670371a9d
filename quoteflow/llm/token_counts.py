"""Tokens per section of a document, from one encoding of the whole document.

Encoding each section by itself gives other tokens at its edges, so the counts
would not add up. Here a whole document is encoded once, each token keeps its
span, and spans are matched with the sections by position. A token that crosses
a boundary belongs to the section that holds its first byte. The counts of a
document's sections therefore always add up to its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import map_slices, texts_of
from .byte_bpe import word_ids

SCHEMA = "doc_id long, section int, start_byte long, n_bytes long, n_tokens long, n_crossing long, doc_tokens long"


def section_starts(text: bytes) -> np.ndarray:
    """Each line is a section that ends with its line feed."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], breaks[breaks < len(text)]))


def section_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per line of each whole text, with the tokens that begin in it.

    ``n_crossing`` counts those that end in a later section. A null or empty text
    is one section without tokens; repeated rows give repeated results. Columns
    other than ``doc_id`` and ``text`` are left out.
    """

    def start():
        table = word_ids(tokenizer_file)

        def count(batch: pa.RecordBatch) -> dict[str, object]:
            parts: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                data = text.encode()
                starts = section_starts(data)
                ends = np.append(starts[1:], len(data))
                token_ends = np.cumsum(table.lengths(np.frombuffer(table.encode(text), "<u4")))
                token_starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
                section = np.searchsorted(starts, token_starts, "right") - 1
                tokens = np.bincount(section, minlength=len(starts))
                crossing = np.bincount(section[token_ends > ends[section]], minlength=len(starts)) if len(section) else tokens
                n = len(starts)
                parts += zip([doc_id] * n, range(n), starts.tolist(), (ends - starts).tolist(), tokens.tolist(), crossing.tolist(), [len(token_ends)] * n)
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return dict(zip(names, zip(*parts))) if parts else {x: [] for x in names}

        return count

    return map_slices(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), start, SCHEMA)
