"""Pack documents into training sequences with a fixed number of open windows.

Each task keeps a few open windows. A document's tokens fill whole sequences
first; the rest goes to the open window with the least room that still holds it.
Where none holds it, the fullest window takes what fits, and is written. Finally
the task merges its open windows. The last remainder is cut at powers of two,
lengths that need no padding, so no position is wasted.

No rows move between tasks, and a task that is run again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import map_tasks, parse_schema, texts_of
from .byte_bpe import word_ids

LENGTH = 2048
OPEN_WINDOWS = 32
END_ID = 1
#: Pieces written at once.
WRITE_PIECES = 2048

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Windows:
    """The open windows of one task; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, length: int, count: int, first_id: int):
        self.length, self.count, self.next_id = length, count, first_id
        self.open: list[list[tuple]] = []
        self.room: list[int] = []
        self.done: list[tuple] = []

    def write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.length:
            self.write([(doc_id, start, ids[4 * start : 4 * (start + self.length)], total)])
            start += self.length
        while start < total:
            start += self.place(doc_id, start, ids[4 * start :], total)

    def place(self, doc_id: int | None, start: int, ids: bytes, total: int) -> int:
        """Put the piece, or its head, into a window; how many tokens were placed."""
        size = len(ids) // 4
        fits = [(room, k) for k, room in enumerate(self.room) if room >= size]
        if fits:
            k = min(fits)[1]
        elif len(self.open) < self.count:
            self.open.append([])
            self.room.append(self.length)
            k = len(self.open) - 1
        else:
            k = self.room.index(min(self.room))
        taken = min(size, self.room[k])
        self.open[k].append((doc_id, start, ids[: 4 * taken], total))
        self.room[k] -= taken
        if not self.room[k]:
            self.write(self.open.pop(k))
            self.room.pop(k)
        return taken

    def close(self) -> None:
        """Merge the open windows into full sequences, and cut the last remainder at powers of two."""
        left = [p for _, pieces in sorted(zip(self.room, self.open), key=lambda x: x[0]) for p in pieces]
        self.open, self.room = [], []
        tokens = sum(len(p[2]) // 4 for p in left)
        while tokens:
            room = size = min(self.length, 1 << (tokens.bit_length() - 1)) if tokens < self.length else self.length
            window = []
            while room:
                doc_id, start, ids, total = left.pop(0)
                taken = min(room, len(ids) // 4)
                window.append((doc_id, start, ids[: 4 * taken], total))
                if 4 * taken < len(ids):
                    left.insert(0, (doc_id, start + taken, ids[4 * taken :], total))
                room -= taken
            self.write(window)
            tokens -= size


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit integers; every document ends with
    ``end_id``, so a null or empty text is that id alone. ``sequence_id`` is unique
    in the result. Repeated rows are packed as often as they occur. Columns other
    than ``doc_id`` and ``text`` are left out. ``length`` should be a power of two.
    """
    arrow = to_arrow_schema(parse_schema(SCHEMA))
    end = np.array([end_id], "<u4").tobytes()

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer_file)
        windows = Windows(length, open_windows, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part)):
                    windows.add(doc_id, table.encode(text) + end)
                    if len(windows.done) >= WRITE_PIECES:
                        yield rows(windows.done)
                        windows.done = []
        windows.close()
        if windows.done:
            yield rows(windows.done)

    return map_tasks(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), run, SCHEMA)
