"""Remove word sequences that an earlier text holds, found by anchors at fixed blocks.

Each text is also read as non-overlapping blocks of ``BLOCK`` words, the reference
blocks. Two equal windows of ``window`` words always hold one in full, as long as
``2 * BLOCK - 1 <= window``:

1. Reference blocks are indexed by hash, and each rolling window of ``BLOCK`` words is
   looked up there.
2. Around each hit, whole windows are compared by a 128-bit digest of their words. The
   earliest stays; neighbouring later ones join into a maximal repeat, which goes.

Texts are held in chunks of about a megabyte. A chunk asks about each distinct key
once, so a passage that very many texts share costs one key per chunk. Keys are
dealt to buckets by their value, and the number of buckets grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .batches import map_tasks, parse_schema, ship_package, texts_of
from .staging import staged

WINDOW = 20
BLOCK = 10
CHUNK_BYTES = 1 << 20
BUCKET_WORDS = 1_000_000

OF_BYTE = np.random.default_rng(20_270_109).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Ranges hashed at once, to bound memory.
RANGES = 1 << 16

CHUNKS = "ids array<long>, words long, data binary"
ASKED = "bucket int, chunk long, keys binary, notes binary"


def mapped(rows: DataFrame, of_row: Callable[[dict], Iterator[tuple]], schema: str | StructType) -> DataFrame:
    """Apply ``of_row`` to each row, one at a time; it yields rows of ``schema``."""
    arrow = to_arrow_schema(parse_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = list(zip(*of_row(batch.slice(k, 1).to_pylist()[0]))) or [[] for _ in arrow]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, arrow)], schema=arrow)

    return map_tasks(rows, run, schema)


def in_chunks(docs: DataFrame) -> DataFrame:
    """``chunk``, its texts' ``ids`` in order, the number of ``words``, and the words as ``data``: one line per text, compressed."""
    arrow = to_arrow_schema(parse_schema(CHUNKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        held: list[tuple[int | None, list[bytes]]] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            held.sort(key=lambda doc: (doc[0] is not None, doc[0]))
            lines = b"\n".join(b" ".join(words) for _, words in held)
            row = {"ids": [i for i, _ in held], "words": sum(len(words) for _, words in held), "data": pack(lines)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                held.append((doc_id, text.encode().split()))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    held.clear()
                    size = 0
        if held:
            yield chunk()

    rows = map_tasks(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), run, CHUNKS)
    return staged(rows.withColumn("chunk", F.monotonically_increasing_id()))


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; both ends ascend."""
    hashes = np.zeros(len(begins), np.uint64)
    for at in range(0, len(begins), RANGES):
        low, begin, end = begins[at], begins[at : at + RANGES], ends[at : at + RANGES]
        part = OF_BYTE[data[low : end[-1]]]
        power = np.cumprod(np.full(len(part), FACTOR, np.uint64))
        total = np.append(np.uint64(0), np.cumsum(part * power))
        back = np.cumprod(np.full(begin[-1] - low + 1, INVERSE, np.uint64))
        hashes[at : at + RANGES] = (total[end - low] - total[begin - low]) * back[begin - low]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The words of a chunk: their places in ``lines`` and the number of their text."""

    def __init__(self, row: dict) -> None:
        import zstandard

        self.lines = zstandard.ZstdDecompressor().decompress(row["data"])
        self.bytes = np.frombuffer(self.lines, np.uint8)
        gaps = np.flatnonzero((self.bytes == 32) | (self.bytes == 10))
        begins, ends = np.append(0, gaps + 1), np.append(gaps, len(self.bytes))
        texts = np.append(0, np.cumsum(self.bytes[gaps] == 10))
        full = ends > begins
        self.begins, self.ends, self.texts = begins[full], ends[full], texts[full]

    def windows(self, size: int) -> np.ndarray:
        """The words at which a window of ``size`` words within one text begins."""
        last = max(0, len(self.texts) - size + 1)
        return np.flatnonzero(self.texts[:last] == self.texts[size - 1 :][:last])

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all rolling blocks, and the blocks' hashes."""
        first = self.windows(BLOCK)
        return first, range_hashes(self.bytes, self.begins[first], self.ends[first + BLOCK - 1])

    def repeats(self, window: int, live: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """The first words of the windows around a hit, and the windows' digests."""
        first, hashes = self.blocks()
        hit = np.zeros(len(self.texts) + 1, np.int64)
        if live:
            keys, which = np.unique(hashes, return_inverse=True)
            hit[first + 1] = flags(live)[which]
        hits = np.cumsum(hit)
        starts = self.windows(window)
        starts = starts[hits[starts + window - BLOCK + 1] > hits[starts]]
        spans = zip(self.begins[starts].tolist(), self.ends[starts + window - 1].tolist())
        digests = b"".join(blake2b(self.lines[a:b], digest_size=16).digest() for a, b in spans)
        return starts, np.frombuffer(digests, "S16")


def flags(parts: list[dict]) -> np.ndarray:
    """The answers to a chunk's keys, in the order of the keys."""
    return np.frombuffer(b"".join(part["answer"] for part in parts), np.uint8)


def dealt(chunk: int, lead: np.ndarray, buckets: int, keys: np.ndarray, notes: np.ndarray) -> Iterator[tuple]:
    """Sorted keys as one row per bucket; ``lead`` holds their first 32 bits."""
    bucket = (lead.astype(np.uint64) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(bucket[a]), chunk, keys[a:b].tobytes(), notes[a:b].tobytes()


def answered(asked: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], key: str, note: str) -> DataFrame:
    """``chunk`` and the answers to its keys. ``judge`` sees all keys of a bucket, with their notes and chunks."""
    ship_package(asked.sparkSession)

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, key) for k in table["keys"].to_pylist()]
        notes = np.concatenate([np.frombuffer(n, note) for n in table["notes"].to_pylist()])
        sizes = [len(k) for k in keys]
        found = judge(np.concatenate(keys), notes, np.repeat(table["chunk"].to_numpy(), sizes)).astype(np.uint8)
        parts = [part.tobytes() for part in np.split(found, np.cumsum(sizes)[:-1])]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "answer": pa.array(parts, pa.binary())})

    parts = asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, answer binary")
    return staged(parts.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias("parts")))


def live_blocks(keys: np.ndarray, notes: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Whether a block occurs twice and once as a reference block. Notes: 1 for a reference block, 2 for several in the chunk."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    indexed = np.bincount(which, notes & 1) > 0
    several = (counts > 1) | (np.bincount(which, notes & 2) > 0)
    return (indexed & several)[which]


def held_earlier(keys: np.ndarray, notes: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Whether another chunk holds the window in an earlier text. Notes: the text's id."""
    _, which = np.unique(keys, return_inverse=True)
    order = np.lexsort((chunks, notes, which))
    later = np.ones(len(keys), bool)
    later[order[np.diff(which[order], prepend=-1) > 0]] = False
    return later


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space, of every row.

    Removed is each word covered by a window of ``window`` words that also starts earlier:
    in a text with a smaller ``doc_id``, or before in the same text. Words are what
    ASCII white space separates. A null or empty text has no words. Of rows with the
    same id, any one counts as the earliest; a null id comes first. Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    if window < 2 * BLOCK - 1:
        raise ValueError(f"window must be at least {2 * BLOCK - 1}")
    chunks = in_chunks(docs)
    buckets = 1 + (chunks.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS

    def probe(row: dict) -> Iterator[tuple]:
        words = Words(row)
        first, hashes = words.blocks()
        keys, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        in_text = first - np.searchsorted(words.texts, words.texts[first])
        notes = (np.bincount(which, in_text % BLOCK == 0, len(keys)) > 0) + np.uint8(2) * (counts > 1)
        return dealt(row["chunk"], keys >> np.uint64(32), buckets, keys.astype(np.uint32), notes.astype(np.uint8))

    def compare(row: dict) -> Iterator[tuple]:
        words = Words(row)
        starts, digests = words.repeats(window, row["live"])
        keys, places = np.unique(digests, return_index=True)
        ids = np.array([-(1 << 63) if i is None else i for i in row["ids"]], np.int64)
        lead = np.frombuffer(keys.tobytes(), ">u4")[::4]
        return dealt(row["chunk"], lead, buckets, keys, ids[words.texts[starts[places]]])

    def cut(row: dict) -> Iterator[tuple]:
        words = Words(row)
        starts, digests = words.repeats(window, row["live"])
        covered = np.zeros(len(words.texts) + 1, np.int64)
        if len(starts):
            _, places, which = np.unique(digests, return_index=True, return_inverse=True)
            gone = starts[(flags(row["later"])[which] > 0) | (places[which] != np.arange(len(starts)))]
            np.add.at(covered, gone, 1)
            np.subtract.at(covered, gone + window, 1)
        stays = np.cumsum(covered)[:-1] == 0
        edges = np.searchsorted(words.texts, np.arange(len(row["ids"]) + 1))
        for doc_id, line, a, b in zip(row["ids"], words.lines.split(b"\n"), edges[:-1], edges[1:]):
            left = stays[a:b]
            if not left.all():
                line = b" ".join(w for w, stay in zip(line.split(b" "), left.tolist()) if stay)
            yield doc_id, int(b - a), int(b - a - left.sum()), line.decode()

    live = answered(mapped(chunks.select("chunk", "data"), probe, ASKED), live_blocks, "u4", "u1").withColumnRenamed("parts", "live")
    found = chunks.join(live, "chunk", "left")
    later = answered(mapped(found, compare, ASKED), held_earlier, "S16", "i8").withColumnRenamed("parts", "later")
    return mapped(found.join(later, "chunk", "left"), cut, "doc_id long, n_words long, n_removed long, kept string")
