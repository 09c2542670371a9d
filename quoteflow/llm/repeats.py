"""Remove passages that occur more than once, in the manner of a suffix array.

A passage is repeated if a string of ``length`` bytes also starts elsewhere: the
longest previous (or next) factor at its start has that length. Sorting the
suffixes of a whole corpus would copy each byte hundreds of times. Equal strings
hold the same smallest hash of ``GRAM`` bytes, however, so it suffices to order
suffixes that share such an anchor:

1. Each run of neighbouring starts with one anchor gives a row. Anchors that occur
   once, which most do, are left out.
2. Runs that are equal as a whole are copies.
3. Of the runs that share an anchor but differ, one of each kind is compared: their
   suffixes are sorted, and equal neighbours in this order are repeats. An anchor
   with more kinds than fit one task gives 128-bit digests of its strings instead,
   which are counted like any other key.
4. Each text is cut once.

Nothing is compared pair by pair, and no task gets all copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import map_slices, map_tasks, parse_schema, texts_of
from .staging import staged

LENGTH = 200
#: Bytes of an anchor; a power of two.
GRAM = 32
#: Texts are read in parts of so many starts, to bound memory.
PART = 1 << 20
#: Differing runs of one anchor that are sorted in one task.
SORTED_RUNS = 2_000

OF_BYTE = np.random.default_rng(20_240_301).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 24) - 1)


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` bytes in a row, joined from hashes of powers of two."""
    power, factor, done, have = OF_BYTE[data], FACTOR, None, 0
    for bit in range(size.bit_length()):
        n = 1 << bit
        if size & n:
            done = power if done is None else done[: len(power) - have] * np.uint64(factor) + power[have:][: len(done)]
            done, have = done[: len(data) - have - n + 1], have + n
        if size >> (bit + 1):
            power, factor = power[:-n] * np.uint64(factor) + power[n:], factor * factor % (1 << 64)
    done = (done ^ (done >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return done ^ (done >> np.uint64(32))


def anchored_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``anchor``, ``start`` and ``stop`` of each run of starts (``stop`` exclusive) of strings with one anchor."""
    width = length - GRAM + 1
    for at in range(0, len(data) - length + 1, PART):
        hashes = rolling(np.frombuffer(data, np.uint8, min(len(data) - at, PART + length - 1), at), GRAM)
        least, n = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * n <= width:
            least, n = np.minimum(least[:-n], least[n:]), 2 * n
        if width > n:
            least = np.minimum(least[: n - width], least[width - n :])
        places = (least & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        stops = np.append(starts[1:], len(places))
        yield from zip(hashes[places[starts]].view(np.int64).tolist(), (starts + at).tolist(), (stops + at).tolist())


def repeated_starts(runs: list[tuple[bytes, int, bytes]], length: int, keep_first: bool) -> Iterator[tuple[bytes, int, int]]:
    """``row``, ``start`` and ``stop`` of what repeats among runs (row, start, bytes).

    The starts are sorted by the ``length`` bytes that follow. Starts with equal
    bytes are neighbours then, and the smallest position among them is the first copy.
    """
    runs = sorted(runs)
    starts = np.concatenate([np.arange(len(data) - length + 1) + at for at, (_, _, data) in zip(np.cumsum([0, *(len(d) for _, _, d in runs[:-1])]), runs)])
    text = np.frombuffer(b"".join(d for _, _, d in runs), np.uint8)
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[starts]).view(f"V{length}").ravel()
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = np.append(False, ranked[1:] == ranked[:-1])
    repeated = np.zeros(len(starts), bool)
    repeated[order[same]] = True
    if not keep_first:
        repeated[order[np.append(same[1:], False)]] = True
    at = 0
    for row, start, data in runs:
        n = len(data) - length + 1
        edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated[at : at + n], [0]))))
        yield from ((row, start + a, start + b) for a, b in edges.reshape(-1, 2).tolist())
        at += n


RUN = "anchor long, row binary, start long, stop long, content long"
SPAN = "row binary, start long, stop long"


def row_id(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that orders rows by ``doc_id``, null first, and tells apart different texts with the same id."""
    number = F.col(doc_id).cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    place = F.when(F.col(doc_id).isNull(), F.lit("00")).otherwise(F.concat(F.lit("01"), F.lpad(F.hex(number), 16, "0")))
    return F.unhex(F.concat(place, F.lpad(F.hex(F.xxhash64(text)), 16, "0")))


def id_of(row: bytes) -> int | None:
    """The ``doc_id`` in a key."""
    return int.from_bytes(row[1:9]) - (1 << 63) if row[0] else None


def runs_of(texts: DataFrame, length: int) -> DataFrame:
    """All anchored runs of the texts, with a hash of their content."""

    def start():
        import xxhash

        def find(batch: pa.RecordBatch) -> dict[str, object]:
            rows: list[tuple] = []
            for row, text in zip(batch.column("row").to_pylist(), texts_of(batch)):
                data = text.encode()
                rows += [(k, row, a, b, xxhash.xxh3_64_intdigest(data[a : b + length - 1]) - (1 << 63)) for k, a, b in anchored_runs(data, length)]
            return dict(zip(("anchor", "row", "start", "stop", "content"), zip(*rows))) if rows else {c.split()[0]: [] for c in RUN.split(", ")}

        return find

    return map_slices(texts, start, RUN, 128)


def packed_texts(texts: DataFrame) -> DataFrame:
    """``row`` and ``data``: compressed texts, which take less than half the space when they are shuffled."""

    def start():
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        return lambda batch: {"row": batch.column("row"), "data": [pack(t.encode()) for t in texts_of(batch)]}

    return map_slices(texts, start, "row binary, data binary", 128)


def sorted_repeats(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """What repeats among the runs (anchor, row, start, data) of each anchor."""
    arrow = to_arrow_schema(parse_schema(SPAN))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group, found = None, [], []
        for batch in batches:
            for anchor, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != now:
                    found += repeated_starts(group, length, keep_first) if len(group) > 1 else ()
                    now, group = anchor, []
                group.append(tuple(member))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], arrow[k].type) for k in range(3)], schema=arrow)
            found = []
        found = [*repeated_starts(group, length, keep_first)] if len(group) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], arrow[k].type) for k in range(3)], schema=arrow)

    return map_tasks(runs.select("anchor", "row", "start", "data").repartition("anchor").sortWithinPartitions("anchor"), run, SPAN)


def counted_repeats(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors with too many runs to sort together, by a 128-bit digest of each string."""

    def start():
        def strings(batch: pa.RecordBatch) -> dict[str, object]:
            found: dict[str, list] = {"row": [], "start": [], "content": []}
            for row, begin, data in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "data"))):
                for k in range(len(data) - length + 1):
                    for name, value in zip(found, (row, begin + k, blake2b(data[k : k + length], digest_size=16).digest())):
                        found[name].append(value)
            return found

        return strings

    rows = map_slices(runs, start, "row binary, start long, content binary")
    place = F.struct("row", "start")
    counts = rows.groupBy("content").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    found = rows.join(counts, "content")
    return (found.where(place != F.col("first")) if keep_first else found).select("row", "start", (F.col("start") + 1).alias("stop"))


def repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``row``, ``start`` and ``stop`` of starts whose ``length`` bytes also start elsewhere (or earlier, to keep the first copy)."""
    place = F.struct("row", "start")
    runs = runs_of(texts, length)
    first = F.min(place).alias("first") if keep_first else F.lit(None).cast("struct<row: binary, start: long>").alias("first")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), first).where("n > 1")
    repeated = staged(runs.join(anchors.select("anchor", "first", (F.col("low") != F.col("high")).alias("mixed")), "anchor"))

    def copies(rows: DataFrame) -> DataFrame:
        return (rows.where(place != F.col("first")) if keep_first else rows).select("row", "start", "stop")

    mixed = repeated.where("mixed").drop("first")
    kinds = staged(mixed.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "stop")).alias("one")))
    several = kinds.where("n > 1").select("anchor", "content", F.struct("one.row", "one.start").alias("first"))
    whole = copies(repeated.where("not mixed")).union(copies(mixed.join(several, ["anchor", "content"])))

    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    wanted = kinds.join(sizes, "anchor").select("one.row", F.struct("anchor", "one.start", "one.stop", "kinds").alias("run"))
    lists = wanted.groupBy("row").agg(F.collect_list("run").alias("runs"))

    def start():
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress

        def cut(batch: pa.RecordBatch) -> dict[str, list]:
            found: dict[str, list] = {"anchor": [], "row": [], "start": [], "kinds": [], "data": []}
            for row, data, runs in zip(*(batch.column(c).to_pylist() for c in ("row", "data", "runs"))):
                data = unpack(data)
                for r in runs:
                    for name, value in zip(found, (r["anchor"], row, r["start"], r["kinds"], data[r["start"] : r["stop"] + length - 1])):
                        found[name].append(value)
            return found

        return cut

    parts = staged(map_slices(packed_texts(texts).join(lists, "row"), start, "anchor long, row binary, start long, kinds long, data binary", 128))
    partly = sorted_repeats(parts.where(F.col("kinds") <= SORTED_RUNS), length, keep_first).union(counted_repeats(parts.where(F.col("kinds") > SORTED_RUNS), length, keep_first))
    return whole.union(partly)


def merged(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """The bytes that the spans' strings cover, as separate ranges in order."""
    ranges: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"] + length - 1) for s in spans):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(stop, ranges[-1][1])
        else:
            ranges.append((start, stop))
    return ranges


def without(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for r in ranges for x in r), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def spans_by_row(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    return repeated_spans(texts, length, keep_first).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    Removed is each byte covered by a string of ``length`` bytes that also starts
    earlier, by ``doc_id`` and position; without ``keep_first``, one that also starts
    anywhere else. Overlapping copies count; strings never cross texts. A null or
    empty text stays empty. Exact repeats of a row, its id included, are alike: they
    keep their text together or lose it together. Columns other than ``doc_id`` and
    ``text`` are left out.
    """
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").withColumn("row", row_id())
    narrow = texts.select("row", "text")
    spans = spans_by_row(narrow, length, keep_first)

    def start():
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress

        def cut(batch: pa.RecordBatch) -> dict[str, list]:
            found: dict[str, list] = {"doc_id": [], "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for row, data, spans in zip(*(batch.column(c).to_pylist() for c in ("row", "data", "spans"))):
                data, ranges = unpack(data), merged(spans or [], length)
                kept = without(data, ranges)
                for name, value in zip(found, (id_of(row), kept, len(data), len(data) - len(kept), len(ranges))):
                    found[name].append(value)
            return found

        return cut

    return map_slices(packed_texts(narrow).join(spans, "row", "left"), start, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long", 128)


def keep_first_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same rows and columns; ``text`` loses what ``remove_repeats`` removes, and characters that a cut splits. A null text stays null."""
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("doc"), row_id().alias("row"))
    spans = spans_by_row(docs.select(row_id().alias("row"), "text"), length, True)

    def start():
        def cut(batch: pa.RecordBatch) -> dict[str, object]:
            columns = dict(zip(names, batch.column("doc").flatten()))
            texts = zip(columns["text"].to_pylist(), batch.column("spans").to_pylist())
            return columns | {"text": [without(t.encode(), merged(s, length)).decode(errors="ignore") if s else t for t, s in texts]}

        return cut

    return map_slices(rows.join(spans, "row", "left"), start, docs.schema, 128)
