"""Find near-duplicate documents with MinHash and sequential Bayesian verification.

1. Each document's set of word shingles gives a signature. Documents with equal
   sets form one class, whose smallest id stands for it from then on.
2. Bands of the signature put similar representatives into common buckets.
3. Within a bucket, signatures are compared part by part. A pair is dropped as soon
   as the posterior probability that it is similar enough falls below
   ``MISS``. The similarity of the pairs left is computed on the full sets.
4. Links give connected components.

A bucket is compared in chunks of bounded size. What chunks of one bucket have not
yet connected is compared chunk against chunk in a second step, so that a large
group of copies neither meets in one task nor loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import map_slices, map_tasks, parse_schema, texts_of
from .components import connected_components
from .staging import staged

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A signature has a byte for each of BANDS * BAND_ROWS hash functions. A pair of similarity 0.8 shares no band in 1 of 1,400 cases, one of 0.85 in 1 of 26,000.
BANDS, BAND_ROWS = 40, 8
HASHES = BANDS * BAND_ROWS
#: The chance to drop a pair that is just similar enough, in one comparison of signature parts.
MISS = 1e-6
#: Hash functions compared at once.
PART = 32
#: Members of a bucket that are compared in one task.
CHUNK = 1024

#: A worker's table of word hashes is emptied when it holds this many words.
TABLE_WORDS = 500_000
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
ROOT = np.random.default_rng(20_240_229)
FACTORS = ROOT.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = ROOT.integers(0, 1 << 32, HASHES, dtype=np.uint32)


class WordHashes(dict):
    """64-bit hashes of words in UTF-8."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= TABLE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@cache
def word_hashes() -> WordHashes:
    """The worker's table, kept for its later tasks."""
    return WordHashes()


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles of ``size`` words; fewer words are one shingle.

    Words are what white space of ASCII separates, with A to Z as small letters.
    """
    table = word_hashes()
    words = np.array([table[w] for w in text.encode().lower().split()], np.uint64)
    if not len(words):
        return words
    length = min(size, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ words[k : len(words) - length + 1 + k]) * FIRST
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * SECOND)


def signature(hashes: np.ndarray) -> bytes:
    """One byte for each hash function, of the smallest value over the set."""
    low, least = (hashes >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(low), 256):
        part = (low[at : at + 256, None] * FACTORS + OFFSETS).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


@cache
def least_matches(similarity: float) -> np.ndarray:
    """For 0, PART, 2 * PART ... compared hash functions, the matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches of n has a beta posterior.
    """
    grid = np.linspace(0, 1, 20_001)[1:-1]
    needed = similarity + (1 - similarity) / 256  # unequal minima share a byte by chance
    limits = [0]
    for n in range(PART, HASHES + 1, PART):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        above = density[:, grid >= needed].sum(axis=1) / density.sum(axis=1)
        limits.append(int(np.argmax(above >= MISS)))
    return np.array(limits)


def surviving_pairs(left: np.ndarray, right: np.ndarray, band: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that stay similar enough through all signature parts, and that share no band before this one."""
    limits = least_matches(similarity)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(left), 64):
        block = left[at : at + 64]
        matches = (block[:, None, :PART] == right[None, :, :PART]).sum(axis=2)
        a, b = np.nonzero(matches >= limits[1])
        matches = matches[a, b]
        for n, least in enumerate(limits[2:], 1):
            matches = matches + (block[a, n * PART : (n + 1) * PART] == right[b, n * PART : (n + 1) * PART]).sum(axis=1)
            a, b, matches = a[matches >= least], b[matches >= least], matches[matches >= least]
        shared = (block.reshape(len(block), BANDS, -1)[a] == right.reshape(len(right), BANDS, -1)[b]).all(axis=2)
        first = shared.argmax(axis=1) == band
        found.append((a[first] + at, b[first]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two sorted sets share enough; computed in whole hundredths of a percent, without rounding."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 10_000 * shared >= round(10_000 * similarity) * (len(a) + len(b) - shared)


def links(left: list[tuple], right: list[tuple] | None, band: int, similarity: float) -> Iterator[tuple[int, int]]:
    """Enough links between the members to connect all that are similar; members are (id, component, signature, set).

    Pairs already connected, by their component or by earlier links, are skipped.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    own, other = (np.frombuffer(b"".join(m[2] for m in side), np.uint8).reshape(-1, HASHES) for side in (left, right or left))
    for i, j in zip(*(x.tolist() for x in surviving_pairs(own, other, band, similarity))):
        a, b = left[i], (right or left)[j]
        if (right or i < j) and root(a[1]) != root(b[1]) and similar(np.frombuffer(a[3], "<u8"), np.frombuffer(b[3], "<u8"), similarity):
            parent[root(a[1])] = root(b[1])
            yield a[0], b[0]


MEMBER = "bucket long, cell long, side int, band int, id long, component long, signature binary, hashes binary"


def linked(members: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` within each cell: among its members, or between its two sides."""
    arrow = to_arrow_schema(parse_schema("a long, b long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sides, band = None, ([], []), 0

        def finish() -> pa.RecordBatch:
            found = [*links(sides[0], sides[1] or None, band, similarity)] if len(sides[0]) > 1 or sides[1] and sides[0] else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], schema=arrow)

        for batch in batches:
            for bucket, cell, side, at, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, cell) != now:
                    yield finish()
                    now, sides, band = (bucket, cell), ([], []), at
                sides[side].append(tuple(member))
        yield finish()

    columns = [f.name for f in parse_schema(MEMBER)]
    dealt = members.select(columns).repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    return map_tasks(dealt, run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    marks that document. A null, empty or blank text has no shingles and is linked
    with nothing; so is a row without ``doc_id``, whose component is null and which
    is kept. Repeated rows belong to one component. Columns other than ``doc_id``
    and ``text`` are left out.
    """
    texts = docs.select(docs.doc_id.cast("long").alias("doc_id"), "text")

    def start_sketches():
        import xxhash

        def sketch(batch: pa.RecordBatch) -> dict[str, object]:
            sets = [shingles(t, shingle_words) for t in texts_of(batch)]
            return {
                "doc_id": batch.column("doc_id"),
                "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                "signature": [signature(s) if len(s) else None for s in sets],
            }

        return sketch

    def start_sets():
        return lambda batch: {"id": batch.column("doc_id"), "hashes": [shingles(t, shingle_words).tobytes() for t in texts_of(batch)]}

    sketches = staged(map_slices(texts, start_sketches, "doc_id long, n_shingles long, digest binary, signature binary"))
    classes = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature"))
    classes = staged(classes)

    bands = [F.struct(F.lit(k).alias("band"), F.xxhash64(F.lit(k), F.substring("signature", k * BAND_ROWS + 1, BAND_ROWS)).alias("bucket")) for k in range(BANDS)]
    rows = classes.select("id", F.inline(F.array(*bands)))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(rows.join(sizes, "bucket"))
    # Pairs are compared in the first band that they share. A bucket with the members of an earlier band's has none.
    contents = shared.groupBy("bucket", "size").agg(F.bit_xor(F.xxhash64("id")).alias("who"), F.min("band").alias("band"))
    members = staged(shared.join(contents.groupBy("size", "who").agg(F.min_by("bucket", "band").alias("bucket")).select("bucket"), "bucket"))
    candidates = members.select(F.col("id").alias("doc_id")).distinct().hint("shuffle_merge")  # they grow with the corpus
    sets = map_slices(texts.join(candidates, "doc_id"), start_sets, "id long, hashes binary").dropDuplicates(["id"])
    sketched = staged(sets.join(classes.select("id", "signature"), "id"))

    chunks = F.ceil(F.col("size") / CHUNK).cast("long")
    chunk = F.pmod(F.xxhash64("id"), chunks)
    first = members.withColumns({"cell": chunk, "side": F.lit(0), "component": F.col("id")}).join(sketched, "id")
    edges = staged(linked(first, similarity))

    large = staged(members.where(F.col("size") > CHUNK))
    if not large.isEmpty():
        known = connected_components(edges)
        placed = large.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
        other = F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))
        pairs = placed.join(open_buckets, "bucket").withColumn("chunk", chunk).withColumn("other", other).where("chunk <> other")
        cells = pairs.withColumns({"cell": F.least("chunk", "other") * chunks + F.greatest("chunk", "other"), "side": (F.col("chunk") > F.col("other")).cast("int")})
        edges = staged(edges.union(linked(cells.join(sketched, "id"), similarity)))

    components = connected_components(edges)
    of_class = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
