"""SimHash fingerprints, and a search for all fingerprints within a Hamming radius.

The hash of every pair of neighbouring words votes for or against each bit, with
a weight that grows slowly with how often the pair occurs. Texts that share most
word pairs therefore differ in few bits.
"""

from __future__ import annotations

import operator
import re
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import map_slices

BITS = 128
#: Fingerprints that differ in at most this many bits count as near. Nine in ten texts that share 85 % of their three-word shingles do.
RADIUS = 17
#: Bits of the blocks of each half of a fingerprint.
BLOCK_BITS = (21, 21, 22)

WORD = re.compile(r"\w+")
#: A worker's table of word hashes is emptied when it holds this many words.
TABLE_WORDS = 500_000
#: Word pairs whose bits are expanded at once.
CHUNK = 8192


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints(dict):
    """Fingerprints of texts; as a dictionary, the 64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= TABLE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str) -> bytes:
        words = np.array([self[w] for w in WORD.findall(text.lower())], np.uint64)
        if not len(words):
            return bytes(BITS // 8)
        pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] if len(words) > 1 else words
        terms, counts = np.unique(pairs, return_counts=True)
        weights = (1 + np.log(counts)).astype(np.float32)
        votes = np.zeros(BITS, np.float64)
        for at in range(0, len(terms), CHUNK):
            part = terms[at : at + CHUNK]
            hashes = np.stack([mixed(part + np.uint64(k)) for k in range(1, BITS // 64 + 1)], axis=1)
            votes += weights[at : at + CHUNK] @ np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
        return np.packbits(2 * votes > weights.sum(dtype=np.float64)).tobytes()


def distance(a: str, b: str) -> Column:
    """The number of bits in which two columns of fingerprints differ."""
    parts = [[F.conv(F.substring(c, 1 + at, 15), 16, 10).cast("long") for c in (a, b)] for at in range(0, BITS // 4, 15)]
    return reduce(operator.add, (F.bit_count(x.bitwiseXOR(y)) for x, y in parts))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two columns of fingerprints."""
    return 1 - distance(a, b) / BITS


def fingerprint_texts(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The rows with a fingerprint column (hexadecimal) for each text column: ``{text column: new column}``.

    The text columns themselves are dropped. A null text, and one without words,
    has the fingerprint 0. Equal texts have equal fingerprints.
    """
    kept = [f for f in rows.schema if f.name not in columns]
    schema = rows.select([f.name for f in kept]).schema
    for name in columns.values():
        schema = schema.add(name, "string")

    def start():
        prints, seen = Fingerprints(), {}

        def of(text: str | None) -> str:
            nonlocal seen
            if text not in seen:
                seen = {} if len(seen) > 8 else seen  # a text often comes again in a neighbouring row
                seen[text] = prints.of(text or "").hex()
            return seen[text]

        def fingerprint(batch: pa.RecordBatch) -> dict[str, object]:
            made = zip(*([of(t) for t in row] for row in zip(*(batch.column(c).to_pylist() for c in columns))))
            return {f.name: batch.column(f.name) for f in kept} | dict(zip(columns.values(), made, strict=True))

        return fingerprint

    return map_slices(rows, start, schema)


def halves(fingerprint: str) -> list[Column]:
    """The two 64-bit halves of a fingerprint."""
    digits = [F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    return [F.shiftleft(high, 32).bitwiseOR(low) for high, low in (digits[:2], digits[2:])]


def block_values(first: Column, second: Column) -> list[Column]:
    """The bits of each block, from the two halves."""
    return [
        F.shiftrightunsigned(half, sum(BLOCK_BITS[:k])).bitwiseAND(F.lit((1 << width) - 1)) for half in (first, second) for k, width in enumerate(BLOCK_BITS)
    ]


def flips(width: int, most: int) -> Column:
    """An array of all numbers of ``width`` bits with at most ``most`` ones."""
    return F.array(*(F.lit(sum(1 << k for k in ones)).cast("long") for n in range(most + 1) for ones in combinations(range(width), n)))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Each query ``fingerprint`` with every ``near`` one within the radius, itself included.

    ``distance`` is the number of different bits, ``size`` the number of rows with the
    near fingerprint. Repeated queries count once; null fingerprints add nothing.

    Fingerprints are cut into six blocks, and a table for each block is keyed by it.
    Two that differ in at most ``radius`` bits differ in at most a sixth of these in
    some block. Each query therefore looks up its own blocks with every choice of so
    many bits flipped, which finds them all. Of several blocks that find a pair, the first counts.
    """
    blocks = 2 * len(BLOCK_BITS)
    most = radius // blocks
    asked = queries.where("fingerprint is not null").select("fingerprint").distinct()
    stored = fingerprints.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("size"))

    def table(rows: DataFrame, first: str, second: str, *more: str) -> DataFrame:
        cut = rows.select(*(half.alias(name) for half, name in zip(halves("fingerprint"), (first, second))), *more)
        return cut.select("*", F.posexplode(F.array(*block_values(F.col(first), F.col(second)))).alias("block", "bits"))

    masks = F.lit(None).cast("array<long>")
    for k, width in enumerate(BLOCK_BITS):
        masks = F.when(F.col("block") % len(BLOCK_BITS) == k, flips(width, most)).otherwise(masks)
    probes = table(asked, "a", "b").select("a", "b", "block", "bits", F.explode(masks).alias("flipped"))
    probes = probes.select("a", "b", (F.col("bits").bitwiseXOR(F.col("flipped")) * blocks + F.col("block")).alias("key"))
    index = table(stored, "c", "d", "size").select("c", "d", "size", (F.col("bits") * blocks + F.col("block")).alias("key"))

    unlike = F.col("a").bitwiseXOR(F.col("c")), F.col("b").bitwiseXOR(F.col("d"))
    apart = F.bit_count(unlike[0]) + F.bit_count(unlike[1])
    found_by = F.lit(None).cast("int")
    for k, bits in reversed([*enumerate(block_values(*unlike))]):
        found_by = F.when(F.bit_count(bits) <= most, F.lit(k)).otherwise(found_by)
    # The probes are many times the queries they come from, so their size isn't known before the join: they are never broadcast.
    pairs = probes.hint("merge").join(index, "key").where((apart <= radius) & (found_by == F.col("key") % blocks))

    def text(first: str, second: str) -> Column:
        return F.lower(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (first, second))))

    return pairs.select(text("a", "b").alias("query"), text("c", "d").alias("near"), apart.alias("distance"), "size")
