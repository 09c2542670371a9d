"""Exact search for the highest inner products, with a table of distances to pivots.

Vectors lie in blocks. For each vector its distances to a few pivots are computed
once. By the triangle inequality they give the least possible distance between a
query and a candidate, and with the lengths of both the highest possible inner
product. A query takes a block's candidates in the order of these bounds and stops
when the next bound can't reach its worst result so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import map_slices, map_tasks, parse_schema

PIVOTS = 32
BLOCK_ROWS = 2048
#: Vectors of one cell of the grid of queries and candidates.
CELL_QUERIES, CELL_CANDIDATES = 4096, 8192
#: Candidates whose products are computed at once.
STEP = 256

BLOCK = "dims int, block int, ids binary, vectors binary, distances binary"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down; rows without an id, or with a null or non-finite component, are left out."""
    x = F.transform(F.col("embedding"), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))


def packed(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Blocks of vectors of equal length, with their distances to the pivots of that length."""
    arrow = to_arrow_schema(parse_schema(BLOCK))

    def block(dims: int, rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids, matrix = np.array([i for i, _ in rows], "<i8"), np.stack([v for _, v in rows])
        away = np.sqrt(((matrix[:, None, :] - pivots.get(dims, np.zeros((1, dims)))[None]) ** 2).sum(axis=2))
        columns = [[dims], [int(ids[0]) & 0x7FFFFFFF], [ids.tobytes()], [matrix.tobytes()], [away.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                rows = waiting.setdefault(len(v), [])
                rows.append((i, v.values.to_numpy()))
                if len(rows) == BLOCK_ROWS:
                    yield block(len(v), waiting.pop(len(v)))
        for dims, rows in waiting.items():
            yield block(dims, rows)

    return map_tasks(vectors, run, BLOCK)


def best_in_block(query: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The query's ``k`` best (score, id) of a block, by descending score, then ascending id."""
    order = np.argsort(-bounds)
    scores, found = np.empty(0), np.empty(0, np.int64)
    for at in range(0, len(order), STEP):
        part = order[at : at + STEP]
        if len(scores) >= k and bounds[part[0]] < scores[k - 1]:
            break
        part = part[ids[part] != own]
        scores, found = np.append(scores, vectors[part] @ query), np.append(found, ids[part])
        top = np.lexsort((found, -scores))[:k]
        scores, found = scores[top], found[top]
    return [*zip(scores.astype(np.int64).tolist(), found.tolist())]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers as doubles), as
    ``whole_vectors`` gives them. A query's own id is no candidate; ties go to the
    smaller id; fewer candidates give fewer rows. Only vectors of the same length
    are compared.
    """
    chosen: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect():
        chosen.setdefault(len(row.vector), []).append(row.vector)
    table = {dims: np.array(rows) for dims, rows in chosen.items()}
    down, across = (-(-rows.count() // size) or 1 for rows, size in ((queries, CELL_QUERIES), (vectors, CELL_CANDIDATES)))

    def cells(blocks: DataFrame, own: str, other: str, parts: int, copies: int, prefix: str) -> DataFrame:
        named = blocks.select("dims", F.pmod(F.xxhash64("block", "ids"), F.lit(parts)).alias(own), *(F.col(c).alias(prefix + c) for c in ("ids", "vectors", "distances")))
        return named.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    grid = cells(packed(queries, table), "q", "c", down, across, "q_").join(cells(packed(vectors, table), "c", "q", across, down, "c_"), ["dims", "q", "c"])

    def start():
        def search(batch: pa.RecordBatch) -> dict[str, list]:
            found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
            for row in batch.to_pylist():
                (ids, x, away), (q_ids, q, q_away) = (
                    (i := np.frombuffer(row[p + "ids"], "<i8"), np.frombuffer(row[p + "vectors"]).reshape(len(i), -1), np.frombuffer(row[p + "distances"]).reshape(len(i), -1))
                    for p in ("c_", "q_")
                )
                lengths = (x**2).sum(axis=1)
                for own, query, own_away in zip(q_ids.tolist(), q, q_away):
                    least = np.maximum(np.abs(away - own_away).max(axis=1) - 1e-6, 0)
                    for score, vec_id in best_in_block(query, (lengths + query @ query - least**2) / 2 + 1e-3, x, ids, own, k):
                        found["query_id"].append(own)
                        found["vec_id"].append(vec_id)
                        found["score"].append(score)
            return found

        return search

    best = map_slices(grid, start, "query_id long, vec_id long, score long", 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
