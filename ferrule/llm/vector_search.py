"""Exact search for the vectors with the highest inner product.

The distances of all vectors to a set of pivots are computed once. By the triangle
inequality two vectors lie at least as far apart as their distances to any pivot differ,
so the largest difference bounds their distance from below and, with both lengths, their
inner product from above. Candidates are evaluated from the highest bound down, until the
next bound is below the best scores found.

Vectors are packed into blocks of rows. Every block of queries meets every block of
candidates, and a task passes on only the best of each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.stored import stored
from ferrule.llm.vectors import usable, whole_numbers, widest

PIVOTS = 64
#: Pivots are picked among so many vectors. They decide only how much work is saved.
PIVOT_SAMPLE = 2048
#: Vectors of a block, queries bounded together, and query blocks whose best rows a task holds.
BLOCK, TILE, HELD = 4096, 32, 256
#: Candidates of a query evaluated first; the number grows from step to step.
FIRST = 128
_BLOCK_SCHEMA = "ids binary, asks binary, vectors binary, distances binary"


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those before it."""
    if not len(vectors):
        return vectors
    chosen, away = [0], np.full(len(vectors), np.inf)
    while len(chosen) < count:
        away = np.minimum(away, ((vectors - vectors[chosen[-1]]).astype(np.float64) ** 2).sum(axis=1))
        if away.max() == 0:
            break
        chosen.append(int(away.argmax()))
    return vectors[chosen]


def _packed(ids: np.ndarray, asks: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> pa.RecordBatch:
    parts = [pa.array([x.tobytes()], pa.binary()) for x in (ids, asks, vectors, distances)]
    return pa.RecordBatch.from_arrays(parts, names=["ids", "asks", "vectors", "distances"])


def _pack(pivots: np.ndarray, width: int, limit: int) -> Callable:
    """Blocks of rows with their distances to all pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                vectors = whole_numbers(part.column("vector"), width, limit)
                distances = np.stack([np.sqrt(((vectors - p).astype(np.float64) ** 2).sum(axis=1)) for p in pivots])
                yield _packed(part.column("vec_id").to_numpy(), part.column("asks").to_numpy(zero_copy_only=False),
                              vectors, distances.astype(np.float32))
    return run


class Block:
    """A packed block: rows as whole numbers, their squared lengths, and a row of distances per pivot."""

    def __init__(self, row: dict[str, bytes], width: int):
        self.ids = np.frombuffer(row["ids"], dtype=np.int64)
        self.asks = np.frombuffer(row["asks"], dtype=bool)
        self.vectors = np.frombuffer(row["vectors"], dtype=np.int64).reshape(-1, width)
        self.distances = np.frombuffer(row["distances"], dtype=np.float32).reshape(-1, len(self.ids))
        self.squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], prefix: str, width: int) -> Iterator[Block]:
    names = ("ids", "asks", "vectors", "distances")
    for batch in batches:
        for i in range(batch.num_rows):
            yield Block({n: batch.column(prefix + n)[i].as_py() for n in names}, width)


def _only_queries(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for block in _blocks(batches, "", width):
            at = np.flatnonzero(block.asks)
            held.append((block.ids[at], block.asks[at], block.vectors[at], block.distances[:, at]))
            rows += len(at)
            if rows >= BLOCK:
                yield _packed(*[np.concatenate(x, axis=a) for x, a in zip(zip(*held), (0, 0, 0, 1))])
                held, rows = [], 0
        if rows:
            yield _packed(*[np.concatenate(x, axis=a) for x, a in zip(zip(*held), (0, 0, 0, 1))])
    return run


def highest_products(queries: Block, candidates: Block) -> Iterator[np.ndarray]:
    """For each query an upper bound of its product with every candidate."""
    # Distances are rounded to 32 bits; what that may add to a difference is taken off again.
    slack = 1e-6 * (queries.distances.max(initial=0) + candidates.distances.max(initial=0))
    for first in range(0, len(queries.ids), TILE):
        near = queries.distances[:, first:first + TILE]
        apart = np.zeros((near.shape[1], len(candidates.ids)), dtype=np.float32)
        for q, c in zip(near, candidates.distances):
            difference = np.subtract.outer(q, c)
            np.maximum(apart, np.abs(difference, out=difference), out=apart)
        apart = np.maximum(apart.astype(np.float64) - slack, 0)
        lengths = queries.squares[first:first + TILE, None] + candidates.squares
        yield from (lengths - apart ** 2) / 2 + 1e-12 * lengths + 0.01


class Best:
    """The ``k`` best candidates of a query so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def least(self) -> float:
        """What a score must reach to matter."""
        return self.scores[-1] if len(self.ids) == self.k else -math.inf

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, candidates: Block) -> None:
        at = np.flatnonzero((bounds >= self.least()) & (candidates.ids != own))
        at, step = at[np.argsort(-bounds[at])], FIRST
        falling = -bounds[at]
        first = 0
        while first < len(at):
            now = at[first:first + step]
            ids = np.concatenate([self.ids, candidates.ids[now]])
            scores = np.concatenate([self.scores, candidates.vectors[now] @ query])
            top = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[top], scores[top]
            first, step = first + step, step * 4
            at = at[:np.searchsorted(falling, -self.least(), side="right")]


def _search(k: int, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, list[Best]]] = {}

        def out() -> pa.RecordBatch:
            rows = [(np.full(len(b.ids), i), b.ids, b.scores) for ids, found in best.values() for i, b in zip(ids, found)]
            columns = [np.concatenate(x) for x in zip(*rows)] if rows else [np.empty(0, dtype=np.int64)] * 3
            best.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for queries, candidates in zip(_blocks([batch], "q_", width), _blocks([batch], "", width)):
                key = queries.ids.tobytes()
                if key not in best:
                    if len(best) >= HELD:
                        yield out()
                    best[key] = queries.ids, [Best(k) for _ in queries.ids]
                for i, bounds in enumerate(highest_products(queries, candidates)):
                    best[key][1][i].search(queries.vectors[i], queries.ids[i], bounds, candidates)
        yield out()
    return run


def most_similar(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query.

    Queries are the rows of ``vectors(vec_id, embedding)`` that fulfil ``asks``; candidates
    are all rows but the query's own. Components are multiplied by 256 and rounded down
    first, so scores are whole numbers. Ties go to the smaller vec_id; with fewer
    candidates, all are returned.

    Rows without vec_id, and vectors that are null or hold null or infinite components or
    NaN, take no part. Of rows that share a vec_id, the one with the smallest vector counts. Shorter
    vectors are filled with zeros.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = stored(vectors.select("vec_id", vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
                  .where(F.col("vec_id").isNotNull() & usable("vector")).groupBy("vec_id")
                  .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    width = max(1, widest(rows, "vector"))
    limit = math.isqrt(2**62 // width)
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow()
    pivots = spread_out(whole_numbers(sample["vector"].combine_chunks(), width, limit), PIVOTS)

    blocks = stored(rows.mapInArrow(_pack(pivots, width, limit), _BLOCK_SCHEMA), "vector-blocks")
    queries = stored(blocks.mapInArrow(_only_queries(width), _BLOCK_SCHEMA), "query-blocks")
    # Few packed rows on either side; small sets of query blocks are copied to all tasks, larger ones
    # are met partition by partition.
    met = blocks.crossJoin(queries.select([F.col(c).alias("q_" + c) for c in queries.columns]))
    found = met.mapInArrow(_search(k, width), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
