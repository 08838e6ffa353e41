"""Nearest neighbours by cosine, exact, from a blockwise join of queries and vectors.

Both sides are dealt into blocks, and every block of queries meets every block of vectors once. In
a block, products of 8-bit codes give each cosine within a known error; only pairs that may still
be among the best are computed from the vectors themselves.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TILE = 1024
_PAIRS = 1 << 16  # recomputed at once


def _unit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the vectors at length 1, their scales, and the lengths of the errors.

    Codes are kept as 32-bit floats, whose products add up exactly as long as sums stay under 2^24.
    """
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale)
    errors = np.linalg.norm(unit - codes * scale, axis=1)
    return codes.astype(np.float32), scale[:, 0], errors


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row in double precision, always in the same order of addition."""
    products = (left * right).sum(axis=1)
    return products / np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[list[tuple[float, int]]]:
    """For each query, its ``k`` best as ``(cosine, -id)``, leaving out its own id."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    query_codes, query_scale, query_error = _unit_codes(queries)
    codes, scale, error = _unit_codes(vectors)
    slack = 1e-6 + len(codes[0]) * 2e-7 * (len(codes[0]) * 127**2 >= 2**24)
    for a in range(0, len(query_ids), _TILE):
        q = slice(a, a + _TILE)
        for b in range(0, len(ids), _TILE):
            v = slice(b, b + _TILE)
            cosine = (query_codes[q] @ codes[v].T) * np.outer(query_scale[q], scale[v])
            within = query_error[q, None] * (1 + error[v]) + error[v] + slack
            cosine[query_ids[q, None] == ids[v]] = -np.inf
            least = np.array([heap[0][0] if len(heap) == k else -2.0 for heap in best[q]])
            if cosine.shape[1] >= k:
                sure = np.partition(cosine - within, -k, axis=1)[:, -k]
                least = np.maximum(least, sure)
            at_query, at_vector = np.nonzero(cosine + within >= least[:, None])
            at_query, at_vector = at_query + a, at_vector + b
            scores = np.concatenate(
                [np.empty(0)]
                + [
                    _cosines(queries[at_query[p : p + _PAIRS]], vectors[at_vector[p : p + _PAIRS]])
                    for p in range(0, len(at_query), _PAIRS)
                ]
            )
            order = np.lexsort((ids[at_vector], -scores, at_query))
            ranked = at_query[order]
            place = np.arange(len(order)) - np.searchsorted(ranked, ranked)
            for i in order[place < k]:
                heap, found = best[at_query[i]], (float(scores[i]), -int(ids[at_vector[i]]))
                if len(heap) < k:
                    heapq.heappush(heap, found)
                else:
                    heapq.heappushpop(heap, found)
    return best


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, max_block_bytes: int = 32 << 20
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` may use both. Equal cosines are
    ranked by id. Null ids take no part, nor do vectors that are null, zero, or hold anything but
    finite numbers. Of rows that repeat an id, the smallest vector counts. Only vectors of the same
    length are compared. Blocks hold at most ``max_block_bytes`` of vectors; a task takes about six
    times as much.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    total, longest = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    fitting = max(1, max_block_bytes // (8 * max(1, longest or 0)))
    rows = min(fitting, max(_TILE, total // (4 * parallel)))
    blocks, query_blocks = ceil(total / rows) or 1, ceil(usable.where(is_query).count() / rows) or 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        once = side.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return (
            once.select("vec_id", F.col("embedding").cast("array<double>"), block.alias(own))
            .withColumn("size", F.size("embedding"))
            .withColumn(other, copies)
            .groupBy("size", "block", "query_block")
        )

    def search(key: tuple, queries: pa.Table, others: pa.Table) -> pa.Table:
        size, found = key[0].as_py(), []
        if len(queries) and len(others):
            ids = queries["vec_id"].to_numpy()
            sides = [
                x["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
                for x in (queries, others)
            ]
            best = best_in_block(ids, sides[0], others["vec_id"].to_numpy(), sides[1], k)
            found = [(int(i), -other, score) for i, heap in zip(ids, best) for score, other in heap]
        columns = [*zip(*found)] or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table(
            [pa.array(x, t) for x, t in zip(columns, types)], ["query_id", "vec_id", "score"]
        )

    asked = dealt(usable.where(is_query), "query_block", query_blocks, "block", blocks)
    held = dealt(usable, "block", blocks, "query_block", query_blocks)
    found = asked.cogroup(held).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
