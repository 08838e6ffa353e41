"""Compress vectors to one byte for each of their parts, in exact integer arithmetic.

Each part of a vector is replaced by the number of the nearest entry in that part's codebook. The
codebooks are refined on the distinct parts with their counts. Sorted parts form a trie: all that
begin alike share the distances summed over their common components, so each node of the trie adds
one component's distances to all entries at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.intermediate import written

_LEAVES = 256  # up to so many neighbouring parts are walked together, level by level


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, by squared distance, and that distance.

    Ties go to the entry with the smaller index.
    """
    order = np.lexsort(parts.T[::-1])
    ordered, dims = parts[order], parts.shape[1]
    codes, errors = np.empty((2, len(parts)), np.int64)
    subtrees = [(0, len(parts), 0, np.zeros(len(entries), np.int64))]
    while subtrees:
        first, end, depth, above = subtrees.pop()
        if end - first > _LEAVES and depth < dims:
            column = ordered[first:end, depth]
            bounds = np.append(first + np.flatnonzero(np.diff(column)) + 1, end)
            while first < end:  # small children stay together, a large one goes a level down
                fit = bounds.searchsorted(first + _LEAVES, "right")
                if fit and bounds[fit - 1] > first:
                    subtrees.append((first, bounds[fit - 1], depth, above))
                else:
                    steps = ordered[first, depth] - entries[:, depth]
                    subtrees.append((first, bounds[fit], depth + 1, above + steps * steps))
                first = subtrees[-1][1]
            continue
        nodes, sums = np.zeros(end - first, np.int64), above[None]
        for d in range(depth, dims):
            column = ordered[first:end, d]
            opens = np.diff(column, prepend=column[0] - 1) != 0
            opens |= np.diff(nodes, prepend=-1) != 0
            heads = np.flatnonzero(opens)
            steps = column[heads, None] - entries[:, d]
            sums = sums[nodes[heads]] + steps * steps
            nodes = np.cumsum(opens) - 1
        best = sums.argmin(axis=1)
        codes[order[first:end]] = best[nodes]
        errors[order[first:end]] = sums[np.arange(len(sums)), best][nodes]
    return codes, errors


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def whole_components(vectors: DataFrame, vector: str, scale: int = 1024) -> DataFrame:
    """``vectors`` with ``whole``: their components times ``scale``, rounded down.

    Rows whose vector is null or empty, or holds nulls or components that aren't finite, are left
    out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where((F.size(vector) > 0) & finite).withColumn("whole", whole)


def fit_codebooks(
    vectors: DataFrame, order_by: str, parts: int = 4, entries: int = 256, rounds: int = 4
) -> np.ndarray:
    """Codebooks for the column ``whole``: an integer for each part, entry and component.

    They start as the parts of the first ``entries`` vectors in the order of ``order_by``. In each
    round, every entry becomes the mean, rounded down, of the parts nearest to it; an entry without
    parts stays. All vectors have one length, a multiple of ``parts``; components are below 2^24,
    so that sums stay exact. Without vectors there are no entries.
    """
    if entries > 256:
        raise ValueError("a code is one byte: there can be at most 256 entries")
    begin = vectors.orderBy(F.asc_nulls_last(order_by), "whole").limit(entries).select("whole")
    first = np.array([row.whole for row in begin.collect()], np.int64)
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    width, rest = divmod(first.shape[1], parts)
    if rest:
        raise ValueError(f"vectors of {first.shape[1]} components have no {parts} equal parts")
    codebooks = first.reshape(len(first), parts, width).transpose(1, 0, 2)

    part = [
        F.struct(F.lit(p).alias("position"), F.slice("whole", p * width + 1, width).alias("part"))
        for p in range(parts)
    ]
    distinct = written(
        vectors.select(F.explode(F.array(*part)).alias("p"))
        .groupBy("p.position", "p.part")
        .agg(F.count("*").alias("n"))
        .repartitionByRange("position", "part")
        .sortWithinPartitions("position", "part"),
        "vector-parts",
    )
    for _ in range(rounds):
        codebooks = _refined(distinct, codebooks)
    return codebooks


def _refined(distinct: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every task sends one row for each entry that it found to be nearest."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)  # the last one counts
        for batch in batches:
            positions, n = batch["position"].to_numpy(), batch["n"].to_numpy()
            members = _matrix(batch["part"])
            for p in np.unique(positions):
                here = positions == p
                codes, _ = nearest_entries(members[here], codebooks[p])
                weighted = np.column_stack([members[here], np.ones(here.sum(), np.int64)])
                np.add.at(sums[p], codes, weighted * n[here, None])
        position, entry = np.nonzero(sums[:, :, -1])
        found = pa.array(list(sums[position, entry]), pa.list_(pa.int64()))
        yield pa.record_batch({"position": position, "entry": entry, "sums": found})

    totals = (
        distinct.mapInArrow(add_up, "position long, entry long, sums array<long>")
        .groupBy("position", "entry")
        .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums"))
    )
    refined = codebooks.copy()
    for row in totals.collect():  # at most one for each entry
        *sums, n = row.sums
        refined[row.position, row.entry] = [total // n for total in sums]
    return refined


def coded(whole: Column, codebooks: np.ndarray) -> Column:
    """Each vector's ``code``, one byte a part, and ``error``, its squared distance from it."""
    n_parts, _, width = codebooks.shape

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = batch.flatten().to_numpy().reshape(len(batch), n_parts, width)
            codes = np.empty((len(batch), n_parts), np.uint8)
            total = np.zeros(len(batch), np.int64)
            for p in range(n_parts):
                codes[:, p], errors = nearest_entries(parts[:, p], codebooks[p])
                total += errors
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.StructArray.from_arrays([code, pa.array(total)], ["code", "error"])

    return encode(whole)


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The whole components that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, code)])
