"""Link documents whose sets of word 5-grams are alike, and find the groups that links form.

The join treats small and large sets differently. Two small sets that link share a subset of known
size, so listing these subsets finds them outright. For large sets there are too many; they meet in
inverted lists of their rarest 5-grams, of which two that link must share some. The boundary lies
where the subsets would cost more than the lists.

Only groups are asked for, so large groups of near copies never turn into all their pairs. Lists
first link their members to the one that is in most lists, often the text all others come from.
After that, only members of different groups are compared, which are few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.llm.components import components
from dailypulse.llm.intermediate import written

SHINGLE_WORDS = 5
PERCENT = 80  # links need 100 * intersection >= PERCENT * union
_LARGEST_SMALL = 16
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 2_000_000
_SLOTS = 1 << 24
_PROBES = 2  # shared lists that a pair must show before its texts are compared


class WordHashes(dict):
    """Remembers the 64-bit hash of each word, as bytes, of at most ``remember`` words."""

    def __init__(self, remember: int = 400_000):
        super().__init__()
        self.remember = remember

    def __missing__(self, word: bytes) -> bytes:
        value = xxhash.xxh64_digest(word)
        if len(word) <= 100:  # an unspaced text is one word
            if len(self) >= self.remember:
                self.clear()
            self[word] = value
        return value


_hashes = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct 5-grams, of all its words if they are fewer.

    Words stand between white space; A-Z count as a-z. A null or blank text has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = np.frombuffer(b"".join(map(_hashes.__getitem__, words)), np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        joined = (joined ^ hashed[i : i + len(joined)]) * _PRIME
        joined ^= joined >> np.uint64(29)
    joined.sort()
    return joined[np.append(True, joined[1:] != joined[:-1])]


def least_overlap(n: int, m: int) -> int:
    """How many elements two sets of ``n`` and ``m`` must share to link."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def subset_sizes(n: int) -> set[int]:
    """The overlaps that a set of ``n`` may need with any set that can link with it."""
    partners = range(-(-PERCENT * n // 100), 100 * n // PERCENT + 1)
    return {least_overlap(n, m) for m in partners}


def prefix_length(n: int) -> int:
    """So many of a set's first elements, in any common order, hold one of every linked set's."""
    return n - -(-PERCENT * n // 100) + 1


def frequent_shingles(docs: DataFrame, most: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The 5-grams in most documents, as sorted hashes and how often each was met.

    They only decide the order of elements, so ``most`` bounds memory and not the result. Texts are
    counted in chunks, from which 5-grams that occur once aren't reported.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            columns = [values[counts > 1].view(np.int64), counts[counts > 1]]
            return pa.record_batch([*map(pa.array, columns)], ["shingle", "count"])

        sets, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                sets.append(shingles(text.as_py()))
                held += len(sets[-1])
                if held > _CHUNK:
                    yield repeated(sets)
                    sets, held = [], 0
        if sets:
            yield repeated(sets)

    found = (
        docs.select("text")
        .mapInArrow(count, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "shingle")
        .limit(most)
        .toArrow()
    )
    values = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], found["count"].to_numpy()[order]


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n, same, keys``: the set's size, a digest of the set, and its rarest elements.

    ``keys`` are as many as :func:`prefix_length`, or all of a set that may count as small.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = frequent.value
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py())
                n = len(found)
                sizes.append(n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                if len(values) and n:
                    at = np.searchsorted(values, found) % len(values)
                    often = np.where(values[at] == found, counts[at], 0)
                    found = found[np.argsort(often, kind="stable")]
                first = found[: n if n <= _LARGEST_SMALL else prefix_length(n)]
                keys.append(first.view(np.int64))
            starts = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(starts, np.concatenate(keys))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(digests), listed],
                ["doc_id", "n", "same", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n int, same binary, keys array<long>"
    )


def cheapest_boundary(partners: float) -> int:
    """The largest size at which subsets cost no more than inverted lists.

    ``partners`` is how many others a set meets in an average list.
    """
    size = 0
    while size < _LARGEST_SMALL:
        n = size + 1
        if sum(comb(n, c) for c in subset_sizes(n)) > prefix_length(n) * (1 + partners):
            break
        size = n
    return size


def _small_links(sets: DataFrame) -> DataFrame:
    """Links among small sets, found by equal subsets.

    Sets with an equal subset of size ``c`` link if they need no more in common. If any set links
    with another in this way, the smallest in the list does too, so links to that one suffice.
    """

    @F.arrow_udf("array<struct<c: int, subset: long>>")
    def subsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("c", pa.int32()), ("subset", pa.int64())]))
        for keys in batches:
            out = []
            for values in keys.to_pylist():
                values = np.sort(np.array(values, dtype=np.int64))
                chosen = [x for c in subset_sizes(len(values)) for x in combinations(values, c)]
                hashes = (xxhash.xxh64_intdigest(np.array(x).tobytes()) for x in chosen)
                out.append(
                    [{"c": len(x), "subset": h - (1 << 63)} for x, h in zip(chosen, hashes)]
                )
            yield pa.array(out, kind)

    found = sets.select("id", "n", F.explode(subsets("keys")).alias("k")).select("id", "n", "k.*")
    smallest = found.groupBy("c", "subset").agg(F.min(F.struct("n", "id")).alias("s"))
    enough = F.ceil(PERCENT * (F.col("n") + F.col("s.n")) / (100 + PERCENT)) <= F.col("c")
    return (
        found.join(smallest, ["c", "subset"])
        .where(enough & (F.col("id") != F.col("s.id")))
        .select(F.col("id").alias("a"), F.col("s.id").alias("b"))
    )


def _least_shared(n: Column, m: Column) -> Column:
    """How many listed elements sets of ``n`` and ``m`` must share to link.

    Beyond the listed ones, they share at most what is left of the larger set.
    """
    rest = F.ceil(PERCENT * F.greatest(n, m) / 100) - 1
    return F.ceil(PERCENT * (n + m) / (100 + PERCENT)) - rest


def _slot(column: Column | str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_SLOTS))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` of ids whose whole texts link."""
    # A bitmap of fixed size keeps most texts that no pair asks for out of the joins.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(_slot("id").alias("slot"))
    bitmap = ids.groupBy((F.col("slot") / 64).cast("long").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    )
    asked = (
        docs.select("doc_id", "text", _slot(F.col("doc_id").cast("long")).alias("slot"))
        .withColumn("part", (F.col("slot") / 64).cast("long"))
        .join(F.broadcast(bitmap), "part")
        .where(F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1)
    )

    @F.arrow_udf("boolean")
    def link(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out, last, held = [], None, None
            for x, y in zip(left, right):
                if (text := y.as_py()) != last:  # pairs of one document stand together
                    last, held = text, shingles(text)
                one = shingles(x.as_py())
                both = len(np.intersect1d(one, held, assume_unique=True))
                out.append(100 * both >= PERCENT * (len(one) + len(held) - both))
            yield pa.array(out, pa.bool_())

    first = asked.select(F.col("doc_id").cast("long").alias("a"), F.col("text").alias("text_a"))
    second = asked.select(F.col("doc_id").cast("long").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").where(link("text_a", "text_b")).select("a", "b")


def _with_central(lists: DataFrame) -> DataFrame:
    """Pairs of each set and the one in most lists that leads most of its own lists."""
    degree = F.count("*").over(Window.partitionBy("id"))
    central = F.max(F.struct("degree", "id", "n")).over(Window.partitionBy("key"))
    return (
        lists.withColumn("degree", degree)
        .withColumn("central", central)
        .where(F.col("id") != F.col("central.id"))
        .groupBy("id", "n", "central")
        .count()
        .where(F.col("count") >= _least_shared(F.col("n"), F.col("central.n")))
        .groupBy(F.col("id").alias("a"))
        .agg(F.max_by("central.id", F.struct("count", "central.id")).alias("b"))
    )


def _mixed(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``lists`` whose members belong to different groups, with the members' groups.

    ``main`` is a list's most frequent group.
    """
    in_list = Window.partitionBy("key")
    grouped = lists.join(groups, "id", "left")
    return (
        grouped.withColumn("component", F.coalesce("component", "id"))
        .withColumn("main", F.mode("component", True).over(in_list))
        .withColumn("outside", F.sum((F.col("component") != F.col("main")).cast("int")).over(in_list))
        .where("outside > 0")
    )


def _with_partners(mixed: DataFrame) -> DataFrame:
    """``mixed`` without the members that are in too few lists to link with any other there.

    The fewest shared elements are asked for by the smallest or the largest set in reach; one less
    makes up for rounding.
    """
    in_list, own = Window.partitionBy("key"), Window.partitionBy("id")
    n = F.col("n")
    smallest = F.greatest(F.min("smallest").over(own), F.ceil(PERCENT * n / 100))
    largest = F.least(F.max("largest").over(own), F.floor(100 * n / PERCENT))
    needed = F.least(_least_shared(n, smallest), _least_shared(n, largest)) - 1
    return (
        mixed.withColumn("smallest", F.min("n").over(in_list))
        .withColumn("largest", F.max("n").over(in_list))
        .withColumn("held", F.count("*").over(own))
        .withColumn("enough", F.col("held") >= needed)
        .where("enough")
    )


def _across(mixed: DataFrame) -> DataFrame:
    """All pairs from different groups that may link; a list's main group isn't paired with itself.

    Of each pair, the set in fewer lists decides which lists to compare: if both must share ``t``
    of them, all but its ``t - _PROBES`` longest lists hold ``_PROBES`` shared ones. So texts that
    share only a large group's common 5-grams aren't compared with each of its members.
    """
    own = Window.partitionBy("id").orderBy(F.desc("length"), "key")
    ranked = mixed.withColumn("length", F.count("*").over(Window.partitionBy("key"))).select(
        "key",
        "component",
        "main",
        F.struct("held", "id", "n", F.row_number().over(own).alias("rank")).alias("x"),
    )
    others = ranked.where("component != main").select(
        "key", F.col("component").alias("other"), F.col("x").alias("y")
    )
    meets = (F.col("component") != F.col("other")) & (
        (F.col("component") == F.col("main")) | (F.col("x.id") < F.col("y.id"))
    )
    n, m = F.col("x.n"), F.col("y.n")
    alike = F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT
    fewer = F.least("x", "y")
    needed = _least_shared(n, m)
    probed = (fewer["held"] >= needed) & (fewer["rank"] > needed - _PROBES)
    return (
        others.join(ranked, "key")
        .where(meets & alike & probed)
        .groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .agg(F.count("*").alias("shared"), F.first(needed).alias("needed"))
        .where(F.col("shared") >= F.least("needed", F.lit(_PROBES)))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own included. Texts
    without words link with nothing. Rows that repeat an id count as one document that holds all
    their texts; rows without an id get no component.
    """
    signed = written(signatures(docs), "signatures")
    usable = signed.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    # Equal sets first: from here on, the smallest id stands for all its copies.
    classes = usable.groupBy("same").agg(F.min("doc_id").alias("id"))
    sets = usable.withColumnRenamed("doc_id", "id").join(classes, ["same", "id"], "left_semi")
    sets = sets.dropDuplicates(["same", "id"]).select("id", "n", "keys")

    listed = F.slice("keys", 1, F.col("n") - F.ceil(PERCENT * F.col("n") / 100).cast("int") + 1)
    entries = sets.select("id", "n", F.explode(listed).alias("key"))
    members = F.count("*").over(Window.partitionBy("key"))
    lists = written(
        entries.withColumn("members", members).where(F.col("members") > 1), "lists"
    )

    # Small sets by their subsets.
    met = lists.agg(F.sum(F.col("members") - 1.0)).first()[0] or 0.0
    boundary = cheapest_boundary(met / max(1, sets.agg(F.sum(F.size(listed))).first()[0] or 1))
    lists = lists.where(F.col("n") > PERCENT * boundary // 100).drop("members")

    # Large sets by their lists.
    linked = _verified(written(_with_central(lists), "pairs"), docs)
    links = written(_small_links(sets.where(F.col("n") <= boundary)).union(linked), "links")
    rest = written(_with_partners(_mixed(lists, components(links))), "rest")
    final = components(links.union(_verified(written(_across(rest), "pairs"), docs)))

    labelled = classes.join(final, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component_id")
    )
    return signed.join(labelled, "same", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Of rows that repeat an id, one stays. Rows without an id are kept.
    """
    found = near_duplicates(docs.select("doc_id", "text"))
    copies = found.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    left = docs.join(copies, "doc_id", "left_anti").select(F.struct("*").alias("doc"), "doc_id")
    return (
        left.withColumn("row", row).dropDuplicates(["doc_id", "row"]).select("doc.*")
    )
