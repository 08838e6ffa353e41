"""Align the token ids of two tokenizers through the bytes they stand for.

Both encode the same text. Offsets where tokens of both end cut a text into groups; tokens whose
bytes overlap are linked. Most groups hold one token of each side with equal bytes, and a table
made from the vocabularies alone says which id that is on the other side. So these links are
counted in one vector as long as the vocabulary. Only the other links are counted pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dailypulse.llm.byte_tokens import byte_tokens
from dailypulse.llm.intermediate import written

_BATCH_BYTES = 16 << 20
_FREQUENT = 100_000
_PAIR = 32  # a pair of ids is one integer: the left id, shifted by so many bits, and the right id


class Aligned(NamedTuple):
    """Two rows of tokens for one text: their groups as text, and all linked pairs of ids."""

    n_left: int
    n_right: int
    n_groups: int
    groups: str
    links: np.ndarray


NOTHING = Aligned(0, 0, 0, "", np.zeros(0, np.int64))


class Aligner:
    """Both tokenizers, and the bytes of all their tokens.

    ``same`` is the right id with the same bytes for each left id, or -1.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.left = byte_tokens(byte_vocabulary)
        self.right = SentencePieceProcessor(model_proto=piece_model)
        spell = self.left.encoding.decode_single_token_bytes
        known = {i: spell(i) for i in self.left.ids}
        self.left_bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.right_bytes = [_piece_bytes(self.right, i) for i in range(len(self.right))]
        self.left_lengths = np.array([*map(len, self.left_bytes)])
        self.right_lengths = np.array([*map(len, self.right_bytes)])
        # Single bytes come first, so that a letter's own piece replaces them.
        order = sorted(range(len(self.right)), key=lambda i: not self.right.is_byte(i))
        by_bytes = {self.right_bytes[i]: i for i in order}
        self.same = np.array([by_bytes.get(spelled, -1) for spelled in self.left_bytes])
        # Each id as it stands within its side of a group, then as it ends that side.
        self.names = [f"{i}{mark}" for i in range(len(self.left_bytes)) for mark in ",|"]
        self.names += [f"{i}{mark}" for i in range(len(self.right_bytes)) for mark in ",;"]

    def align(self, text: str | None) -> Aligned:
        """Alignment of one whole text, with a space before it on both sides."""
        if not text:
            return NOTHING
        left = np.frombuffer(self.left.encode_at_once(" " + text), "<u4").astype(np.int64)
        right = np.array(self.right.encode(text))
        spelled = b" " + text.encode()
        for ids, names in ((left, self.left_bytes), (right, self.right_bytes)):
            if b"".join([names[i] for i in ids.tolist()]) != spelled:
                return NOTHING

        left_ends, right_ends = self.left_lengths[left].cumsum(), self.right_lengths[right].cumsum()
        left_at, right_at = np.zeros((2, len(spelled) + 1), np.int64)  # where tokens end
        left_at[left_ends] = right_at[right_ends] = 1
        left_closes, right_closes = right_at[left_ends] == 1, left_at[right_ends] == 1
        # Between two neighbouring ends of either side, one token of each side overlaps.
        ends = np.flatnonzero(left_at | right_at)
        before = ends - 1
        links = left[left_at.cumsum()[before]] << _PAIR | right[right_at.cumsum()[before]]

        # Each token comes after the other side's tokens of the groups before, or up to its own.
        left_counts = np.append(0, np.flatnonzero(left_closes) + 1)
        right_counts = np.append(0, np.flatnonzero(right_closes) + 1)
        left_group, right_group = (
            closes.cumsum() - closes for closes in (left_closes, right_closes)
        )
        names = np.empty(len(left) + len(right), np.int64)
        names[np.arange(len(left)) + right_counts[left_group]] = 2 * left + left_closes
        names[np.arange(len(right)) + left_counts[right_group + 1]] = (
            2 * (len(self.left_bytes) + right) + right_closes
        )
        groups = "".join([self.names[i] for i in names.tolist()])[:-1]
        return Aligned(len(left), len(right), len(left_counts) - 1, groups, links)


def _piece_bytes(model: SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    if model.is_byte(i):  # written as <0x41>
        return bytes([int(piece[3:-1], 16)])
    return piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """One aligner in each Python process."""
    return Aligner(byte_vocabulary, piece_model)


_ALIGNED = pa.schema(
    [
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_left", pa.int64()),
        ("n_right", pa.int64()),
        ("n_groups", pa.int64()),
        ("n_links", pa.int64()),
        ("groups", pa.string()),
        ("same", pa.list_(pa.int64())),
        ("same_links", pa.list_(pa.int64())),
        ("other", pa.list_(pa.int64())),
        ("other_links", pa.list_(pa.int64())),
    ]
)


def alignments(docs: DataFrame, byte_vocabulary_file: str, piece_model_file: str) -> DataFrame:
    """Aligned tokens of every text, from a byte-level vocabulary and a sentencepiece model.

    ``row`` numbers the rows of ``docs``, so that repeated or null ids stay apart. ``groups`` reads
    ``a1,a2|b1;a3|b2``. ``same`` holds the distinct linked pairs of ids that the vocabularies alone
    tell to be equal, ``other`` the rest; ``same_links`` and ``other_links`` say how often each is
    linked in the text. Names of special tokens are ordinary text. Null and empty texts have no
    tokens, nor have texts that one side can't spell byte by byte.
    """
    vocabulary = Path(byte_vocabulary_file).read_text(encoding="utf-8")
    model = Path(piece_model_file).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = aligner(vocabulary, model), TaskContext.get().partitionId() << 40
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = both.align(text.as_py())
                pairs, links = np.unique(found.links, return_counts=True)
                same = both.same[pairs >> _PAIR] == pairs & ((1 << _PAIR) - 1)
                counts = found.n_left, found.n_right, found.n_groups, len(found.links)
                lists = pairs[same], links[same], pairs[~same], links[~same]
                rows.append((row, doc_id, *counts, found.groups, *lists))
                row, held = row + 1, held + len(found.groups) + 16 * len(pairs) + 100
                if held >= _BATCH_BYTES:
                    yield pa.record_batch([*map(list, zip(*rows))], schema=_ALIGNED)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([*map(list, zip(*rows))], schema=_ALIGNED)

    columns = (
        "row long, doc_id long, n_left long, n_right long, n_groups long, n_links long, "
        "groups string, same array<long>, same_links array<long>, "
        "other array<long>, other_links array<long>"
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return written(texts.mapInArrow(align, columns), "aligned")


def _count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per pair of equal ids, counted in a vector over all left ids."""
    right, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        pairs = batch["same"].flatten().to_numpy()
        left = pairs >> _PAIR
        found = np.bincount(left, minlength=len(counts))
        found[: len(counts)] += counts
        right, counts = np.pad(right, (0, len(found) - len(right))), found
        right[left] = pairs & ((1 << _PAIR) - 1)
    left = np.flatnonzero(counts)
    yield pa.record_batch({"pair": left << _PAIR | right[left], "n_docs": counts[left]})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link two ids: ``left_id, right_id, n_docs, pair, same, best``.

    ``best`` is the highest count of the left id. This is also the table to translate ids with.
    """
    same = aligned.select("same").mapInArrow(_count_same, "pair long, n_docs long")
    other = aligned.select(F.explode("other").alias("pair")).groupBy("pair")
    counts = written(
        same.groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumn("same", F.lit(True))
        .unionByName(other.agg(F.count("*").alias("n_docs")).withColumn("same", F.lit(False)))
        .withColumn("left_id", F.shiftright("pair", _PAIR))
        .withColumn("right_id", F.col("pair").bitwiseAND((1 << _PAIR) - 1)),
        "pair-counts",
    )
    best = counts.groupBy("left_id").agg(F.max("n_docs").alias("best"))
    return counts.join(F.broadcast(best), "left_id")  # at most one row for each id of a vocabulary


def _listed(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values``, one for each entry of ``lists``, over each list."""
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: ``n_best`` links to a most frequent partner, and ``count_sum`` over all links.

    Pairs of equal ids, and others that make up more than a 100,000th of all entries, are few by
    definition, and looked up in memory. Only the rest, where no pair is frequent, is joined.
    """
    entries = counts.where("NOT same").agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.col("same") | (F.col("n_docs") * _FREQUENT > entries)
    known = counts.where(frequent).select("pair", "n_docs", "best").toArrow().sort_by("pair")
    pairs = np.append(known["pair"].to_numpy(), np.iinfo(np.int64).max)
    n_docs = np.append(known["n_docs"].to_numpy(), 0)
    is_best = np.append(known["n_docs"].to_numpy() == known["best"].to_numpy(), False)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, count_sum = np.zeros((2, len(batch)), np.int64)
            for name in ("same", "other"):
                lists = batch[name]
                links = batch[f"{name}_links"].flatten().to_numpy()
                wanted = lists.flatten().to_numpy()
                at = np.searchsorted(pairs, wanted)
                links = links * (pairs[at] == wanted)
                n_best += _listed(lists, links * is_best[at])
                count_sum += _listed(lists, links * n_docs[at])
            yield pa.record_batch({"row": batch["row"], "n_best": n_best, "count_sum": count_sum})

    lists = aligned.select("row", "same", "same_links", "other", "other_links")
    in_memory = lists.mapInArrow(score, "row long, n_best long, count_sum long")
    common = counts.where(frequent).select("pair")
    entry = F.explode(F.arrays_zip("other", "other_links")).alias("entry")
    joined = (
        aligned.select("row", entry)
        .select("row", F.col("entry.other").alias("pair"), "entry.other_links")
        .join(F.broadcast(common), "pair", "left_anti")
        .join(counts, "pair")
        .select(
            "row",
            F.when(F.col("n_docs") == F.col("best"), F.col("other_links")).otherwise(0),
            F.col("other_links") * F.col("n_docs"),
        )
    )
    return (
        in_memory.union(joined)
        .groupBy("row")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
