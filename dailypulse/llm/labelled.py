"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.intermediate import written

_BUCKETS = 1_000_000


def fold(doc_id: str, folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_documents: int
) -> DataFrame:
    """About ``max_documents`` labelled texts outside the held-out fold: ``text, label``.

    Documents are chosen by a hash of their id, all of them where there are fewer. Labels that
    repeat an id count once, the larger one; so do repeated ids and copies of a text. Null ids,
    labels and texts take no part.
    """
    known = (
        labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(_BUCKETS)) < share * _BUCKETS)
    sample = (  # the chosen ids are as few as the bound, so every machine can hold them
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy(F.sha2("text", 256))
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
        .select("text", "label")
    )
    return written(sample, "labelled")
