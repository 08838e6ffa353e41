"""Score how likely each text is of good quality, from measures of its whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.additive_model import AdditiveModel
from dailypulse.llm.labelled import labelled_sample

_SYMBOLS = np.frombuffer(b"#*$%&<>|", dtype=np.uint8)


def measures(text: str | None) -> list[float]:
    """What the model sees of a text; all 0 for a null or empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * 14
    lines = text.split("\n")
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    n, letters = len(words), counts[65:91].sum() + counts[97:123].sum()
    return [
        np.log(n),
        len(text) / n,
        max(map(len, words)),
        len(set(words)) / n,
        len(lines) / n,
        1 - len(set(lines)) / len(lines),
        counts[65:91].sum() / (letters + 1),
        counts[48:58].sum() / n,
        counts[_SYMBOLS].sum() / n,
        counts[ord("|")] / n,
        counts[ord("!")] / n,
        counts[ord(".")] / n,
        counts[ord(",")] / n,
        letters / len(text),
    ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    held_out: int = 1,
    max_documents: int = 20_000,
) -> AdditiveModel:
    """Learn from the labels' ``quality`` outside the held-out fold.

    The model is small and settles soon, so it is fitted on a sample of ``max_documents``.
    """
    sample = labelled_sample(docs, labels, "quality", folds, held_out, max_documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(text.as_py()) for text in batch["text"]]
            values = pa.array(rows, pa.list_(pa.float64()))
            yield pa.record_batch([values, batch["label"]], ["measures", "label"])

    rows = sample.mapInArrow(measure, "measures array<double>, label int").collect()
    values = np.array([row.measures for row in rows], dtype=float)
    return AdditiveModel.fit(
        values.reshape(len(rows), len(measures(None))),
        np.array([row.label for row in rows], dtype=float),
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.predict(np.array([measures(t.as_py()) for t in texts])))

    return score(text)
