"""Find toxic sentences with labels of whole documents only.

A document is toxic if at least one of its sentences is, so its probability is the noisy-or of its
sentences': ``1 - (1 - leak) * product(1 - sentence)``. The leak stands for labels that no sentence
explains. Fitting this to document labels teaches the sentence model, which then says where.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.labelled import labelled_sample

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
_STEMS = (4, 5)
# Labels that no word explains must not condemn every text without a suspicious word.
_LARGEST_LEAK = 0.1


def word_features(word: str) -> list[str]:
    """A word without punctuation around it, and its first letters, for its other endings."""
    plain = _EDGES.sub("", word)
    return [plain, *(f"{plain[:n]}-" for n in _STEMS if len(plain) >= n)] if plain else []


class Lexicon(dict):
    """Maps a word as it stands in a text to the numbers of its known features, or to nothing."""

    def __init__(self, features: list[str], remember: int = 300_000):
        super().__init__()
        self.numbers = {feature: i for i, feature in enumerate(features)}
        self.remember = remember

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = (self.numbers.get(x) for x in word_features(word))
        known = tuple(i for i in found if i is not None)
        if len(word) <= 100:  # an unspaced text is one word
            if len(self) >= self.remember:
                self.clear()
            self[word] = known
        return known

    def sentences(self, text: str | None) -> dict[str, list[int]]:
        """The sentences that hold known features, with these; each distinct sentence once."""
        text = (text or "").lower()
        if not any(map(self.__getitem__, text.split())):
            return {}
        out = {}
        for sentence in _SENTENCE_END.split(text):
            if found := {i for word in sentence.split() for i in self[word]}:
                out[sentence] = sorted(found)
        return out


@dataclass
class ToxicityModel:
    features: list[str]
    weights: np.ndarray
    bias: float
    leak: float

    def chances(self, sentences: list[list[int]]) -> np.ndarray:
        scores = np.array([self.weights[found].sum() for found in sentences]) + self.bias
        return 1 / (1 + np.exp(-scores))


def _telling_features(sample: DataFrame, least: float) -> list[str]:
    """Features found in toxic texts more often than chance explains, the clearest first.

    They are as many as the sample shows, so their number is bounded with the sample's.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            columns = [[*texts], [*texts.values()], [toxic[x] for x in texts]]
            out = pa.record_batch(columns, ["feature", "texts", "toxic"])
            texts.clear(), toxic.clear()
            return out

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                words = set(text.as_py().lower().split())
                found = {x for word in words for x in word_features(word)}
                texts.update(found)
                if label:
                    toxic.update(found)
                if len(texts) > 400_000:
                    yield flush()
        if texts:
            yield flush()

    totals = sample.agg(F.count("*"), F.sum("label")).first()
    if not totals[1]:
        return []
    share = totals[1] / totals[0]
    spread = F.col("texts") * share * (1 - share)
    surplus = F.col("toxic") - F.col("texts") * share
    counts = sample.mapInArrow(count, "feature string, texts long, toxic long")
    rows = (
        counts.groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3) & (surplus > 0))
        .select("feature", (surplus * surplus / spread).alias("evidence"))
        .where(F.col("evidence") >= least)
        .orderBy(F.desc("evidence"), "feature")
        .collect()
    )
    return [row.feature for row in rows]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    held_out: int = 2,
    max_documents: int = 20_000,
    least_evidence: float = 20.0,
    steps: int = 300,
) -> ToxicityModel:
    """Learn from the labels' ``toxic`` outside the held-out fold, on a sample of ``max_documents``.

    Without toxic examples, the model knows no toxic sentence and every text scores near 0.
    """
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, max_documents)
    features = _telling_features(sample, least_evidence)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(features)
        kind = pa.list_(pa.list_(pa.int32()))
        for batch in batches:
            found = [[*lexicon.sentences(text.as_py()).values()] for text in batch["text"]]
            yield pa.record_batch([pa.array(found, kind), batch["label"]], ["sentences", "label"])

    rows = sample.mapInArrow(locate, "sentences array<array<int>>, label int").collect()
    return _fit([row.sentences for row in rows], [row.label for row in rows], features, steps)


def _fit(
    texts: list[list[list[int]]], labels: list[int], features: list[str], steps: int
) -> ToxicityModel:
    """Maximum likelihood of the document labels, by gradient steps with momentum."""
    label = np.array(labels, dtype=float)
    sentence_text = np.array([i for i, text in enumerate(texts) for _ in text], dtype=int)
    sentences = [sentence for text in texts for sentence in text]
    at = np.array([i for i, sentence in enumerate(sentences) for _ in sentence], dtype=int)
    feature = np.array([x for sentence in sentences for x in sentence], dtype=int)
    plain = np.ones(len(texts), dtype=bool)
    plain[sentence_text] = False
    leak = min((label[plain].sum() + 0.5) / (plain.sum() + 10), _LARGEST_LEAK)

    # The last two are the sentences' bias and a spare; features start as mild evidence.
    weights, bias = np.full(len(features), 1.0), -2.0
    mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1 if sentences else 1):
        score = bias + np.bincount(at, weights[feature], len(sentences))
        survive = np.bincount(sentence_text, np.logaddexp(0, score), len(texts)) - np.log1p(-leak)
        clean = np.exp(-survive)
        pull = np.where(label == 1, -clean / (1 - clean), 1.0)  # of the loss, by ``survive``
        slope = pull[sentence_text] / (1 + np.exp(-score))
        gradient = np.append(np.bincount(feature, slope[at], len(features)), slope.sum())
        gradient += 0.05 * np.append(weights, 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(features, weights, float(bias), float(leak))


def toxicity(text: Column, model: ToxicityModel, sentence_from: float = 0.3) -> Column:
    """A struct for each text: its ``score``, and its ``sentences`` that reach ``sentence_from``.

    Sentences are in lower case, in the order of the text. A null or empty text has none and
    scores the leak, as any text without a suspicious word does.
    """

    @F.arrow_udf("score double, sentences array<string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.features)
        kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.string()))])
        for texts in batches:
            out = []
            for text in texts:
                found = lexicon.sentences(text.as_py())
                chances = model.chances([*found.values()])
                clean = (1 - model.leak) * np.prod(1 - chances)
                toxic = [x for x, chance in zip(found, chances) if chance >= sentence_from]
                out.append({"score": 1 - clean, "sentences": toxic})
            yield pa.array(out, kind)

    return score(text)
