"""Classifiers on held-out rows, neighbour search and near duplicates by brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailypulse.llm import jaccard_join, neighbours, quality_model, toxicity
from dailypulse.llm.additive_model import AdditiveModel
from dailypulse.llm.components import components
from tests.llm.conftest import ODD_TEXTS


def test_additive_model_learns_an_interaction():
    pick = np.random.default_rng(1)
    values = pick.random((6000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = AdditiveModel.fit(values[:4000], labels[:4000])
    right = (model.predict(values[4000:]) > 0.5) == labels[4000:]
    assert right.mean() > 0.9


def test_models_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    quality = quality_model.quality_score(
        F.col("text"), quality_model.fit_quality(docs, labels, 3, 1)
    )
    toxic = toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels, 4, 2))
    scored = docs.join(labels, "doc_id").withColumns({"q": quality, "t": toxic["score"]})
    rows = scored.where(held_out % 3 == 1).select((F.col("q") >= 0.5) == (F.col("quality") == 1))
    right = [row[0] for row in rows.collect()]
    assert sum(right) > 0.95 * len(right)
    rows = scored.where(held_out % 4 == 2).select("toxic", (F.col("t") >= 0.3).alias("found"))
    rows = rows.collect()
    assert sum(row.found for row in rows if not row.toxic) <= 0.03 * len(rows)
    assert sum(row.found for row in rows if row.toxic) >= 0.5 * sum(row.toxic for row in rows)


def test_models_take_odd_rows_and_no_labels(spark, odd_docs):
    labels = spark.createDataFrame([(None, 1, None)], "doc_id long, quality int, toxic int")
    model = quality_model.fit_quality(odd_docs, labels)
    scores = odd_docs.select(quality_model.quality_score(F.col("text"), model)).collect()
    assert [row[0] for row in scores] == [0.5] * len(ODD_TEXTS)
    model = toxicity.fit_toxicity(odd_docs, labels)
    rows = odd_docs.select(toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert all(row.t.score < 0.3 and row.t.sentences == [] for row in rows)


def test_toxic_sentences_are_located(spark):
    """Made-up texts: only the label of the whole text says that one of its sentences is toxic."""
    pick, rows = random.Random(2), []
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "olo", "iri", "uma")]
    for i in range(400):
        sentences = [" ".join(pick.choices(words, k=8)) + "." for _ in range(6)]
        if i % 4 == 0:
            sentences[pick.randrange(6)] = "you are a zork " + " ".join(pick.choices(words, k=3)) + "."
        rows.append((i, " ".join(sentences), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    found = docs.select("toxic", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    for row in found:
        assert (row.t.score >= 0.3) == bool(row.toxic)
        assert len(row.t.sentences) == row.toxic
        assert all("zork" in sentence for sentence in row.t.sentences)


@pytest.mark.parametrize("block_rows", [65_536, 50])
def test_nearest_by_brute_force(spark, block_rows, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE", 64)
    pick = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate(pick.normal(size=(400, 12)).round(2).tolist())}
    for i in range(100, 160):
        vectors[i] = vectors[100]  # ties
    odd = [(900, None), (901, [0.0] * 12), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12)]
    odd += [(None, [1.0] * 12), (905, [1.0] * 3), (910, []), (5, vectors[5])]
    table = spark.createDataFrame(
        [(i, v, "x") for i, v in [*vectors.items(), *odd]],
        "vec_id long, embedding array<double>, rank string",
    )
    rows = neighbours.nearest(table, F.col("vec_id") % 10 == 0, 5, block_rows).collect()
    ids = np.array([*vectors])
    values = np.array([*vectors.values()])
    expected = []
    for i in range(0, 400, 10):
        scores = neighbours._cosines(np.repeat(values[i : i + 1], len(ids), axis=0), values)
        scores[i] = -2
        best = np.lexsort((ids, -scores))[:5]
        expected += [(i, rank, int(ids[j]), float(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, rows)) == expected
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def _groups(texts: list[tuple[int, str | None]]) -> dict[int, int]:
    """Every pair compared, then the smallest id within reach."""
    sets = [(i, {*jaccard_join.shingles(text).tolist()}) for i, text in texts]
    group = {i: i for i, _ in sets}
    for i, one in sets:
        for j, other in sets:
            if i < j and one and 100 * len(one & other) >= 80 * len(one | other):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_duplicates_by_brute_force(spark):
    """Made-up texts of all lengths: chains of edits, a passage that many share, and tiny texts."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    passage, texts = " ".join(pick.choices(words, k=60)), [None, "", "  ", "one two", "One TWO"]
    for length in [*range(1, 40), 60, 100, 300]:
        text = pick.choices(words, k=length)
        for _ in range(6):
            texts.append(" ".join(text))
            text = text[: -1 - length // 40] or text
            if length > 30:
                text[pick.randrange(len(text))] = pick.choice(words)
    for _ in range(40):
        texts.append(" ".join(pick.choices(words, k=100)) + " " + passage)
    docs = [(7 * i % 1009, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, n int")
    rows = jaccard_join.near_duplicates(table).collect()
    assert {row.doc_id: row.component_id for row in rows} == _groups(docs)
    assert len(rows) == len(docs)

    kept = jaccard_join.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert {row.doc_id for row in kept.collect()} == {*_groups(docs).values()}


def test_near_duplicates_take_odd_rows(odd_docs, no_docs):
    rows = jaccard_join.near_duplicates(odd_docs).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows if row.doc_id is not None) == [
        (i, i) for i, _ in ODD_TEXTS if i is not None
    ]
    assert jaccard_join.without_near_duplicates(odd_docs).count() == len(ODD_TEXTS) - 1
    assert jaccard_join.near_duplicates(no_docs).collect() == []


def test_subsets_are_cheaper_only_for_small_sets():
    assert jaccard_join.cheapest_boundary(0.0) <= jaccard_join.cheapest_boundary(50.0) <= 16


def test_components_of_a_long_path(spark):
    path = spark.range(1, 200).selectExpr("id as a", "id + 1 as b")
    assert {row.component for row in components(path).collect()} == {1}
