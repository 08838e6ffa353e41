"""Tables for the corpus operators' tests, and the path that Spark's Python workers need."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

_ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))

# Texts made up for these tests.
PLAIN = "The river runs past the old mill, and the miller counts his sacks every evening. "
ODD_TEXTS = [
    (0, None),
    (1, ""),
    (2, " \n\t "),
    (3, PLAIN * 3),
    (3, PLAIN * 3),  # a repeated row
    (4, "word " * 30_000),
    (5, "naïve Σίσυφος 漢字 🎉 \x1c <|endoftext|> á"),
    (None, "A text without an id."),
]


@pytest.fixture()
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named as results are."""
    rows = [(i, text, "x", 7, "y") for i, text in ODD_TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, score string, n int, measures string"
    )


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture()
def vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    return lambda name: os.path.join(folder, name)
