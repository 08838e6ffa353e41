"""Packing and word BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailypulse.llm import distinct_words, packing, queries
from dailypulse.llm.byte_tokens import ByteTokens
from dailypulse.llm.word_bpe import WordBpe, decoded, encoded
from tests.llm.conftest import ODD_TEXTS


def _ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def _texts() -> list[str]:
    """Made-up texts: odd spacing, marks, scripts, and random strings of few letters."""
    pick = random.Random(5)
    texts = [text or "" for _, text in ODD_TEXTS]
    texts += ["a  b   c \n d\n\n  e\t f ", "we'll don't I'LL 12345", "ha" * 2000, " x", "x "]
    texts += ["".join(pick.choices("aehnt ", k=60)) for _ in range(300)]
    return texts + ["".join(pick.choices("ΑΣσéß-.,'0 \n 漢", k=40)) for _ in range(300)]


def test_byte_tokens_equal_the_library(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), ByteTokens(open(path, encoding="utf-8").read())
    for text in _texts():
        assert _ids(own.encode(text)) == library.encode(text, add_special_tokens=False).ids, text


def test_word_bpe_equals_the_library(vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordBpe(open(path, encoding="utf-8").read())
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert _ids(own.encode(text)) == ids, text
        assert own.decode(own.encode(text)).decode() == library.decode(
            ids, skip_special_tokens=False
        )


def test_word_bpe_encodes_each_word_once(vocabulary, monkeypatch):
    """Capitals and signs around a word don't make it a new one."""
    own, met = WordBpe(open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read()), []
    encode_word = own.encode_word
    monkeypatch.setattr(own, "encode_word", lambda word: met.append(word) or encode_word(word))
    own.encode("river River RIVER, (river) river's")
    assert sorted(met) == ["'s", "(", ")", ",", "river"]


def test_letters_are_lowered_as_the_library_does(vocabulary):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    every = pa.array([chr(i) for i in range(0x500)])
    letters = every.filter(pc.match_substring_regex(every, f"^[{distinct_words.LETTERS}]$"))
    assert len(letters) > 300
    for letter, lower in zip(letters.to_pylist(), pc.utf8_lower(letters).to_pylist()):
        normal = library.normalizer.normalize_str(letter)
        assert normal == lower
        assert len(library.pre_tokenizer.pre_tokenize_str(f"a{normal}a")) == 1
        for sign in distinct_words.SIGNS:
            assert len(library.pre_tokenizer.pre_tokenize_str(normal + sign)) == 2


def test_portions_keep_every_text():
    texts = pa.array(["", None, "abc", "d" * 50, "e", "", "fgh", None])
    for size in (1, 4, 1000):
        parts = [*distinct_words.portions(texts, size)]
        assert [t for _, part in parts for t in part.to_pylist()] == texts.to_pylist()
        assert [start for start, _ in parts] == [0, *np.cumsum([len(p) for _, p in parts])[:-1]]
        assert all(pc.sum(pc.binary_length(p)).as_py() < 2 * size or len(p) < 8 for _, p in parts)
    assert [*distinct_words.portions(texts[:0])] == []


def test_words_are_forgotten_at_the_limit():
    words = distinct_words.DistinctWords(lambda new: [w.encode() for w in new], [], remember=500)
    for i in range(50):
        text = f"Word{i} b{i}, {'x' * 200} word\u00a0{i}"
        assert words.encode(pa.array([text, None, ""])).to_pylist() == [
            f"Word{i}b{i},{'x' * 200}word\u00a0{i}".encode(), b"", b""
        ]
        assert words.words.nbytes + words.ids.nbytes < 1000
    with pytest.raises(ValueError, match="special"):
        distinct_words.DistinctWords(list, ["<a b>"])


def test_documents_are_encoded_and_decoded_in_one_process(spark, odd_docs, vocabulary, scratch_dir):
    """A second Python process for each task would hold the vocabulary and its words once more."""
    odd_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.encoded_documents(spark, scratch_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = []
    for doc_id, text in ODD_TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), back.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_word_bpe_columns_take_odd_rows(odd_docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    ids = odd_docs.select("doc_id", encoded(F.col("text"), path).alias("ids"))
    rows = ids.select("doc_id", "ids", decoded(F.col("ids"), path).alias("text")).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert {row.text for row in rows if row.doc_id in (0, 1, 2)} == {""}


def test_every_token_lies_in_one_piece(odd_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    packed = packing.pack(odd_docs.repartition(3), path, sequence_tokens=100)
    pieces = sorted(packed.collect(), key=lambda p: (p.sequence_id, p.offset))

    place = 0
    texts, current = [], []
    for piece in pieces:
        assert piece.sequence_id * 100 + piece.offset == place
        assert piece.start == len(current)
        assert len(piece.ids) == 4 * piece.length
        place += piece.length
        current += _ids(piece.ids)
        if len(current) == piece.doc_tokens:
            texts.append((piece.doc_id or -1, current))
            current = []
    expected = [
        (i or -1, library.encode(text or "", add_special_tokens=False).ids + [0])
        for i, text in ODD_TEXTS
    ]
    assert sorted(texts) == sorted(expected)

    whole = packing.sequences(packed, 100, pad_id=9).orderBy("sequence_id").collect()
    joined = [token for row in whole for token in _ids(row.ids)]
    assert len(joined) == 100 * len(whole)
    assert joined[:place] == [token for piece in pieces for token in _ids(piece.ids)]
    assert set(joined[place:]) <= {9}


def test_nothing_to_pack(no_docs, vocabulary):
    assert packing.pack(no_docs, vocabulary("byte_bpe_50k.json")).collect() == []
