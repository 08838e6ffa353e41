"""Token alignment, vector codes and record files against plain versions of the same."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dailypulse.llm import queries, record_files, token_alignment, vector_codes
from dailypulse.llm.byte_tokens import ByteTokens, byte_letters
from tests.llm.conftest import ODD_TEXTS


def test_long_white_space_equals_the_library(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), ByteTokens(open(path, encoding="utf-8").read())
    texts = [" " * 2_000_000, "\n" * 2_000_000 + "x", "a" + " " * 150_000 + "b <|endoftext|>  c"]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_remembered_pieces_are_short(vocabulary):
    own = ByteTokens(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    own.encode("漢字" * 5000 + " word")  # unspaced text is one piece
    assert own and max(map(len, own)) <= 100


def _overlaps(text, left, right, left_bytes, right_bytes):
    """Groups and links found by comparing every token with every other."""
    spans = []
    for ids, names in ((left, left_bytes), (right, right_bytes)):
        ends = np.cumsum([len(names[i]) for i in ids]).tolist()
        spans.append([*zip([0, *ends], ends, ids)])
    links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if max(s, t) < min(e, f)]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [
        "|".join(",".join(str(i) for s, e, i in side if a <= s and e <= b) for side in spans)
        for a, b in zip([0, *cuts], cuts)
    ]
    return ";".join(groups), links


def test_alignment_equals_comparing_all_tokens(spark, vocabulary):
    byte_file, piece_file = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    left, right = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    left.encode_special_tokens = True
    letters = byte_letters()
    left_bytes = {i: bytes(map(letters.get, t)) for t, i in left.get_vocab().items() if "|" not in t or len(t) < 5}
    right_bytes = {}
    for i in range(len(right)):
        piece = right.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        right_bytes[i] = bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()
    pick = random.Random(3)
    texts = [None, "", " ", "a  b ", "x▁y", "<s> hi <|endoftext|>", "naïve 漢字 🎉\n\n end", "same same"]
    texts += ["".join(pick.choices("aeinrst ht.,é漢\n", k=80)) for _ in range(40)]
    texts += texts[-3:]  # repeated rows
    expected, counts = [], Counter()
    for text in texts:
        groups, links = "", []
        if text and "▁" not in text:  # a piece can't spell this letter
            ids = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
            groups, links = _overlaps(text, *ids, left_bytes, right_bytes)
        expected.append((groups, links))
        counts.update(set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    aligned = token_alignment.alignments(docs.withColumn("row", F.lit("x")), byte_file, piece_file)
    scores = token_alignment.link_scores(aligned, token_alignment.pair_counts(aligned))
    rows = {row.doc_id: row for row in aligned.join(scores, "row").collect()}
    assert len(rows) == len(texts)
    for i, (groups, links) in enumerate(expected):
        assert (rows[i].groups, rows[i].n_links) == (groups, len(links)), texts[i]
        assert rows[i].n_best == sum(counts[link] == best[link[0]] for link in links)
        assert rows[i].count_sum == sum(counts[link] for link in links)


def test_rare_links_are_joined(spark, vocabulary, monkeypatch):
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    texts = ["An unquestionable counterexample, thrice misremembered", "Counterexample misremembered"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    aligned = token_alignment.alignments(docs, *files)
    counts = token_alignment.pair_counts(aligned)
    in_memory = sorted(token_alignment.link_scores(aligned, counts).collect())
    monkeypatch.setattr(token_alignment, "_FREQUENT", 1)  # no pair is that frequent
    assert sorted(token_alignment.link_scores(aligned, counts).collect()) == in_memory


@pytest.mark.parametrize("n, entries, dims, spread", [(3000, 256, 4, 3), (900, 7, 16, 99), (1, 1, 1, 5)])
def test_nearest_entries_equal_all_distances(n, entries, dims, spread):
    random_numbers = np.random.default_rng(n)
    parts = random_numbers.integers(-spread, spread, (n, dims))
    book = random_numbers.integers(-spread, spread, (entries, dims))
    codes, errors = vector_codes.nearest_entries(parts, book)
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_codebooks_equal_plain_rounds(spark):
    random_numbers = np.random.default_rng(8)
    vectors = random_numbers.normal(size=(60, 8)).round(1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(60, vectors[0])] * 40  # one very common vector
    odd = [(61, None), (62, []), (63, [None] * 8), (64, [float("nan")] * 8), (65, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").repartition(3)
    whole = vector_codes.whole_components(df, "v")
    books = vector_codes.fit_codebooks(whole, "vec_id", parts=2, entries=10, rounds=3)

    kept = np.floor(np.array([v for _, v in rows]) * 1024).astype(int).reshape(-1, 2, 4)
    expected = kept[:10].transpose(1, 0, 2).copy()
    for _ in range(3):
        for p in range(2):
            near = ((kept[:, None, p] - expected[p]) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(near.tolist()):
                members = kept[near == entry, p]
                expected[p, entry] = members.sum(axis=0) // len(members)
    assert (books == expected).all()
    coded = whole.select("whole", vector_codes.coded(F.col("whole"), books).alias("c")).collect()
    assert len(coded) == len(rows)
    for row in coded:
        off = np.array(row.whole) - vector_codes.decoded(row.c.code, books)
        assert (off**2).sum() == row.c.error


def test_no_vectors_give_no_codes(spark):
    none = spark.createDataFrame([], "vec_id long, v array<float>")
    whole = vector_codes.whole_components(none, "v")
    books = vector_codes.fit_codebooks(whole, "vec_id")
    assert whole.select(vector_codes.coded(F.col("whole"), books)).collect() == []


def test_checksum_of_records():
    assert record_files.crc32c(b"123456789") == 0xE3069283  # the published check value
    for n in (4, 8, 1023, 1024, 1025, 5000):
        data = random.Random(n).randbytes(n)
        record = record_files.framed(data)
        assert record_files.unframed(record) == data
        for at in (0, 9, 12 + n // 2, len(record) - 1):
            damaged = bytearray(record)
            damaged[at] ^= 1
            with pytest.raises(ValueError, match="damaged"):
                record_files.unframed(bytes(damaged))


def test_record_words_equal_the_library_and_are_encoded_once(vocabulary, monkeypatch):
    """Capitals and signs after a word don't make it a new one."""
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    own, met = record_files.WordIds(open(path, encoding="utf-8").read()), []
    encode_words = own.encode.__self__.encode_words
    monkeypatch.setattr(
        own.encode.__self__, "encode_words", lambda new: met.extend(new) or encode_words(new)
    )
    own.encode(pa.array(["river River RIVER, river.\nRiver!", "über river; Über"]))
    assert sorted(filter(None, met)) == ["!", ",", ".", ";", "river", "über"]

    pick = random.Random(7)  # made-up texts of letters, marks and signs that compose or split
    texts = ["".join(pick.choices("aJsǰİΣσé\u030c\u0338क़,.'*<|> \n\t\x1c\u00a0漢5", k=30)) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(pa.array(texts)).to_pylist()):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, own.type).tolist() == expected, text


def test_records_hold_every_text_in_order(spark, odd_docs, vocabulary, scratch_dir):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    folder = os.path.join(scratch_dir, "records")
    record_files.write_records(odd_docs.repartition(3), folder, path, end_id=2, file_bytes=500)
    rows = sorted(record_files.read_records(spark, folder).collect(), key=lambda row: row.start)
    texts = sorted(ODD_TEXTS, key=lambda row: (row[0] is not None, row[0] or 0))
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in texts]
    start = 0
    for row, (_, text) in zip(rows, texts):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.start == start
        start += len(ids)
    shuffled = record_files.read_shuffled(spark, folder, seed=1).collect()
    assert sorted(r.ids for r in shuffled) == sorted(r.ids for r in rows)
    assert [r.doc_id for r in shuffled] != [r.doc_id for r in rows]


def test_files_outside_the_index_are_never_read(spark, vocabulary, scratch_dir):
    """A task that was run twice leaves a file behind."""
    folder = os.path.join(scratch_dir, "records")
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    record_files.write_records(docs, folder, vocabulary("word_bpe_49k.json"), end_id=2)
    with open(os.path.join(folder, "000000-0000-lost.records"), "wb") as lost:
        lost.write(b"half a record")
    assert record_files.read_records(spark, folder).count() == 1


def test_queries_take_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(
        f"{scratch_dir}/embeddings.parquet"
    )
    for query in (queries.aligned_tokens, queries.compressed_vectors, queries.recorded_sequences):
        assert query(spark, scratch_dir).collect() == []
