"""The corpus queries: each applies one operator to its whole table, with production settings.

Each is a function of the Spark session and the folder that holds the tables. Vocabulary files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm import (
    chat_format,
    jaccard_join,
    licenses,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    record_files,
    token_alignment,
    toxicity,
    url_filter,
    vector_codes,
    word_bpe,
)
from dailypulse.llm.intermediate import written
from dailypulse.llm.labelled import fold
from dailypulse.sinks.report_store import shared_dir

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack(
        _table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), 1024
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = _table(spark, data_dir, "documents").select(
        "doc_id",
        word_bpe.encoded_and_decoded(F.col("text"), _vocabulary("word_bpe_49k.json")).alias("found"),
    )
    return found.select(
        "doc_id",
        F.floor(F.length("found.ids") / 4).alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = _table(spark, data_dir, "documents").select(
        "doc_id", licenses.license_findings(F.col("text")).alias("found")
    )
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_phrases").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality; a third is held out of fitting."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model.fit_quality(docs, _table(spark, data_dir, "labels"), 3, 1)
    score = quality_model.quality_score(F.col("text"), model)
    return docs.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic; a quarter is held out of fitting."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"), 4, 2)
    scored = docs.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        toxicity.toxicity(F.col("text"), model).alias("found"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
        F.size("found.sentences").alias("n_sentences"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the line and text rules measure and decide for every document."""
    judged = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "measures.*", "verdict.base_failed", "verdict.kept")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted windows say when they are read back.

    A digest needs its conversation's text in one place; formatting itself does not.
    """
    windows = chat_format.read_back(chat_format.format_conversations(conversations, 1024, 128))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = F.struct(
        "window", F.array_join(said, "").alias("said"), F.array_join("answers", "").alias("loss")
    )
    digests = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(parts)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    loss = F.array_join("parts.loss", "")
    return digests.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, with the rule that decides it, if any."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are."""
    aligned = token_alignment.alignments(
        _table(spark, data_dir, "documents"),
        _vocabulary("byte_bpe_50k.json"),
        _vocabulary("piece_bpe_32k.model"),
    )
    scores = token_alignment.link_scores(aligned, token_alignment.pair_counts(aligned))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return (
        aligned.select(
            "row",
            "doc_id",
            F.col("n_left").alias("n_a"),
            F.col("n_right").alias("n_b"),
            "n_groups",
            "n_links",
            digest.alias("groups_sha256"),
        )
        .join(scores, "row")
        .select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
        )
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with its error and the error of all vectors of its label."""
    vectors = written(
        vector_codes.whole_components(_table(spark, data_dir, "embeddings"), "embedding").select(
            "vec_id", "label", "whole"
        ),
        "whole-vectors",
    )
    codebooks = vector_codes.fit_codebooks(vectors, "vec_id")
    listed = ",".join(map(str, codebooks.ravel().tolist()))
    codes = written(
        vectors.select("vec_id", "label", vector_codes.coded(F.col("whole"), codebooks).alias("c")),
        "vector-codes",
    )
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(
        F.sum("c.error").alias("label_error")
    )
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("c.code")).alias("code"),
        "c.error",
        "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def recorded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to record files and read back from them."""
    folder = f"{shared_dir(spark)}/records-{uuid.uuid4().hex}"
    docs = _table(spark, data_dir, "documents")
    record_files.write_records(docs, folder, _vocabulary("word_bpe_49k.json"), end_id=2)
    return record_files.read_records(spark, folder).select(
        "doc_id",
        "start",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
