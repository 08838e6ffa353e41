"""Pack documents into token sequences of one length: concatenate all documents, then cut.

The first pass encodes each document and numbers its tokens within its partition. Prefix sums over
the partitions' totals, one number for each partition, turn these into offsets in the whole
corpus. The second pass cuts each document at the multiples of the sequence length. No token
crosses the network: only sequences that end in another partition are put together later.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailypulse.llm.byte_tokens import byte_tokens
from dailypulse.llm.intermediate import written

_BATCH_BYTES = 32 << 20


def token_table(docs: DataFrame, vocabulary_file: str, end_id: int = 0) -> DataFrame:
    """Token ids of each document: ``doc_id, ids, n_tokens, part, start_in_part``.

    ``ids`` are little-endian unsigned 32-bit integers, closed by ``end_id``; a null text counts
    as empty and has that one token.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("ids", pa.binary()),
            ("n_tokens", pa.int64()),
            ("part", pa.int64()),
            ("start_in_part", pa.int64()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, start = byte_tokens(vocabulary), TaskContext.get().partitionId(), 0
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokens.encode(text.as_py()) + end
                n = len(ids) // 4
                rows.append((doc_id, ids, n, part, start))
                start, held = start + n, held + len(ids)
                if held >= _BATCH_BYTES:
                    yield pa.record_batch([*map(list, zip(*rows))], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([*map(list, zip(*rows))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, n_tokens long, part long, start_in_part long"
    )


def pack(
    docs: DataFrame, vocabulary_file: str, sequence_tokens: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``sequence_tokens`` tokens.

    One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. Each token
    lies in exactly one piece, and every sequence but the last is full. Repeated rows are packed
    as often as they occur; an empty table gives no pieces.
    """
    tokens = written(token_table(docs, vocabulary_file, end_id), "tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (  # one row for each partition of the input
        tokens.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    begin = F.col("base") + F.col("start_in_part")
    end = begin + F.col("n_tokens")
    size = F.lit(sequence_tokens).cast("long")

    def piece(sequence):
        first = F.greatest(sequence * size, begin)
        length = F.least((sequence + 1) * size, end) - first
        start = first - begin
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (first - sequence * size).alias("offset"),
        )

    sequences = F.sequence(F.floor(begin / size), F.floor((end - 1) / size))
    return (
        tokens.join(F.broadcast(bases), "part")
        .select("doc_id", F.explode(F.transform(sequences, piece)).alias("piece"))
        .select("doc_id", "piece.*")
    )


def sequences(pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0) -> DataFrame:
    """The packed sequences: ``sequence_id, doc_ids, starts, ids``, the last one padded.

    ``starts`` says where each piece begins, so that attention can stay within a document.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("p", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("p"))
        .select(
            "sequence_id",
            F.col("p.doc_id").alias("doc_ids"),
            F.col("p.offset").alias("starts"),
            F.rpad(joined, sequence_tokens * 4, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        )
    )
