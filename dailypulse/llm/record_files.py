"""Token sequences in files of length-delimited records, with an index for reads in any order.

The framing is that of TFRecord files: the length as 8 bytes, its masked checksum, the data and its
masked checksum, all little-endian; checksums are CRC-32C. The data are the document's id (8 bytes),
the bytes per token (2 or 4) or their negative where the id is null (4 bytes), and the token ids.

Spark commits the index, which lists the files of finished tasks only. Files of a task that was lost
or run twice are in no index, so they are never read.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailypulse.llm.distinct_words import DistinctWords, portions

_HEAD = "<qi"
_BLOCK = 1024
_BATCH_BYTES = 16 << 20
_FILE_BYTES = 64 << 20
_TOGETHER = 1000  # words that the library gets at once


@lru_cache(maxsize=1)
def _remainders() -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32C of each byte value at each place of a block, and where each place's 256 start."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = byte >> 1 ^ 0x82F63B78 * (byte & 1)
    table = np.empty((_BLOCK, 256), np.uint32)
    table[-1] = byte
    for at in range(_BLOCK - 1, 0, -1):
        table[at - 1] = byte[table[at] & 0xFF] ^ table[at] >> 8
    return table.ravel(), np.arange(0, table.size, 256, dtype=np.int32)


def crc32c(data: bytes) -> int:
    """The CRC-32C of at least four bytes, a block at a time."""
    table, starts = _remainders()
    content = np.frombuffer(data, np.uint8).copy()
    content[:4] ^= 0xFF
    head = len(content) % _BLOCK
    crc = 0
    for at in range(head - _BLOCK if head else 0, len(content), _BLOCK):
        block = content[max(at, 0) : at + _BLOCK]
        if at > 0:  # what the bytes before leave over adds to the next four
            block[:4] ^= np.frombuffer(crc.to_bytes(4, "little"), np.uint8)
        crc = int(np.bitwise_xor.reduce(table.take(starts[_BLOCK - len(block) :] + block)))
    return crc ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    """A checksum as it is stored, so that data which hold their own checksum stay checkable."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def _checksum(data: bytes) -> bytes:
    return masked(crc32c(data)).to_bytes(4, "little")


def framed(data: bytes) -> bytes:
    """One record of a file."""
    length = len(data).to_bytes(8, "little")
    return b"".join((length, _checksum(length), data, _checksum(data)))


def unframed(record: bytes) -> bytes:
    """The data of one record; raises ValueError if a checksum or the length is wrong."""
    length, data = record[:8], record[12:-4]
    if record[8:12] != _checksum(length) or int.from_bytes(length, "little") != len(data):
        raise ValueError("a record's length is damaged")
    if record[-4:] != _checksum(data):
        raise ValueError("a record's data are damaged")
    return data


class WordIds:
    """Packed ids of texts, found by the tokenizers library.

    For vocabularies that drop white space and mark word ends.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark shares out the cores
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.type = "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"
        described = json.loads(vocabulary)
        suffix = described["model"]["end_of_word_suffix"]
        self.closes = np.zeros(self.library.get_vocab_size(), bool)
        for token, i in self.library.get_vocab().items():
            self.closes[i] = token.endswith(suffix)
        special = [token["content"] for token in described["added_tokens"]]
        self.encode = DistinctWords(self.encode_words, special).encode

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of texts without white space."""
        found: dict[str, bytes] = {}
        plain = [word for word in words if word.isalpha()]
        for at in range(0, len(plain), _TOGETHER):
            found.update(self._together(plain[at : at + _TOGETHER]))
        rest = [word for word in words if word not in found]
        for at in range(0, len(rest), _TOGETHER):
            some = rest[at : at + _TOGETHER]
            encodings = self.library.encode_batch_fast(some, add_special_tokens=False)
            found.update((w, np.array(e.ids, self.type).tobytes()) for w, e in zip(some, encodings))
        return [found[word] for word in words]

    def _together(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Encode words of letters as one text: each ends with the next token that closes a word.

        Gives nothing if a word has parts that end with such tokens too.
        """
        (found,) = self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, self.type)
        ends = (np.flatnonzero(self.closes[ids]) + 1) * ids.itemsize
        if len(ends) != len(words):
            return ()
        packed, ends = ids.tobytes(), ends.tolist()
        return zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends)))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One encoder in each Python process, so that tasks share what it remembers."""
    return WordIds(vocabulary)


def write_records(
    docs: DataFrame, folder: str, vocabulary_file: str, end_id: int, file_bytes: int = _FILE_BYTES
) -> None:
    """Write each text's token ids and ``end_id``, in ascending order of ``doc_id``.

    ``folder`` must not exist. Null ids come first and stay null; null texts have only the end.
    Files are closed at ``file_bytes``. ``folder/index`` is a Parquet table with a row per record:
    ``doc_id, n_tokens, part, file, name, offset, size``; ``part`` and ``file`` order the files.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, attempt = word_ids(vocabulary), TaskContext.get().partitionId(), uuid.uuid4()
        end, store = np.array([end_id], words.type).tobytes(), _Store(folder)
        file, out, offset = -1, None, 0
        for doc_ids, texts in (
            (batch["doc_id"][start : start + len(texts)], texts)
            for batch in batches
            for start, texts in portions(batch["text"])
        ):
            rows = []
            for doc_id, ids in zip(doc_ids.to_pylist(), words.encode(texts).to_pylist()):
                if out is None or offset >= file_bytes:
                    if out is not None:
                        out.close()
                    file, offset = file + 1, 0
                    name = f"{part:06d}-{file:04d}-{attempt.hex}.records"
                    out = store.create(name)
                width = len(end) if doc_id is not None else -len(end)
                record = framed(struct.pack(_HEAD, doc_id or 0, width) + ids + end)
                out.write(record)
                n_tokens = len(ids) // len(end) + 1
                rows.append((doc_id, n_tokens, part, file, name, offset, len(record)))
                offset += len(record)
            yield pa.record_batch([*map(list, zip(*rows))], schema=_INDEX)
        if out is not None:
            out.close()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, _INDEX_COLUMNS).write.parquet(f"{folder}/index")


_INDEX = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("part", pa.int64()),
        ("file", pa.int64()),
        ("name", pa.string()),
        ("offset", pa.int64()),
        ("size", pa.int64()),
    ]
)
_INDEX_COLUMNS = (
    "doc_id long, n_tokens long, part long, file long, name string, offset long, size long"
)


class _Store:
    """A folder on any file system that pyarrow knows."""

    def __init__(self, folder: str):
        self.files, self.path = FileSystem.from_uri(folder)
        self.files.create_dir(self.path)

    def create(self, name: str) -> pa.NativeFile:
        return self.files.open_output_stream(f"{self.path}/{name}", buffer_size=1 << 20)

    def stream(self, name: str) -> pa.NativeFile:
        return self.files.open_input_stream(f"{self.path}/{name}", buffer_size=1 << 20)

    def open(self, name: str) -> pa.NativeFile:
        return self.files.open_input_file(f"{self.path}/{name}")


def _sequence(record: bytes) -> tuple[int | None, bytes]:
    """The document's id and its token ids as little-endian unsigned 32-bit integers."""
    data = unframed(record)
    doc_id, width = struct.unpack_from(_HEAD, data)
    ids = np.frombuffer(data, f"<u{abs(width)}", offset=struct.calcsize(_HEAD))
    return doc_id if width > 0 else None, ids.astype("<u4").tobytes()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows that end with packed ids, in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size >= _BATCH_BYTES:
            yield pa.record_batch([*map(list, zip(*held))], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([*map(list, zip(*held))], schema=schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All sequences of a folder: ``doc_id, start, ids``, each file read from front to end.

    ``start`` is the number of tokens in all sequences before. Damaged records raise an error.
    """
    index = spark.read.schema(_INDEX_COLUMNS).parquet(f"{folder}/index")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (  # one row for each file
        index.groupBy("part", "file", "name")
        .agg(F.sum("n_tokens").alias("n"), F.count("*").alias("records"))
        .select("name", "records", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store = _Store(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["start"]
            with store.stream(row["name"]) as file:
                for _ in range(row["records"]):
                    length = file.read(8)
                    rest = file.read(int.from_bytes(length, "little") + 8)
                    doc_id, ids = _sequence(length + rest)
                    yield doc_id, start, ids
                    start += len(ids) // 4

    tasks = max(1, min(index.select("name").distinct().count(), 10_000))
    return files.repartition(tasks).mapInArrow(
        lambda batches: _batches(sequences(batches), schema), "doc_id long, start long, ids binary"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """All sequences of a folder in random order, ``doc_id, ids``, found through the index."""
    index = spark.read.schema(_INDEX_COLUMNS).parquet(f"{folder}/index")
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store = _Store(folder)
        opened = lru_cache(maxsize=64)(store.open)
        for batch in batches:
            for row in batch.to_pylist():
                yield _sequence(opened(row["name"]).read_at(row["size"], row["offset"]))

    place = F.xxhash64("name", "offset", F.lit(seed))
    return (
        index.select("name", "offset", "size")
        .orderBy(place)
        .mapInArrow(lambda batches: _batches(sequences(batches), schema), "doc_id long, ids binary")
    )
