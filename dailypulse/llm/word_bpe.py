"""Exact BPE with word ends in linear time, and decoding from one table of bytes.

Greedy merging need not be replayed. A row of tokens is what merging gives exactly if every two
neighbours are *compatible*: merging their joined text would leave the border between them. So
the encoder takes the longest token at each place, looked up in a table of all tokens, checks it
against the token before, and steps back to a shorter one where the two don't fit.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from dailypulse.llm.byte_tokens import byte_letters
from dailypulse.llm.distinct_words import DistinctWords, portions

WORD_END = "</w>"
_END = "\n"  # stands for the word end in texts to search; no byte has this letter
_NEVER = 1 << 62


class WordBpe:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers, and back.

    Takes vocabularies that compose and lower-case the text, drop white space, and split it by
    their own pattern. Each word of that pattern is encoded once, whatever its capitals and the
    signs around it.
    """

    def __init__(self, vocabulary: str, remember: int = 100_000):
        described = json.loads(vocabulary)
        model, steps = described["model"], described["pre_tokenizer"]["pretokenizers"]
        if model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"the vocabulary doesn't mark word ends by {WORD_END}")
        self.remember = remember
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.has_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        ids = model["vocab"]
        self.formed = dict.fromkeys(ids.values(), -1)  # when merging forms a token; -1: a letter
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for at, (left, right) in enumerate(model["merges"]):
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.merged[pair] = self.formed[token] = at
            self.parts[token] = pair
        self.fits: dict[int, bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.distinct = DistinctWords(lambda new: [*map(self.encode_piece, new)], self.special)
        self.tokens = {
            token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) else token: i
            for token, i in ids.items()
        }
        self.longest = max(map(len, self.tokens))

        self.names = [""] * (1 + max(*ids.values(), *self.special.values()))
        for token, i in [*ids.items(), *self.special.items()]:
            self.names[i] = token
        spelled = [f"{name} ".encode() for name in self.names]
        self.starts = np.fromiter(accumulate(map(len, spelled), initial=0), dtype=np.int64)
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined texts of two tokens gives these two tokens again.

        Goes back through the merges that formed them. At each time, a merge across the border
        would have won if it came before the one that used up the token on either side; of equal
        merges, the one further left is made first.
        """
        left_used = right_used = _NEVER
        while True:
            across = self.merged.get((left, right), _NEVER)
            if across < left_used and across <= right_used and across != _NEVER:
                return False
            latest = max(self.formed[left], self.formed[right])
            if latest < 0:
                return True
            if self.formed[right] == latest:
                right, right_used = self.parts[right][0], latest
            else:
                left, left_used = self.parts[left][1], latest

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the split pattern."""
        plain = word.isascii() and word.isalpha()  # such letters stand for themselves
        text = (word if plain else "".join(map(self.letters.__getitem__, word.encode()))) + _END
        size, longest, known, fits = len(text), self.longest, self.tokens.get, self.fits
        tokens: list[int] = []
        starts: list[int] = []
        at, end, dead = 0, min(size, longest), set()
        while at < size:
            while end > at:
                token = known(text[at:end])
                if token is not None and end not in dead:
                    if not tokens:
                        break
                    pair = tokens[-1] << 32 | token
                    if (fit := fits.get(pair)) is None:
                        if len(fits) >= self.remember:
                            fits.clear()
                        fit = fits[pair] = self.compatible(tokens[-1], token)
                    if fit:
                        break
                end -= 1
            else:  # each text has one encoding, so no other way leads on from here either
                dead.add(at)
                tokens.pop()
                at, end = starts.pop(), at - 1
                continue
            tokens.append(token)
            starts.append(at)
            at, end = end, min(size, end + longest)
        return tokens

    def _word(self, word: str) -> bytes:
        if (packed := self.encoded.get(word)) is None:
            packed = _packed(self.encode_word(word))
            if len(word) <= 100:
                if len(self.encoded) >= self.remember:
                    self.encoded.clear()
                self.encoded[word] = packed
        return packed

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a text without white space, except such as the vocabulary drops."""
        found: list[bytes] = []
        for part in self.has_special.split(piece):
            if part in self.special:
                found.append(_packed([self.special[part]]))
                continue
            # Letter by letter: a final sigma has no form of its own here.
            plain = part.isascii()
            lower = part.lower() if plain else "".join(map(str.lower, normalize("NFC", part)))
            found += map(self._word, [lower] if lower.isalpha() else self.words.findall(lower))
        return found[0] if len(found) == 1 else b"".join(found)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts as large binary; none for null and empty ones."""
        return self.distinct.encode(texts)

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; none for a null or empty one."""
        return self.encode_all(pa.array([text], pa.large_string()))[0].as_py()

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names in UTF-8 with a space between them, special tokens included."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return b""
        starts = self.starts[tokens]
        lengths = self.starts[tokens + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.spelled[places[:-1]].tobytes()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_bpe(vocabulary: str) -> WordBpe:
    """One encoder per vocabulary in each Python process."""
    return WordBpe(vocabulary)


def encoded(text: Column, vocabulary_file: str) -> Column:
    """Token ids of each text as binary, little-endian unsigned 32-bit integers; null as empty."""
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(vocabulary)
        for _, texts in (portion for batch in batches for portion in portions(batch)):
            yield bpe.encode_all(texts).cast(pa.binary())

    return encode(text)


def decoded(ids: Column, vocabulary_file: str) -> Column:
    """The text that each row of token ids stands for; null ids give an empty text."""
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(vocabulary)
        for _, rows in (portion for batch in batches for portion in portions(batch)):
            yield pa.array([bpe.decode(i.as_py() or b"") for i in rows], pa.binary()).cast("string")

    return decode(ids)


def encoded_and_decoded(text: Column, vocabulary_file: str) -> Column:
    """Each text's ``ids``, as ``encoded`` gives them, and the ``text`` that these stand for.

    One Python process does both, so ids need not travel to a second one that holds the vocabulary.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    @F.arrow_udf("ids binary, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(vocabulary)
        for _, texts in (portion for batch in batches for portion in portions(batch)):
            ids = bpe.encode_all(texts).cast(pa.binary())
            back = pa.array([bpe.decode(i.as_py()) for i in ids], pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    return both(text)
