"""Byte-level BPE token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Two spaces in one run of white space: there a cut before each space would change the split.
_WIDE_GAP = re.compile(r" \s* ")

# A very long run of white space, up to the character that the split leaves to the next word. The
# split pattern tracks back over such a run, and its stack overflows.
_LONG = 100_000
_LONG_GAP = re.compile(rf"([^\S\x1c-\x1f]{{{_LONG},}}(?:(?=[^\S\x1c-\x1f](?:\S|[\x1c-\x1f]))|\Z))")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file, with its byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable}
    rest = (b for b in range(256) if b not in printable)
    letters.update((chr(0x100 + i), b) for i, b in enumerate(rest))
    return letters


class ByteTokens(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers.

    Texts are cut before each space, where no token crosses, and each distinct piece is encoded
    once. At most ``remember`` pieces of up to 100 characters are kept.
    """

    def __init__(self, vocabulary: str, remember: int = 300_000):
        super().__init__()
        described = json.loads(vocabulary)
        letters = byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items()
        }
        self.ids = list(ranks.values())
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.has_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.encoding, self.unsplit = (
            tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
            for name, split in (("split", SPLIT), ("unsplit", r"(?s).+"))
        )
        self.remember = remember

    def __missing__(self, piece: str) -> bytes:
        packed = _packed(self.encoding.encode_ordinary(piece))
        if len(piece) <= 100:
            if len(self) >= self.remember:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; none for a null or empty one. Special tokens count as such."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return b"".join(
                _packed([self.special[part]]) if part in self.special else self.encode_plain(part)
                for part in self.has_special.split(text)
            )
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """Ids of one whole text in which the names of special tokens are ordinary text."""
        if len(text) >= _LONG or _WIDE_GAP.search(text):
            return self.encode_at_once(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + piece] for piece in rest])

    def encode_at_once(self, text: str) -> bytes:
        """As ``encode_plain``, without remembering pieces."""
        if len(text) < _LONG:
            return _packed(self.encoding.encode_ordinary(text))
        parts = _LONG_GAP.split(text)  # every second one is a gap
        encodings = (self.encoding, self.unsplit)
        return b"".join(
            _packed(encodings[i % 2].encode_ordinary(part)) for i, part in enumerate(parts)
        )


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def byte_tokens(vocabulary: str) -> ByteTokens:
    """One encoder per vocabulary in each Python process, so that tasks share what it remembers."""
    return ByteTokens(vocabulary)
