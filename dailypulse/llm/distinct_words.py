"""Token ids of whole texts, found by encoding each distinct word once.

Texts are split, looked up and joined a column at a time; what is remembered lies in two Arrow
arrays, which take a tenth of the memory of a dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters with one lower-case form each, which composing leaves as they are.
LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿĀ-įı-ňŊ-žЀ-џ"
SIGNS = ".,;:!?*#$%&)\""
_WORD = f"^[{LETTERS}]+$"
_CLOSED = rf"([{LETTERS}])([{SIGNS}]+)(\s|$)"
_PORTION_BYTES = 4 << 20
_LONGEST = 100


def portions(texts: pa.Array, size: int = _PORTION_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes with their first places; a longer text has one of its own.

    After each, Arrow's unused memory goes back to the system; idle Python workers would keep it.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        if end > start:
            yield start, texts[start:end]
            pa.default_memory_pool().release_unused()


class DistinctWords:
    """Encodes columns of texts with ``encode_words``, which gives the packed ids of each word.

    For vocabularies that lower-case texts, drop white space and part letters from signs. Words
    are remembered up to ``remember`` bytes with their ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        special: Iterable[str],
        remember: int = 32 << 20,
    ):
        if any(c in SIGNS or c.isspace() for token in special for c in token):
            raise ValueError(f"special tokens must hold no white space and none of {SIGNS}")
        self.encode_words, self.remember = encode_words, remember
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text as large binary; empty for null and empty texts."""
        whole = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(whole, _CLOSED, r"\1 \2 "))
        found = split.flatten().dictionary_encode()
        words = found.dictionary
        words = pc.if_else(pc.match_substring_regex(words, _WORD), pc.utf8_lower(words), words)

        known = pc.index_in(words, self.words)
        new = words.filter(pc.is_null(known)).unique()
        new_ids = pa.array(self.encode_words(new.to_pylist()), pa.large_binary())
        after = pa.scalar(len(self.words), pa.int32())
        places = pc.coalesce(known, pc.add(pc.index_in(words, new), after))
        ids = pa.concat_arrays([self.ids, new_ids]).take(places.take(found.indices))

        if self.words.nbytes + self.ids.nbytes > self.remember:
            self._forget()
        short = pc.less_equal(pc.binary_length(new), _LONGEST)
        self.words = pa.concat_arrays([self.words, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, new_ids.filter(short)])

        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()]
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), data]
        )
