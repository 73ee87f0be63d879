"""Represent a chunk of texts as flat byte or word arrays, with no per-word Python objects. Nulls are treated as empty."""

from __future__ import annotations

import functools
import string
import sys
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    sequence_ids,
    window_starts,
)

NON_ASCII = bytes(range(0x80, 0x100))

_NOT_SPACE = frozenset(range(256)) - frozenset(string.whitespace.encode())
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + NON_ASCII
# An Arrow validity bitmap in which every other value is null.
_ALTERNATING_BIT_MASK = 0b01010101


class Texts:
    """Texts whose symbols are their UTF-8 bytes. ``offsets`` holds the index of each text's first symbol."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.content = (
            content[offsets[0] : offsets[-1]].to_pybytes() if content else b""
        )
        self.data = np.frombuffer(self.content, np.uint8)
        self.offsets = self.byte_offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def fingerprints(self) -> np.ndarray:
        """Return an integer fingerprint for each symbol that is stable across chunks."""
        return self.data

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges to byte ranges."""
        return starts, ends

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each symbol range."""
        starts, ends = self.byte_ranges(starts, ends)
        return [
            self.content[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def is_among(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.content.translate(lookup_table.tobytes()), bool)

    def number_ranges(self, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
        """Dictionary-encode sorted, non-overlapping byte ranges so that equal contents share an index."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.content))
        validity_bitmap = bytes([_ALTERNATING_BIT_MASK]) * (len(starts) // 4 + 1)
        buffers = [
            pa.py_buffer(buffer) for buffer in (validity_bitmap, offsets, self.content)
        ]
        return (
            pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
            .dictionary_encode()
            .drop_null()
        )

    def coverage(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list:
        """Merge symbol ranges and return each text's symbol count, covered symbol count and covered byte ranges."""
        row_indices, starts, ends = merge_spans(row_indices, starts, ends)
        covered_counts = np.bincount(row_indices, ends - starts, len(self)).astype(
            np.int64
        )
        relative_bounds = [
            bound - self.byte_offsets[row_indices]
            for bound in self.byte_ranges(starts, ends)
        ]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return [
            np.diff(self.offsets),
            covered_counts,
            to_list_array(row_indices, spans, len(self)),
        ]


class Words(Texts):
    """Texts whose symbols are words, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        is_word_byte = self._in_word()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._numbered.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in the vocabulary."""
        return self._numbered.indices.to_numpy()

    def fingerprints(self) -> np.ndarray:
        return hash_words(self.vocabulary)[self.ids]

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]

    def padded_windows(
        self, symbols: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad each non-empty text shorter than ``width``, given one symbol per word.

        Return the padded symbols, the start offset of each window of ``width`` symbols, and its text's row index.
        """
        word_counts = np.diff(self.offsets)
        pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded = np.insert(symbols, np.repeat(self.offsets[1:], pad_lengths), 0)
        window_counts = np.maximum(word_counts + pad_lengths - width + 1, 0)
        return (
            padded,
            window_starts(lengths_to_offsets(word_counts + pad_lengths), width),
            sequence_ids(lengths_to_offsets(window_counts)),
        )

    @functools.cached_property
    def _numbered(self) -> pa.DictionaryArray:
        return self.number_ranges(self.starts, self.ends)

    def _in_word(self) -> np.ndarray:
        return self.is_among(_NOT_SPACE)


class AlphanumericWords(Words):
    """Texts whose words consist of ASCII letters, ASCII digits and any non-ASCII characters."""

    def _in_word(self) -> np.ndarray:
        return self.is_among(_ALPHANUMERIC)


class LetterWords(Words):
    """Valid UTF-8 texts whose words consist of Unicode letters and combining marks in any script."""

    def _in_word(self) -> np.ndarray:
        is_word_byte = self.is_among(string.ascii_letters.encode()).copy()
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        char_indices = np.cumsum(non_ascii_bytes >= 0xC0) - 1
        is_word_byte[non_ascii_indices] = _letters_and_marks()[
            code_points(non_ascii_bytes.tobytes())
        ][char_indices]
        return is_word_byte


def code_points(content: bytes) -> np.ndarray:
    """Decode valid UTF-8 into an array of Unicode code points."""
    return np.frombuffer(content.decode().encode("utf-32-le"), "<u4")


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return pd.util.hash_array(
        words.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def lookup_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


@functools.cache
def _letters_and_marks() -> np.ndarray:
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )
