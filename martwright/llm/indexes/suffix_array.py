"""Suffix array construction by prefix doubling, the first step of a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import changes

# Concatenated text has a separator (1) after each sequence and a final sentinel (0). Symbols are offset above both.
_SEPARATOR = 1
FIRST_SYMBOL = 2


def concat_sequences(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate sequences with separators so no match crosses a boundary. Sequence k shifts right by k positions."""
    shifted_symbols = (
        symbols.astype(np.min_scalar_type(int(symbols.max(initial=0)) + FIRST_SYMBOL))
        + FIRST_SYMBOL
    )
    return np.pad(np.insert(shifted_symbols, offsets[1:], _SEPARATOR), (0, 1))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text produced by ``concat_sequences``.

    Suffixes are first sorted by the longest prefix that fits in 63 bits. Each subsequent pass doubles
    the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = int(text.max(initial=1)).bit_length()
    prefix_length = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(size - offset, 0)] |= text[offset:]

    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied[order]]
        is_group_start = changes(keys[order])
        suffixes[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffixes
