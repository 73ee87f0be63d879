"""An FM-index: the Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array."""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import sequence_ids_at, concat_ranges
from martwright.llm.indexes.suffix_array import (
    FIRST_SYMBOL,
    concat_sequences,
    suffix_array,
)
from martwright.llm.indexes.wavelet import BitPlane, WaveletMatrix


class FMIndex:
    """Finds phrases in symbol sequences, storing only every ``sample_step``-th suffix position."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, sample_step: int = 16
    ) -> None:
        text = concat_sequences(symbols, offsets)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._transform = WaveletMatrix.build(text[suffixes - 1])
        self._is_sampled = BitPlane.pack(is_sampled)
        self._samples = suffixes[is_sampled]
        self._joined_offsets = offsets + np.arange(len(offsets))

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of the phrases ``symbols[start:end]``, where -1 marks an out-of-vocabulary symbol.

        Return each occurrence's phrase index and its position in the indexed symbols.
        """
        low, high = self._search(symbols, starts, ends)
        positions = self._locate(concat_ranges(low, high))
        return np.repeat(
            np.arange(len(starts)), high - low
        ), positions - sequence_ids_at(self._joined_offsets, positions)

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval of each phrase using backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._transform.size)
        active, depth = np.arange(len(starts)), 0
        while len(active):
            depth += 1
            symbol = symbols[ends[active] - depth]
            unmatched = active[symbol < 0]
            high[unmatched] = low[unmatched]
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0] + FIRST_SYMBOL
            for bound in (low, high):
                bound[active] = self._transform.sorted_place(symbol, bound[active])
            active = active[
                (low[active] < high[active]) & (ends[active] - depth > starts[active])
            ]
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sample is reached."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            _, rows = self._transform.access(rows[~is_sampled])
            active, steps = active[~is_sampled], steps + 1
        return positions
