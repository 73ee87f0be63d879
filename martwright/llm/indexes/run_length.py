"""A byte-level run-length Burrows-Wheeler transform (BWT) index, or r-index, for computing matching statistics."""

from __future__ import annotations

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, run_offsets
from martwright.llm.indexes.suffix_array import (
    FIRST_SYMBOL,
    concat_sequences,
    suffix_array,
)
from martwright.llm.texts import Texts

_INITIAL_COMPARE_LENGTH = 8


class RunLengthIndex:
    """Stores one entry per BWT run, with suffix array samples at both run boundaries.

    Runs are sorted by symbol and then by row, so the LF mapping sends each run to the rows starting
    at the cumulative length of the preceding runs.
    """

    def __init__(self, texts: Texts) -> None:
        self._text = concat_sequences(texts.data, texts.offsets)
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        run_bounds = run_offsets(bwt)
        order = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        starts = run_bounds[order]
        ends = run_bounds[order + 1]
        self._symbols = bwt[starts]
        self._keys = self._symbols.astype(np.int64) * len(self._text) + starts
        self._leads_to = lengths_to_offsets(ends - starts)
        self._first_suffix = suffixes[starts]
        self._last_suffix = suffixes[ends - 1]

    def matched_windows(self, texts: Texts, width: int) -> np.ndarray:
        """Return a boolean mask of the positions where an indexed substring of ``width`` bytes starts."""
        return self.matching_statistics(texts) >= width

    def matching_statistics(self, texts: Texts) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each byte.

        The scan runs right to left and is vectorized across texts. For each text it tracks one
        longest-matching suffix: its BWT row, its text position and the match length.
        """
        sizes = np.diff(texts.offsets)
        longest_first = np.argsort(-sizes)
        ends = texts.offsets[1:][longest_first]
        row = np.zeros(len(texts), np.int64)
        length = np.zeros(len(texts), np.int64)
        position = np.full(len(texts), len(self._text) - 1)
        match_lengths = np.zeros(len(texts.data), np.int32)
        for step, num_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
        ):
            cursor = ends[:num_active] - step - 1
            symbol = texts.data[cursor].astype(np.int64) + FIRST_SYMBOL
            row, position, length = self._extend(
                symbol, row[:num_active], position[:num_active], length[:num_active]
            )
            match_lengths[cursor] = length
        return match_lengths

    def _extend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match left by one symbol, falling back to ``_jump`` on a mismatch with the indexed text."""
        key = symbol * len(self._text) + row
        run = np.searchsorted(self._keys, key, "right") - 1
        row = self._leads_to[run] + key - self._keys[run]
        new_position = position - 1
        new_length = length + 1
        mismatched = np.flatnonzero(row >= self._leads_to[run + 1])
        if len(mismatched):
            row[mismatched], new_position[mismatched], new_length[mismatched] = (
                self._jump(
                    symbol[mismatched],
                    run[mismatched],
                    position[mismatched],
                    length[mismatched],
                )
            )
        return row, new_position, new_length

    def _jump(
        self,
        symbol: np.ndarray,
        prev_run: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Resume from the symbol's previous or next run, whichever shares the longer prefix with the match."""
        next_run = np.minimum(prev_run + 1, len(self._keys) - 1)
        suffixes = np.concatenate(
            [self._last_suffix[prev_run], self._first_suffix[next_run]]
        )
        lcp = self._common_length(suffixes, np.tile(position, 2), np.tile(length, 2))
        lcp[
            self._symbols[np.concatenate([prev_run, next_run])] != np.tile(symbol, 2)
        ] = -1
        (prev_suffix, next_suffix), (prev_lcp, next_lcp) = suffixes.reshape(
            2, -1
        ), lcp.reshape(2, -1)
        use_prev = prev_lcp >= next_lcp
        row = np.where(
            use_prev, self._leads_to[prev_run + 1] - 1, self._leads_to[next_run]
        )
        return (
            row,
            (np.where(use_prev, prev_suffix, next_suffix) - 1) % len(self._text),
            np.maximum(prev_lcp, next_lcp) + 1,
        )

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return each suffix pair's longest common prefix (LCP) length, up to ``limit``, using growing block sizes."""
        lcp, active, block_size = (
            np.zeros(len(left), np.int64),
            np.arange(len(left)),
            _INITIAL_COMPARE_LENGTH,
        )
        while len(active):
            offsets = lcp[active, None] + np.arange(block_size)
            left_block, right_block = (
                self._text.take(start[active, None] + offsets, mode="clip")
                for start in (left, right)
            )
            num_matched = np.logical_and.accumulate(
                left_block == right_block, axis=1
            ).sum(axis=1)
            lcp[active] += num_matched
            active = active[(num_matched == block_size) & (lcp[active] < limit[active])]
            block_size *= 4
        return np.minimum(lcp, limit)
