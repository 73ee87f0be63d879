"""Bit vectors with rank and select support, and a wavelet matrix built on them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from martwright.llm.arrays import lengths_to_offsets

_ONE = np.uint64(1)


class BitPlane:
    """A vector of ``size`` bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        self.words, self.size = words, size
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))
        self.zeros = size - int(self._ones_before[-1])

    @classmethod
    def pack(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array, padded so that ``rank`` is valid at position ``len(bits)``."""
        packed = np.zeros(8 * cls.words_for(len(bits)), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    @staticmethod
    def words_for(size: int) -> int:
        """Return the number of 64-bit words in a plane of ``size`` bits."""
        return size // 64 + 1

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + _popcount_below(
            self.words[word_idx], positions & 63
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        word_bits = self.words[word_idx] if bit else ~self.words[word_idx]
        rank_in_word = ranks - prefix_counts[word_idx]
        bit_offsets = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                _popcount_below(word_bits, bit_offsets + step) <= rank_in_word
            )
        return 64 * word_idx + bit_offsets


class WaveletMatrix:
    """A wavelet tree over non-negative integers, with each level's nodes concatenated into one bit plane.

    Each level stores one bit of every symbol, least significant first, and stably partitions the symbols
    by that bit, zeros first. After the last level the symbols are therefore in stable sorted order.
    """

    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes, self.size = planes, planes[0].size

    @classmethod
    def build(cls, symbols: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from non-negative symbols."""
        max_symbol = int(symbols.max(initial=1))
        symbols = symbols.astype(np.min_scalar_type(max_symbol), copy=False)
        planes = []
        for level in range(max_symbol.bit_length()):
            is_set = symbols & (1 << level) != 0
            planes.append(BitPlane.pack(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(planes)

    def sorted_place(
        self, symbols: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the count of smaller symbols. Symbols must fit the bit width."""
        for level, plane in enumerate(self.planes):
            positions = _descend(plane, symbols >> level & 1, positions)
        return positions

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its index in stable sorted order."""
        symbols = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            symbols |= bits.astype(np.int64) << level
            positions = _descend(plane, bits, positions)
        return symbols, positions

    def rank(self, symbols: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position."""
        return self.sorted_place(symbols, positions) - self.sorted_place(
            symbols, np.zeros_like(positions)
        )

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``symbol`` for each zero-based k in ``ranks``."""
        positions = self.sorted_place(symbol, np.zeros(1, np.int64)) + ranks
        for level, plane in reversed(list(enumerate(self.planes))):
            bit = bool(symbol >> level & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all symbols. This is much faster than calling ``access`` on every position."""
        symbols = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for level, plane in reversed(list(enumerate(self.planes))):
            is_set = plane.unpack()
            partitioned = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~is_set)] = partitioned[: plane.zeros]
            symbols[np.flatnonzero(is_set)] = partitioned[plane.zeros :] | 1 << level
        return symbols


def _descend(
    plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
) -> np.ndarray:
    ones_before = plane.rank(positions)
    return np.where(bits, plane.zeros + ones_before, positions - ones_before)


def _popcount_below(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & (_ONE << bit_offsets.astype(np.uint64)) - _ONE)
