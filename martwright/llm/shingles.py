"""Compute circulant MinHash signatures and exact Jaccard similarity for word shingle sets within a task."""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import changes, count_pairs, window_hashes, window_ids
from martwright.llm.texts import Words

# Bit width of the shingle hash space that the two permutations operate on.
_UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 1024
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Treats two texts as near-duplicates if the Jaccard similarity of their shingle sets reaches ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    A shorter text is a single shingle. Signatures have enough LSH bands of ``band_rows`` coordinates
    that a pair exactly at the threshold shares no band with probability at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that it can be applied in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words = Words(pc.ascii_lower(texts))
        symbols, starts, row_indices = words.padded_windows(
            words.fingerprints(), self.shingle_words
        )
        hashes = window_hashes(symbols, self.shingle_words)[starts]
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in itertools.pairwise(offsets)
        )
        return [shingles[changes(shingles)] for shingles in sorted_hashes]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the C-MinHash signature (Li and Li, 2022) of a set of shingle hashes.

        The first permutation randomizes the set. Coordinate k is then its minimum under the second
        permutation, circularly shifted by k, so all coordinates of one shingle are contiguous in memory.
        """
        initial_perm, shifted_perms = _permutations(
            self.bands * self.band_rows, self.seed
        )
        positions = initial_perm[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_hashes = np.full(shifted_perms.shape[1], 1 << _UNIVERSE_BITS, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifted_perms[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, a digest of its shingle set, and its LSH bucket for each band."""
        shingle_sets = self.hashed_sets(texts)
        signatures = np.concatenate(
            [self.signature(shingles) for shingles in shingle_sets]
        )
        buckets = window_hashes(signatures, self.band_rows)[:: self.band_rows].view(
            np.int64
        )
        buckets = buckets ^ np.tile(np.arange(self.bands), len(texts))
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        return [
            list(map(len, shingle_sets)),
            digests,
            pa.FixedSizeListArray.from_arrays(buckets, self.bands),
        ]

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of near-duplicate texts. Shingles are compared by their words, not by hash."""
        words = Words(pc.ascii_lower(texts))
        symbols, starts, row_indices = words.padded_windows(
            words.ids + 1, self.shingle_words
        )
        shingle_ids, row_indices, _ = count_pairs(
            window_ids(symbols, self.shingle_words)[starts], row_indices
        )
        set_sizes = np.bincount(row_indices, minlength=len(texts))
        numerator, denominator = self.ratio
        return _count_intersections(shingle_ids, row_indices, len(texts)) * (
            numerator + denominator
        ) >= numerator * np.add.outer(set_sizes, set_sizes)


def _count_intersections(
    shingle_ids: np.ndarray, row_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Count shingles shared by different sets via a blockwise incidence matrix product. ``shingle_ids`` must be sorted."""
    is_first = changes(shingle_ids)
    is_shared = ~(is_first & np.roll(is_first, -1))
    column_indices = np.cumsum(is_first[is_shared]) - 1
    row_indices = row_indices[is_shared]
    num_columns = int(column_indices.max(initial=-1)) + 1
    block_width = max(_MATRIX_CELLS // num_sets, 1)
    intersection_sizes = np.zeros((num_sets, num_sets))
    for block_start in range(0, num_columns, block_width):
        entries = slice(
            *np.searchsorted(column_indices, [block_start, block_start + block_width])
        )
        block = np.zeros(
            (num_sets, min(block_width, num_columns - block_start)), np.float32
        )
        block[row_indices[entries], column_indices[entries] - block_start] = 1
        intersection_sizes += block @ block.T
    return intersection_sizes


@functools.lru_cache(maxsize=1)
def _permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation, and a view of the second in which column k is shifted by k."""
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.int32))
        for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: coordinates - 1]]), coordinates
    )
