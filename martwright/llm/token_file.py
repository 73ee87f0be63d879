"""Binary file format that stores token IDs as a wavelet matrix.

The header is followed by a single Zstandard frame containing these little-endian arrays: document
IDs (int64), their null mask (bytes), token counts per document (int64), the alphabet of distinct token
IDs (uint32), and the bit planes (uint64). The planes encode each token's index in the alphabet. The alphabet
is sorted by descending frequency, so the high-order bit planes are mostly zeros and compress well.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.indexes.wavelet import BitPlane, WaveletMatrix

# Magic bytes, document count, alphabet size, plane count, then the size and CRC-32 of the uncompressed body.
_HEADER = struct.Struct("<8sQQQQI")
_MAGIC = b"TOKENWM1"


@dataclass(frozen=True)
class TokenFile:
    """Indexed tokens for a set of documents. Positions are file-relative; ``offsets`` marks document boundaries."""

    doc_ids: pa.Array
    offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def build(
        cls, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
    ) -> TokenFile:
        """Build the index from the documents' concatenated tokens."""
        frequencies = np.bincount(tokens)
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ].astype("<u4")
        token_to_index = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
        token_to_index[alphabet] = np.arange(len(alphabet))
        return cls(
            doc_ids,
            lengths_to_offsets(lengths),
            alphabet,
            WaveletMatrix.build(token_to_index[tokens]),
        )

    def to_bytes(self) -> bytes:
        """Serialize to the compressed token file format."""
        arrays = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(self.offsets).astype("<i8"),
            self.alphabet,
            *(plane.words for plane in self.matrix.planes),
        ]
        body = b"".join(array.tobytes() for array in arrays)
        counts = (
            len(self.doc_ids),
            len(self.alphabet),
            len(self.matrix.planes),
            len(body),
        )
        return _HEADER.pack(_MAGIC, *counts, zlib.crc32(body)) + pa.compress(
            body, "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        """Deserialize a token file, validating its magic bytes and checksum."""
        magic, n_docs, alphabet_size, n_planes, body_size, checksum = (
            _HEADER.unpack_from(content)
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        body = pa.decompress(content[_HEADER.size :], body_size, "zstd")
        if zlib.crc32(body) != checksum:
            raise ValueError("the token file is damaged")
        sizes = [8 * n_docs, n_docs, 8 * n_docs, 4 * alphabet_size]
        ids, is_null, lengths, alphabet, words = map(
            np.copy, np.split(np.frombuffer(body, np.uint8), np.cumsum(sizes))
        )
        offsets = lengths_to_offsets(lengths.view("<i8"))
        matrix = WaveletMatrix(
            [
                BitPlane(plane, int(offsets[-1]))
                for plane in words.view("<u8").reshape(n_planes, -1)
            ]
        )
        return cls(
            pa.array(ids.view("<i8"), mask=is_null.view(bool)),
            offsets,
            alphabet.view("<u4"),
            matrix,
        )

    def tokens(self) -> np.ndarray:
        """Decode all tokens."""
        return self.alphabet[self.matrix.decode()]

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions without decoding the whole file."""
        return self.alphabet[self.matrix.access(positions)[0]]

    def count(self, token: int) -> int:
        """Count a token's occurrences using one rank query per bit plane."""
        alphabet_index = np.flatnonzero(self.alphabet == token)
        return int(
            self.matrix.rank(
                alphabet_index, np.full(len(alphabet_index), self.matrix.size)
            ).sum()
        )

    def positions_of(self, token: int) -> np.ndarray:
        """Return a token's positions in ascending order, using one select query per bit plane per occurrence."""
        return self.matrix.select(
            int(np.argmax(self.alphabet == token)), np.arange(self.count(token))
        )
