"""Turning texts into token ids inside a task, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from martwright.llm.arrays import lengths_to_offsets, concat_ranges
from martwright.llm.texts import Words, lookup_vocabulary_indices

_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 512
# A chunk's first text is also encoded whole, to catch a wrong ``by_word``, unless that would take much memory.
_PROBED_TOKENS = 20_000


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file that every executor can open, and the id that ends each document.

    Set ``by_word`` for a tokenizer that drops white space and never merges across it. Each worker
    then encodes a word once and looks it up afterwards, which is many times as fast.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts, each followed by the end id, and how many each text has."""
        tokenizer = _load_tokenizer(self.tokenizer_path)
        texts = texts.fill_null("")
        if self.by_word:
            ids, offsets = _get_word_cache(self.tokenizer_path).encode(Words(texts))
            first = ids[: offsets[1]]
            if len(first) <= _PROBED_TOKENS and not np.array_equal(
                first, _encode_full_texts(tokenizer, texts[:1])[0]
            ):
                raise ValueError(
                    f"{self.tokenizer_path} gives other ids word by word; do not set by_word"
                )
        else:
            ids, offsets = _encode_full_texts(tokenizer, texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _WordCache:
    """The ids of the words that a worker has met. When it is full it forgets the less used half."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts, and the offsets of each text's."""
        entries = self._entries(words.vocabulary)[words.ids]
        starts = self._offsets[entries]
        ends = self._offsets[entries + 1]
        encoded = (
            self._ids[concat_ranges(starts, ends)],
            lengths_to_offsets(ends - starts)[words.offsets],
        )
        if (
            sum(
                part.nbytes
                for part in (self._words, self._uses, self._ids, self._offsets)
            )
            > _REMEMBERED_BYTES
        ):
            self._forget()
        return encoded

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        in_vocabulary = lookup_vocabulary_indices(self._words, vocabulary)
        known = np.flatnonzero(in_vocabulary >= 0)
        entries = np.full(len(vocabulary), -1)
        entries[in_vocabulary[known]] = known
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self._words) + np.arange(len(new))
        self._uses[known] += 1
        self._learn(vocabulary.take(new))
        return entries

    def _learn(self, words: pa.Array) -> None:
        ids, counts = [self._ids], [self._offsets[-1:]]
        for some in itertools.batched(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            _WORDS_PER_CALL,
        ):
            encoded = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(some))
            )
        self._ids, self._offsets = np.concatenate(ids), np.append(
            self._offsets[:-1], np.cumsum(np.concatenate(counts))
        )
        self._words, self._uses = pa.concat_arrays([self._words, words]), np.pad(
            self._uses, (0, len(words))
        )

    def _forget(self) -> None:
        kept = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        starts = self._offsets[kept]
        ends = self._offsets[kept + 1]
        self._ids, self._offsets = self._ids[
            concat_ranges(starts, ends)
        ], lengths_to_offsets(ends - starts)
        self._words, self._uses = self._words.take(kept), self._uses[kept]


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))


@functools.lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _get_word_cache(path: str) -> _WordCache:
    return _WordCache(_load_tokenizer(path))
