"""A word-level suffix automaton for computing matching statistics."""

from __future__ import annotations

import itertools

import numpy as np

from martwright.llm.indexes.suffix_array import FIRST_SYMBOL, concat_sequences
from martwright.llm.texts import Words, lookup_vocabulary_indices


class SuffixAutomaton:
    """Accepts every word n-gram of the indexed texts. Flat arrays (about 50 bytes per word) keep serialization cheap."""

    def __init__(self, words: Words) -> None:
        transitions, suffix_links, lengths = _build_automaton(
            concat_sequences(words.ids, words.offsets).tolist()
        )
        self._vocabulary = words.vocabulary
        self._links = np.array(suffix_links, np.int32)
        self._lengths = np.array(lengths, np.int32)
        states = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        keys = states << 32 | np.fromiter(
            itertools.chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            itertools.chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._targets = targets[order]

    def matched_windows(self, words: Words, width: int) -> np.ndarray:
        """Return a boolean mask of the positions where an accepted window of ``width`` words starts."""
        return self.matching_statistics(words)[width - 1 :] >= width

    def matching_statistics(self, words: Words) -> np.ndarray:
        """Return the length of the longest accepted n-gram ending at each word.

        The scan is vectorized across texts. In each iteration a text either consumes its next word or,
        if its state has no transition for that word, follows the suffix link.
        """
        vocab_idx = lookup_vocabulary_indices(words.vocabulary, self._vocabulary)
        symbols = (
            np.where(vocab_idx < 0, len(self._vocabulary), vocab_idx)[words.ids]
            + FIRST_SYMBOL
        )
        match_lengths = np.zeros(len(symbols), np.int32)
        cursor = words.offsets[:-1]
        end = words.offsets[1:]
        state = length = np.zeros(len(words), np.int64)
        while (active := cursor < end).any():
            cursor = cursor[active]
            end = end[active]
            state = state[active]
            length = length[active]
            key = state << 32 | symbols[cursor]
            transition_idx = np.searchsorted(self._keys, key, "right") - 1
            has_transition = self._keys[transition_idx] == key
            fallback = np.maximum(self._links[state], 0)
            match_lengths[cursor] = length = np.where(
                has_transition, length + 1, self._lengths[fallback]
            )
            cursor = cursor + (has_transition | (state == 0))
            state = np.where(
                has_transition, self._targets[transition_idx], fallback
            ).astype(np.int64)
        return match_lengths


def _build_automaton(
    text: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build incrementally and return each state's transitions, suffix link and maximum length. State 0 is the root."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = suffix_links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions, suffix_links, lengths
