"""Test the indexes and array helpers against brute-force searches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import lengths_to_offsets, window_ids
from martwright.llm.indexes.automaton import SuffixAutomaton
from martwright.llm.indexes.fm_index import FMIndex
from martwright.llm.indexes.run_length import RunLengthIndex
from martwright.llm.indexes.suffix_array import concat_sequences, suffix_array
from martwright.llm.indexes.wavelet import WaveletMatrix
from martwright.llm.texts import LetterWords, Texts, Words
from tests.llm.corpus import split_words

sequences = st.lists(st.lists(st.integers(0, 2), max_size=80), min_size=1, max_size=4)
texts = st.lists(st.text("ab \né", max_size=60), min_size=1, max_size=4)
no_deadline = settings(deadline=None, database=None)


def flatten_with_offsets(seqs):
    return np.array(
        [value for seq in seqs for value in seq], np.int64
    ), lengths_to_offsets([len(seq) for seq in seqs])


@no_deadline
@given(sequences)
def test_suffixes_are_sorted(seqs):
    text = concat_sequences(*flatten_with_offsets(seqs + seqs))
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:].tolist()
    )


@no_deadline
@given(st.lists(st.sampled_from([0, 1, 5, 255, 256, 70_000]), min_size=1, max_size=200))
def test_wavelet_matrix_supports_access_rank_and_select(values):
    matrix = WaveletMatrix.build(np.array(values))
    all_positions = np.arange(len(values) + 1)
    assert (
        matrix.decode().tolist()
        == matrix.access(all_positions[:-1])[0].tolist()
        == values
    )
    for symbol in set(values):
        assert matrix.rank(symbol, all_positions).tolist() == [
            values[:end].count(symbol) for end in all_positions
        ]
        positions = [
            position for position, value in enumerate(values) if value == symbol
        ]
        assert matrix.select(symbol, np.arange(len(positions))).tolist() == positions


@no_deadline
@given(
    sequences,
    st.lists(st.lists(st.integers(-1, 2), min_size=1, max_size=4), max_size=5),
    st.integers(1, 9),
)
def test_fm_index_finds_all_matches_within_sequence_boundaries(
    seqs, patterns, sample_step
):
    seqs = [*seqs, [0, 1, 2]]
    (symbols, offsets), (pattern_symbols, pattern_offsets) = flatten_with_offsets(
        seqs
    ), flatten_with_offsets(patterns)
    matches = FMIndex(symbols, offsets, sample_step).find(
        pattern_symbols, pattern_offsets[:-1], pattern_offsets[1:]
    )
    assert sorted(zip(*matches, strict=True)) == [
        (pattern_id, offset + start)
        for pattern_id, pattern in enumerate(patterns)
        for offset, seq in zip(offsets[:-1], seqs, strict=True)
        for start in range(len(seq))
        if seq[start : start + len(pattern)] == pattern
    ]


@no_deadline
@given(texts, texts)
def test_run_length_index_finds_longest_match_starting_at_each_byte(indexed, queries):
    queries = [*queries, f"{indexed[0]}?{indexed[-1]}{indexed[0]}"]
    statistics = RunLengthIndex(Texts(pa.array(indexed))).matching_statistics(
        Texts(pa.array(queries))
    )
    indexed_bytes = "\0".join(indexed).encode()
    assert statistics.tolist() == [
        max(
            end - start
            for end in range(start, len(text) + 1)
            if text[start:end] in indexed_bytes
        )
        for text in map(str.encode, queries)
        for start in range(len(text))
    ]


@no_deadline
@given(sequences, sequences)
def test_automaton_finds_longest_match_ending_at_each_word(indexed, queries):
    indexed, queries = (
        ["".join(map(str, seq)) for seq in seqs]
        for seqs in (indexed, [*queries, [9, 0]])
    )
    automaton = SuffixAutomaton(Words(pa.array(map(" ".join, indexed))))
    assert automaton.matching_statistics(
        Words(pa.array(map(" ".join, queries)))
    ).tolist() == [
        max(
            end - start
            for start in range(end + 1)
            if text[start:end] in "|".join(indexed)
        )
        for text in queries
        for end in range(1, len(text) + 1)
    ]


@no_deadline
@given(st.lists(st.none() | st.text(), min_size=2))
def test_words_respect_text_boundaries_in_sliced_array(values):
    words = Words(pa.array(values, pa.string())[1:])
    assert np.diff(words.offsets).tolist() == [
        len(split_words(text)) for text in values[1:]
    ]
    assert words.vocabulary.take(words.ids).to_pylist() == [
        w.encode() for text in values[1:] for w in split_words(text)
    ]


def test_letter_words_keep_combining_marks_and_drop_digits_and_punctuation_of_any_script():
    words = LetterWords(pa.array(["l’été 42x—हिन्दी。漢字🙂"]))
    assert [word.decode() for word in words.vocabulary.to_pylist()] == [
        "l",
        "été",
        "x",
        "हिन्दी",
        "漢字",
    ]


@no_deadline
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_window_ids_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    ids = window_ids(np.array(values, np.int64), width).tolist()
    assert (
        len(set(zip(ids, windows, strict=True))) == len(set(ids)) == len(set(windows))
    )
