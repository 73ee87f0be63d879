"""Filter low-quality documents with two heuristic rules and gradient-boosted trees over text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from martwright.llm.arrays import (
    count_pairs,
    sequence_ids,
    reduce_sequences,
    window_ids,
    window_starts,
)
from martwright.llm.boosting import BoostingConfig, Forest
from martwright.llm.columns import pack, unpack, with_struct_fields
from martwright.llm.runtime import make_text_udf
from martwright.llm.texts import Words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each feature is a ratio of two counts: (numerator, denominator).
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "short_words": ("n_short_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "commonest_word": ("n_commonest_word", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "finished_lines": ("n_finished_lines", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
}
# The score is non-increasing in features marked -1 and non-decreasing in features marked 1.
MONOTONIC_CONSTRAINTS = {
    "stutters": -1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "symbols": -1,
    "finished_lines": 1,
}

_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    # All bytes except whitespace and UTF-8 continuation bytes.
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
}
_SENTENCE_ENDS = list(b'.!?"')
_SHORT_WORD_BYTES = 3
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Texts are processed independently, so small chunks that fit in the CPU cache are fastest.
_CHUNK_BYTES = 256 << 10


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a quality classifier on the documents in ``labels`` (``doc_id``, ``quality``: 1 for high, 0 for low).

    Samples at most ``max_examples`` documents by id hash, extracts features on the executors and fits
    the model on the driver. Null ids and labels are skipped, ids with conflicting labels are treated as
    low quality, and duplicate rows count once. With no training examples, the model accepts everything.
    """
    hash_order = [xxhash64("doc_id"), "doc_id"]
    matched_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    doc_labels = matched_labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("double") > 0).alias("good")
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(doc_labels.orderBy(*hash_order).limit(max_examples)), "doc_id"
    )
    features_udf = make_text_udf(
        docs.sparkSession,
        _extract_features,
        ", ".join(f"{name} double" for name in FEATURES),
        _CHUNK_BYTES,
    )
    featurized = sampled.select(
        "doc_id", "good", features_udf("text").alias("features")
    ).select("doc_id", "good", "features.*")
    examples = (
        featurized.distinct()
        .orderBy(*hash_order, *FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    features = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return boosting.fit(
        features,
        examples["good"].to_numpy(),
        [monotonic_constraints.get(name, 0) for name in FEATURES],
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add quality metrics and a score to each row, based only on its full text.

    Words are split on ASCII whitespace, and a null text has no words. Adds these columns:

    ``n_words``, ``word_chars``  number of words, and of code points in those words
    ``n_symbols``                number of characters in ``#*$%&|<>``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by an 8-gram that occurs more than once
    ``base_failed``              whether the text has fewer than 20 words, or over 30% repeated words
    ``quality_score``            predicted probability that the text is high quality
    ``kept``                     whether the text passes both rules and scores at least ``min_score``
    """

    def score_batch(texts: pa.Array) -> list:
        counts = _compute_text_stats(texts)
        n_words = counts["n_words"]
        score = model.predict(np.column_stack(_counts_to_features(counts)))
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return [
            *(counts[name] for name in _REPORTED_METRICS),
            failed,
            score,
            ~failed & (score >= min_score),
        ]

    fields = [
        *(f"{name} bigint" for name in _REPORTED_METRICS),
        "base_failed boolean",
        "quality_score double",
        "kept boolean",
    ]
    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, score_batch, ", ".join(fields), _CHUNK_BYTES)(
            "text"
        ),
    )


def drop_low_quality_documents(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged."""
    return unpack(
        score_quality(pack(docs, text=col("text")), model, min_score).filter("kept")
    )


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    return _counts_to_features(_compute_text_stats(texts))


def _counts_to_features(counts: Mapping[str, np.ndarray]) -> list[np.ndarray]:
    return [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in FEATURES.values()
    ]


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    char_counts = {
        name: reduce_sequences(words.is_among(byte_set), words.byte_offsets)
        for name, byte_set in _CHARACTER_COUNTS.items()
    }
    return char_counts | _count_words(words) | _count_lines(words)


def _count_words(words: Words) -> dict[str, np.ndarray]:
    text_idx = sequence_ids(words.offsets)
    word_ids = words.ids
    distinct_text_idx, _, word_counts = count_pairs(text_idx, word_ids)
    distinct_offsets = np.searchsorted(distinct_text_idx, np.arange(len(words) + 1))
    is_consecutive_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )

    starts = window_starts(words.offsets, REPEAT_WINDOW)
    ngram_keys = text_idx[starts] << 32 | window_ids(word_ids, REPEAT_WINDOW)[starts]
    _, ngram_idx, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[ngram_counts[ngram_idx] > 1]
    n_words, n_repeat_words, _ = words.coverage(
        text_idx[repeat_starts], repeat_starts, repeat_starts + REPEAT_WINDOW
    )
    return {
        "n_words": n_words,
        "n_repeat_words": n_repeat_words,
        "n_short_words": reduce_sequences(
            words.ends - words.starts <= _SHORT_WORD_BYTES, words.offsets
        ),
        "n_distinct_words": np.diff(distinct_offsets),
        "n_commonest_word": reduce_sequences(word_counts, distinct_offsets, np.maximum),
        "n_stutters": np.bincount(
            text_idx[1:][is_consecutive_repeat], minlength=len(words)
        ),
    }


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    is_newline = words.data == ord("\n")
    line_bounds = np.union1d(np.flatnonzero(is_newline) + 1, words.byte_offsets)
    first_word = np.searchsorted(words.starts, line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(first_word))
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    offsets = np.searchsorted(starts, words.byte_offsets)
    line_ids = words.number_ranges(
        starts, ends - is_newline[ends - 1]
    ).indices.to_numpy()
    distinct_text_idx, _, _ = count_pairs(sequence_ids(offsets), line_ids)
    last_byte = words.data[words.ends[first_word[nonblank_lines + 1] - 1] - 1]
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets)
        - np.bincount(distinct_text_idx, minlength=len(words)),
        "n_finished_lines": reduce_sequences(
            np.isin(last_byte, _SENTENCE_ENDS), offsets
        ),
    }
