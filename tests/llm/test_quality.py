"""Test quality metrics against a reference implementation, and the boosted trees on held-out rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from martwright.llm.boosting import BoostingConfig
from martwright.llm.quality import (
    drop_low_quality_documents,
    score_quality,
    train_quality_model,
)
from martwright.sources.schemas import BIGINT, INT, schema_of
from tests.llm.corpus import (
    make_partitioned_df,
    generate_words,
    generate_rows_with_duplicates,
    split_words,
)

LABELS_SCHEMA = schema_of(doc_id=BIGINT, quality=INT)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_and_untrained_model_falls_back_to_base_rules(spark):
    rows = generate_rows_with_duplicates(seed=2) + [
        (1, "a\n\na\na \n \n \na\r\n<b> & #1\na"),
        (2, "a\n"),
    ]
    rows.append((3, "very long\n" * 40_000))
    docs_df = make_partitioned_df(spark, rows)
    scored_rows = score_quality(
        docs_df,
        train_quality_model(docs_df, make_partitioned_df(spark, [], LABELS_SCHEMA)),
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert tuple(row)[2:8] == compute_expected_metrics(row.text)
        assert row.kept == (not row.base_failed)


def test_model_drops_unlabelled_low_quality_rows_and_preserves_clean_rows(spark):
    rng = random.Random(3)
    # Synthetic text, deliberately corrupted for this test.
    formatters = [
        " ".join,
        " ".join,
        " | ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    rows = [
        (doc_id, formatters[doc_id % 4](generate_words(rng, rng.randint(30, 90))))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(200)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    docs_df = make_partitioned_df(spark, rows).withColumn("kept", lit("mine"))
    filtered_df = drop_low_quality_documents(
        docs_df,
        train_quality_model(
            docs_df, make_partitioned_df(spark, labels, LABELS_SCHEMA), max_examples=120
        ),
    )
    assert sorted(map(tuple, filtered_df.collect())) == [
        (*row, "mine") for row in rows if row[0] % 4 < 2
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostingConfig().fit(features[:2000], labels[:2000], [0, 0, 0])
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.98


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1]) + features[
        :, 2
    ] > rng.random(2000)

    def get_min_score_delta(constraints, feature_index, sign):
        grid = np.repeat(features[:50, None], 40, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 40)
        scores = (
            BoostingConfig(trees=20)
            .fit(features, labels, constraints)
            .predict(grid.reshape(-1, 3))
            .reshape(50, 40)
        )
        return (sign * np.diff(scores)).min()

    assert get_min_score_delta([0, 0, 0], 0, 1) < -0.01
    assert get_min_score_delta([1, -1, 0], 0, 1) >= -1e-12
    assert get_min_score_delta([1, -1, 0], 1, -1) >= -1e-12
