"""Test language identification on held-out texts in synthetic languages."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, lpad

from martwright.llm import language
from martwright.llm.language import identify_languages, train_language_model
from martwright.llm.runtime import map_batches, small_batches
from martwright.operators.skew import join_lookup
from martwright.sources.schemas import TEXT, schema_of
from tests.llm.corpus import make_partitioned_df, generate_words

LABELLED_SCHEMA = schema_of(lang=TEXT, text=TEXT)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "ri", "nu", "en"),
    "bb": ("sch", "ber", "ün", "ta", "tz", "ei", "en"),
    "cc": ("да", "не", "ко", "ри", "ta", "ст", "ов"),
}


def sample(seed, docs_per_language, num_words):
    rng = random.Random(seed)
    return [
        (lang, " ".join(generate_words(rng, num_words, syllables)))
        for lang, syllables in SYLLABLES.items()
        for _ in range(docs_per_language)
    ]


def predict(model, text):
    return tuple(
        column[0].as_py() for column in model.predict(pa.array([text], pa.string()))
    )


def make_reference_backoff_classifier(training_rows, min_frequency):
    """Return a reference n-gram backoff classifier that stores all features in plain dictionaries."""

    def extract_features(word, order):
        return (
            [
                f" {word} "[start : start + order]
                for start in range(len(word) + 3 - order)
            ]
            if order
            else [word]
        )

    counts = defaultdict(Counter)
    orders = (0, 5, 4, 3, 2, 1)
    for lang, text in training_rows:
        for order in orders:
            counts[lang, order].update(
                feature
                for word in text.split()
                for feature in extract_features(word, order)
            )
    frequencies = {
        (*key, feature): n / counter.total()
        for key, counter in counts.items()
        for feature, n in counter.items()
    }
    unseen_frequency = min(min_frequency, *frequencies.values()) / 10
    languages = sorted(SYLLABLES, key=lambda lang: (-counts[lang, 0].total(), lang))

    def score_word(word, lang):
        for order in orders:
            known_features = [
                feature
                for feature in extract_features(word, order)
                if any(
                    (candidate, order, feature) in frequencies
                    for candidate in languages
                )
            ]
            if known_features:
                return fmean(
                    math.log(frequencies.get((lang, order, feature), unseen_frequency))
                    for feature in known_features
                )
        return 0

    def classify(text):
        if not (
            words := [word for word in (text or "").lower().split() if word.isalpha()]
        ):
            return "und", 0.0
        likelihoods = {
            lang: math.exp(fmean(score_word(word, lang) for word in words))
            for lang in languages
        }
        return max(likelihoods, key=likelihoods.get), pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values())
        )

    return classify


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "zzz zzz"),
        ("aa", None),
        ("dd", "123"),
        ("bb", "ber"),
        ("bb", "ber"),
    ]
    return train_language_model(
        make_partitioned_df(spark, sample(1, 10, 30) + edge_case_rows, LABELLED_SCHEMA)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    docs_df = make_partitioned_df(spark, sample(2, 100, 5), LABELLED_SCHEMA).withColumn(
        "SCORE", lit("replaced")
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == ["lang", "text", "lang_pred", "score"]
    rows = predictions_df.collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows)
    assert all(1 / 3 <= row.score <= 1 for row in rows)


def test_unseen_words_back_off_to_shorter_ngrams(model):
    assert predict(model, "KALOMIRINUKALO")[0] == "aa"
    assert predict(model, "qqжвqq")[0] == "cc"


def test_long_text_is_classified_without_truncation(model):
    assert predict(model, "kalo " * 20_000 + "schber " * 200_000)[0] == "bb"


def test_texts_without_letters_are_undetermined(model):
    assert [predict(model, text) for text in (None, "", "12 + 3!", "\u0301")] == [
        ("und", 0.0)
    ] * 4


def test_scores_known_words_by_frequency_and_breaks_ties_by_training_size(spark):
    model = train_language_model(
        make_partitioned_df(
            spark,
            [("a", "tie cat cat cat"), ("b", "tie cat cats cats " * 2)],
            LABELLED_SCHEMA,
        )
    )
    assert predict(model, "Cat!") == ("a", pytest.approx(0.75))
    assert predict(model, "tie") == ("b", pytest.approx(0.5))


def test_model_respects_max_features(spark):
    model = train_language_model(
        make_partitioned_df(spark, sample(1, 10, 30), LABELLED_SCHEMA), max_features=60
    )
    assert sum(len(features.hashes) for features in model.features) == 60
    assert predict(model, "данеко")[0] == "cc"


@pytest.mark.parametrize("bound", [{"min_frequency": 0.01}, {"max_features": 20}])
def test_predictions_use_features_that_do_not_fit_in_memory(spark, bound):
    training_df = make_partitioned_df(
        spark,
        [*sample(1, 10, 30), ("bb", "kalomitarinu"), ("cc", "ka")],
        LABELLED_SCHEMA,
    )
    texts = [
        "kalomitarinu",
        "kalomitarinu",
        "ka",
        "KALOMIRINUKALO",
        "qqжвqq",
        "qq",
        "12",
        "",
        None,
    ]
    docs_df = make_partitioned_df(
        spark, [(None, text) for text in texts] + sample(2, 20, 5), LABELLED_SCHEMA
    )
    rows = identify_languages(
        docs_df, train_language_model(training_df, **bound)
    ).collect()
    assert len(rows) == len(texts) + 60
    assert [row.lang_pred for row in rows if row.text == "kalomitarinu"] == ["bb", "bb"]

    reference_classifier = make_reference_backoff_classifier(
        training_df.collect(), bound.get("min_frequency", 1e-6)
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        reference_classifier(row.text) for row in rows
    ]


def test_backoff_lookups_stop_at_first_matching_ngram_order(spark, monkeypatch):
    training_rows = [*sample(1, 10, 30), ("bb", "kalomitarinu")]
    model = train_language_model(
        make_partitioned_df(spark, training_rows, LABELLED_SCHEMA), min_frequency=0.01
    )
    lookup_counts = []

    def join_lookup_spy(facts, lookup, keys, how="left"):
        if "hash" in keys:
            lookup_counts.append(facts.count())
        return join_lookup(facts, lookup, keys, how)

    monkeypatch.setattr(language, "join_lookup", join_lookup_spy)
    text = "kalomitarinu kalomitarinuq qkaloq"
    (row,) = identify_languages(
        make_partitioned_df(spark, [(None, text)], LABELLED_SCHEMA), model
    ).collect()
    assert (row.lang_pred, row.score) == make_reference_backoff_classifier(
        training_rows, 0.01
    )(text)
    # Expect lookups for all three words, then the 5-grams of the two unseen words, then the 4-grams of the last word.
    assert lookup_counts == [3, 11 + 4, 5]


def test_small_batches_limits_batch_size_only_inside_context(spark):
    def get_batch_sizes():
        texts_df = spark.range(0, 40, numPartitions=1).select(
            lpad(col("id").cast("string"), 100_000, "a")
        )
        return [
            row.n
            for row in map_batches(
                texts_df, lambda batches: ([[len(batch)]] for batch in batches), "n int"
            ).collect()
        ]

    with small_batches(spark):
        batch_sizes = get_batch_sizes()
    assert sum(batch_sizes) == 40
    assert max(batch_sizes) <= 11
    assert get_batch_sizes() == [40]
