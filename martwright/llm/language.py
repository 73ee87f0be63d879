"""Word-based language identification that backs off to progressively shorter character n-grams for unseen words.

This is the HeLI backoff scheme (Jauhiainen et al., 2016). Words are lowercased runs of letters.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from martwright.llm.arrays import (
    to_list_array,
    count_pairs,
    flatten_struct_lists,
    lengths_to_offsets,
    sequence_ids,
    concat_ranges,
    reduce_sequences,
    window_hashes,
    window_starts,
)
from martwright.llm.columns import alias_columns, pack, unpack, with_struct_fields
from martwright.llm.runtime import (
    Batches,
    job_steps,
    map_batches,
    map_chunks,
    small_batches,
    text_chunks,
    make_text_udf,
)
from martwright.llm.texts import (
    LetterWords,
    Texts,
    code_points,
    hash_words,
    lookup_vocabulary_indices,
)
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import Store, materialize

UNDETERMINED = "und"

# Features are whole words or n-grams. An n-gram's order is its length; this order is reserved for whole words.
_WORD_FEATURE_ORDER = 0

_PREDICTION_SCHEMA = "lang_pred string, score double"
_PARTIAL_SCORE_SCHEMA = "key binary, words bigint, has_letter boolean, totals array<double>, rare array<struct<text: string, n: int>>"


@dataclass(frozen=True)
class _Features:
    """The features of one order, with one entry per observed (feature, language) pair, sorted by feature hash.

    An entry's gain is its log frequency minus the log frequency assigned to unseen features.
    """

    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_mean_gains(
        self, scores: np.ndarray, rows: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each row's matched features to ``scores`` in place. Return a mask of matched rows."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        starts, ends = (
            np.searchsorted(self.hashes, unique_hashes, side)[inverse]
            for side in ("left", "right")
        )
        match_counts = np.bincount(rows[starts < ends], minlength=len(scores))
        rows = np.repeat(rows, ends - starts)
        entry_idx = concat_ranges(starts, ends)
        flat_idx = rows * scores.shape[1] + self.languages[entry_idx]
        scores += np.bincount(
            flat_idx, self.gains[entry_idx] / match_counts[rows], scores.size
        ).reshape(scores.shape)
        return match_counts > 0


@dataclass(frozen=True)
class _StoredFeatures:
    """The full ``table`` of ``entries`` keyed by ``order`` and ``hash``, with the most frequent words held in memory."""

    table: DataFrame
    common_words: _Features


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, sorted by descending training word count, and their frequent features by order.

    If some features are not held in memory, ``stored`` has the full set and is valid until the application ends.
    """

    languages: Sequence[str]
    features: Sequence[_Features]
    stored: _StoredFeatures | None = None

    @property
    def orders(self) -> Sequence[int]:
        """The feature orders in backoff sequence. A word is scored by the first order with a matching feature."""
        return (_WORD_FEATURE_ORDER, *range(len(self.features) - 1, 0, -1))

    def predict(self, texts: pa.Array) -> list:
        """Return each text's most likely language and its per-word likelihood, normalized across languages.

        This runs without Spark and uses only ``features``. ``identify_languages`` also uses the stored features.
        """
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = LetterWords(pc.utf8_lower(texts))
        totals = _sum_scores_per_text(words, self._score_words(words.vocabulary))
        return _predict_languages(
            self.languages, totals, np.diff(words.offsets), _has_letter(texts)
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order in self.orders:
            word_idx, hashes = _feature_hashes(words.take(unscored), order)
            unscored = unscored[
                ~self.features[order].add_mean_gains(
                    scores, unscored[word_idx], hashes
                )[unscored]
            ]
        return scores


def train_language_model(
    docs: DataFrame,
    max_order: int = 5,
    min_frequency: float = 1e-6,
    max_features: int = 2_000_000,
) -> LanguageModel:
    """Train on counts of words and their n-grams up to ``max_order``, using the full ``text`` of rows with a ``lang``.

    The model retains every feature. Those that reach ``min_frequency`` within their language and order
    are held in memory, capped at the ``max_features`` most frequent to bound the broadcast size (16 bytes
    per feature). The rest remain in a table. A feature unseen in a language is assigned one tenth of
    ``min_frequency`` or of the lowest observed frequency, whichever is smaller.
    Rows are not deduplicated. Languages whose texts contain no letters are excluded.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    with job_steps(docs.sparkSession) as store, small_batches(docs.sparkSession):
        word_counts = map_chunks(
            labelled_df, _count_words, "lang string, text string, n bigint"
        )
        word_counts = word_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))
        feature_counts = map_batches(
            word_counts,
            lambda batches: _count_features(batches, max_order),
            "lang string, order int, hash bigint, n bigint",
        )
        feature_counts = store(
            feature_counts.groupBy("lang", "order", "hash").agg(F.sum("n").alias("n"))
        )
        totals = store(
            feature_counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        word_totals = totals.filter(col("order") == _WORD_FEATURE_ORDER).orderBy(
            desc("total"), "lang"
        )
        languages = [row.lang for row in word_totals.collect()]
        features_df = join_lookup(feature_counts, totals, ["lang", "order"]).withColumn(
            "frequency", col("n") / col("total")
        )
        num_features, frequency_floor = features_df.agg(
            count("*"), least(F.min("frequency"), lit(min_frequency))
        ).first()
        language_idx = (
            array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        )
        gain = log("frequency") - math.log(frequency_floor / 10)
        entry_columns = alias_columns(
            language=language_idx.cast("int"), gain=gain.cast("float")
        )
        features_df = features_df.select("order", "hash", "frequency", *entry_columns)

        top_features = _most_frequent(
            features_df, min_frequency, max_features, ["language", "order", "hash"]
        ).toArrow()
        features = [
            _build_features(top_features.filter(pc.field("order") == order))
            for order in range(max_order + 1)
        ]
        if len(top_features) == num_features:
            return LanguageModel(languages, features)
        return LanguageModel(
            languages,
            features,
            _store_features(features_df, min_frequency, max_features // len(languages)),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, classifying each row independently on its full text.

    A word seen in any language is scored by its log frequency in each language. An unseen word is
    scored by the mean log frequency of its longest known n-grams. The prediction is the language with the
    highest mean word score, with ties going to the language with more training words. Texts that are
    null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    if model.stored:
        return _identify_by_join(docs, model)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )
    return with_struct_fields(docs, predict_udf(make_valid_utf8("text")))


def _identify_by_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each distinct text, using a broadcast for common words and a join to the stored features for the rest."""
    text = make_valid_utf8("text")
    languages = model.languages
    key = unhex(sha2(coalesce(text, lit("")), 256))
    common_words = docs.sparkSession.sparkContext.broadcast(model.stored.common_words)
    with job_steps(docs.sparkSession) as store, small_batches(docs.sparkSession):
        texts = docs.select(*alias_columns(key=key, text=text))
        partial_scores = map_chunks(
            texts,
            lambda chunk: _score_common_words(
                chunk, common_words.value, len(languages)
            ),
            _PARTIAL_SCORE_SCHEMA,
        )
        # Use a compact surrogate key instead of the long text hash in the per-word rows.
        partial_scores = store(
            partial_scores.dropDuplicates(["key"]).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        rare_words = partial_scores.select("number", inline("rare"))
        word_hash = xxhash64("text").alias("word")
        word_gains = _score_by_join(
            rare_words.select("text").distinct().select(word_hash, "text"), model, store
        )
        scored_words = store(
            join_lookup(
                rare_words.select("number", "n", word_hash),
                word_gains,
                ["word"],
                "inner",
            ).drop("word")
        )
        # Decimal sums are order-independent, which preserves ties between languages.
        total_gain = (
            F.sum((col("n") * col("gain")).cast("decimal(28, 12)"))
            .cast("double")
            .alias("gain")
        )
        rare_scores = (
            _repartition_and_explode_entries(scored_words, "number")
            .groupBy("number", "language")
            .agg(total_gain)
        )
        partial_scores = partial_scores.drop("rare").join(
            rare_scores.groupBy("number").agg(_entries()), "number", "left"
        )
        predict = functools.partial(_predict_from_partial_scores, languages=languages)
        predictions = materialize(
            map_batches(partial_scores, predict, f"key binary, {_PREDICTION_SCHEMA}")
        )
    joined_df = join_lookup(pack(docs, key=key), predictions, ["key"])
    return unpack(joined_df, lang_pred=col("lang_pred"), score=col("score"))


def _score_common_words(
    texts: pa.RecordBatch, common_words: _Features, languages: int
) -> list:
    """Sum the gains of each text's common words by language, and count the occurrences of its rare words."""
    words = LetterWords(pc.utf8_lower(texts["text"]))
    scores = np.zeros((len(words.vocabulary), languages))
    is_rare = ~common_words.add_mean_gains(
        scores, *_feature_hashes(words.vocabulary, _WORD_FEATURE_ORDER)
    )[words.ids]
    text_idx, word_idx, counts = count_pairs(
        sequence_ids(words.offsets)[is_rare], words.ids[is_rare]
    )
    rare_words = pa.StructArray.from_arrays(
        [words.vocabulary.take(word_idx).cast(pa.string()), counts], ["text", "n"]
    )
    totals = pa.FixedSizeListArray.from_arrays(
        _sum_scores_per_text(words, scores).T.ravel(), languages
    )
    return [
        texts["key"],
        np.diff(words.offsets),
        _has_letter(texts["text"]),
        totals,
        to_list_array(text_idx, rare_words, len(words)),
    ]


def _score_by_join(words: DataFrame, model: LanguageModel, store: Store) -> DataFrame:
    """Look up the ``entries`` of each ``word``, backing off to the mean gains of its longest known n-grams.

    Each order runs as a separate step and processes only the words that are still unmatched.
    """
    scored_dfs, words = [], store(words)
    for order in model.orders:
        features_df = map_chunks(
            words,
            functools.partial(_list_features, order=order),
            "word bigint, hash bigint",
        )
        lookup_df = model.stored.table.filter(col("order") == order).drop("order")
        matched_df = join_lookup(features_df, lookup_df, ["hash"], "inner").drop("hash")
        scored_dfs.append(
            store(
                matched_df
                if order == _WORD_FEATURE_ORDER
                else _mean_entries(matched_df)
            )
        )
        if (
            order == model.orders[-1]
            or (
                words := store(words.join(scored_dfs[-1], "word", "left_anti"))
            ).isEmpty()
        ):
            break
    return functools.reduce(DataFrame.unionByName, scored_dfs)


def _mean_entries(ngrams: DataFrame) -> DataFrame:
    sums = _repartition_and_explode_entries(ngrams, "word").groupBy("word", "language")
    sums = sums.agg(
        F.sum("gain").alias("gain"), count_if(col("pos") == 0).alias("grams")
    )
    means = sums.withColumn(
        "gain", col("gain") / F.sum("grams").over(Window.partitionBy("word"))
    )
    return means.groupBy("word").agg(_entries())


def _repartition_and_explode_entries(df: DataFrame, key: str) -> DataFrame:
    """Explode ``entries`` with their ``pos``, repartitioning by ``key`` first to avoid shuffling the exploded rows."""
    return (
        df.repartition(key)
        .select("*", posexplode("entries"))
        .select("*", "col.*")
        .drop("entries", "col")
    )


def _predict_from_partial_scores(
    batches: Batches, languages: Sequence[str]
) -> Iterator[list]:
    for batch in batches:
        totals = (
            batch["totals"].flatten().to_numpy().reshape(-1, len(languages)).T.copy()
        )
        text_idx, language_idx, gains = flatten_struct_lists(batch["entries"])
        totals[language_idx, text_idx] += gains
        yield [
            batch["key"],
            *_predict_languages(
                languages, totals, batch["words"].to_numpy(), batch["has_letter"]
            ),
        ]


def _sum_scores_per_text(words: LetterWords, scores: np.ndarray) -> np.ndarray:
    """Sum the vocabulary scores over each text's words, returning an array of shape (languages, texts)."""
    return np.array(
        [
            reduce_sequences(lang_scores[words.ids], words.offsets)
            for lang_scores in np.ascontiguousarray(scores.T)
        ]
    )


def _predict_languages(
    languages: Sequence[str],
    totals: np.ndarray,
    words: np.ndarray,
    has_letter: pa.Array,
) -> list:
    mean_scores = totals / np.maximum(words, 1)
    confidence = 1 / np.exp(mean_scores - mean_scores.max(axis=0)).sum(axis=0)
    predictions = pa.array(languages).take(mean_scores.argmax(axis=0))
    return [
        pc.if_else(has_letter, predictions, UNDETERMINED),
        pc.if_else(has_letter, confidence, 0.0),
    ]


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _list_features(words: pa.RecordBatch, order: int) -> list:
    word_idx, hashes = _feature_hashes(words["text"], order)
    return [words["word"].take(word_idx), hashes]


def _feature_hashes(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature. For n-grams, words are padded with a space on each side."""
    if order == _WORD_FEATURE_ORDER:
        return np.arange(len(words)), hash_words(words).view(np.int64)
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    starts = window_starts(offsets, order)
    return sequence_ids(offsets)[starts], window_hashes(
        code_points(Texts(padded).content), order
    )[starts].view(np.int64)


def _count_words(texts: pa.RecordBatch) -> list:
    words = LetterWords(pc.utf8_lower(texts["text"]))
    labels = texts["lang"].dictionary_encode()
    label_idx, word_idx, counts = count_pairs(
        labels.indices.to_numpy()[sequence_ids(words.offsets)], words.ids
    )
    return [labels.dictionary.take(label_idx), words.vocabulary.take(word_idx), counts]


def _count_features(batches: Batches, max_order: int) -> Iterator[list]:
    for chunk in text_chunks(batches):
        for order in range(max_order + 1):
            word_idx, hashes = _feature_hashes(chunk["text"], order)
            languages = chunk["lang"].take(word_idx)
            orders = np.full(len(word_idx), order)
            counts = chunk["n"].take(word_idx)
            yield _sum_counts(
                pa.table(
                    {"lang": languages, "order": orders, "hash": hashes, "n": counts}
                )
            )


def _sum_counts(counts: pa.Table) -> list:
    """Sum the last column, ``n``, grouped by all other columns."""
    group_keys = counts.column_names[:-1]
    totals = counts.group_by(group_keys, use_threads=False).aggregate([("n", "sum")])
    return [totals[name].combine_chunks() for name in (*group_keys, "n_sum")]


def _most_frequent(
    df: DataFrame, min_frequency: float, limit: int, tiebreakers: Sequence[str]
) -> DataFrame:
    df = df.filter(col("frequency") >= min_frequency)
    return (
        df.orderBy(desc("frequency"), *tiebreakers).limit(limit)
        if df.count() > limit
        else df
    ).drop("frequency")


def _store_features(
    features_df: DataFrame, min_frequency: float, max_words: int
) -> _StoredFeatures:
    table = materialize(
        features_df.groupBy("order", "hash").agg(
            _entries(), F.max("frequency").alias("frequency")
        )
    )
    common_words = _most_frequent(
        table.filter(col("order") == _WORD_FEATURE_ORDER),
        min_frequency,
        max_words,
        ["hash"],
    )
    return _StoredFeatures(
        table.drop("frequency"),
        _build_features(common_words.select("hash", inline("entries")).toArrow()),
    )


def _entries() -> Column:
    return collect_list(struct("language", "gain")).alias("entries")


def _build_features(entries: pa.Table) -> _Features:
    entries = entries.sort_by("hash")
    return _Features(
        *(entries[name].to_numpy() for name in ("hash", "language", "gain"))
    )
