"""Queries that run the corpus operators on a directory of tables and return one summary row per document.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    log,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from martwright.llm.columns import alias_columns
from martwright.llm.decontamination import mark_contamination
from martwright.llm.language import identify_languages, train_language_model
from martwright.llm.mixing import cyclic_weights, plan_mix
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.quality import score_quality, train_quality_model
from martwright.llm.repeats import remove_repeated_bytes, remove_repeated_words
from martwright.llm.sharding import assign_shards, stored_size
from martwright.llm.shingles import Similarity
from martwright.llm.token_shards import write_token_shards
from martwright.llm.tokenizing import Encoding
from martwright.sources.datasets import table_path
from martwright.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def word_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the word-level BPE encoding in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), with end token id 1."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoding(os.path.join(base_dir, "word_bpe_49k.json"), end_id=1, by_word=True)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and the benchmark items matched."""
    marked = mark_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_cols = alias_columns(
        n_items=size("items").cast("bigint"),
        items_sha256=sha2(array_join("items", ","), 256),
    )
    return marked.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def document_languages(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold and rows with null ids from training."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % folds
    predicted = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(fold != 0))
    )
    return predicted.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the heuristic rules and a quality model trained on the labelled documents."""
    docs = _texts(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's location and token id checksum."""
    return write_token_shards(
        _texts(spark, data_dir), create_scratch_dir(spark), word_encoding(tokenizer_dir)
    ).checksums()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte window that occurred earlier and return per-document removal statistics."""
    deduplicated = remove_repeated_bytes(_texts(spark, data_dir))
    summary_cols = alias_columns(
        n_spans=size("spans").cast("bigint"), kept_sha256=sha2("kept_bytes", 256)
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word 13-gram found in an earlier document and return per-document removal statistics."""
    deduplicated = remove_repeated_words(_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        _texts(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by language, source and length."""
    text = coalesce("text", lit(""))
    text_stats = alias_columns(
        size=stored_size(text), text_crc32=crc32(text), text_hash=xxhash64(text)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", *text_stats
    )
    dimensions = [col("lang"), col("source"), log("size")]
    sharded = assign_shards(
        docs, dimensions, shards, size=col("size"), group=col("text_hash")
    )
    balance_metric, grown_shard = alias_columns(
        law=lit("bytes"), grown_shard=lit(None).cast("int")
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
