"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous stage, and all but the last preserve the input schema.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.mixing import cyclic_weights, mix_sources
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality import drop_low_quality_documents, train_quality_model
from martwright.llm.queries import SOURCE_WEIGHTS, read_table, word_encoding
from martwright.llm.token_shards import write_token_shards
from martwright.sources.scratch import materialize, create_scratch_dir, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those rejected by the quality rules or a tree model trained on ``labels``."""
    return drop_low_quality_documents(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times, cycling weights 1, 2 and 3 across sources (including null)."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards; return each row's id, offset, length and checksum."""
    return write_token_shards(
        docs, output_dir or create_scratch_dir(spark), word_encoding()
    ).checksums()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet, and return the final result.

    Token shards are written to ``output_dir``, which defaults to a scratch directory kept until the application exits.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as store:
        for _, stage in preprocessing_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir, output_dir))
