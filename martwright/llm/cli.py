"""Apply one corpus operator to a Parquet table, and write the result to a new folder."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.llm import decontamination, language, quality, repeats, sharding
from martwright.llm.mixing import mix_sources
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.revisits import resolve_revisits
from martwright.llm.shingles import Similarity
from martwright.llm.token_shards import write_token_shards
from martwright.llm.tokenizing import Encoding
from martwright.llm.warc import read_warc
from martwright.session import get_session
from martwright.sources.scratch import materialize


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    spark = spark or get_session(args.master)
    input_df = (
        materialize(read_warc(spark, args.input))
        if args.command is _revisits
        else spark.read.parquet(args.input)
    )
    if (result := args.command(input_df, args)) is not None:
        result.write.parquet(args.output)


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop low-quality documents using rules and boosted trees trained on labelled documents."""
    model = quality.train_quality_model(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    return quality.drop_low_quality_documents(docs, model, args.min_score)


def _languages(docs: DataFrame, _: Namespace) -> DataFrame:
    """Identify each document's language using a model trained on documents with a lang label."""
    return language.identify_languages(docs, language.train_language_model(docs))


def _near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(args.shingle_words, args.threshold))


def _repeated_words(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a deduplicated copy of each text, removing word sequences found in an earlier document."""
    return repeats.remove_repeated_words(docs, args.window)


def _repeated_bytes(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a deduplicated copy of each text, removing byte sequences found earlier in the corpus."""
    return repeats.remove_repeated_bytes(docs, args.window)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain benchmark passages, or remove only those passages with --cut."""
    decontaminate = (
        decontamination.cut_contamination
        if args.cut
        else decontamination.drop_contaminated
    )
    return decontaminate(docs, docs.sparkSession.read.parquet(args.benchmark))


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Upsample and downsample documents to match a table of target source weights."""
    weights = docs.sparkSession.read.parquet(args.weights)
    return mix_sources(
        docs, weights, share=args.share, max_copies=args.max_copies, seed=args.seed
    )


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write equal-sized shards that co-locate documents with similar metadata."""
    sharded_df = sharding.assign_shards(
        docs, [col(name) for name in args.by], target_bytes=args.megabytes << 20
    )
    sharding.write_shards(sharded_df, args.output)


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token IDs as searchable shards."""
    write_token_shards(
        docs, args.output, Encoding(args.tokenizer, args.end_id, args.by_word)
    )


def _revisits(records: DataFrame, _: Namespace) -> DataFrame:
    """Resolve the content of not-modified revisit records in a directory of WARC files."""
    return resolve_revisits(records)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m martwright.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required: str, **defaults: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option in required:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default {value}"
            )
        return subparser

    add_command("quality", _quality, "labels", min_score=0.5)
    add_command("languages", _languages)
    add_command(
        "near-duplicates",
        _near_duplicates,
        shingle_words=Similarity.shingle_words,
        threshold=Similarity.threshold,
    )
    add_command("repeated-words", _repeated_words, window=13)
    add_command("repeated-bytes", _repeated_bytes, window=100)
    add_command("decontaminate", _decontaminate, "benchmark").add_argument(
        "--cut", action="store_true"
    )
    add_command("mix", _mix, "weights", share=1.0, max_copies=3, seed=0)
    add_command("shard", _shard, megabytes=256).add_argument(
        "--by", nargs="+", required=True, metavar="COLUMN"
    )
    tokenize_parser = add_command("tokenize", _tokenize, "tokenizer")
    tokenize_parser.add_argument("--end-id", type=int, required=True)
    tokenize_parser.add_argument(
        "--by-word",
        action="store_true",
        help="faster, for a tokenizer that drops white space",
    )
    add_command("revisits", _revisits)
    return parser
