"""Text statistics over the ``documents`` table in a data directory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.rules import expand_rows
from martwright.plans.words.counting import word_count
from martwright.sources.datasets import load
from martwright.sources.schemas import INT, TEXT, schema_of


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in all documents, excluding English stop words."""
    return word_count(load(spark, data_dir, "documents"), "text")


def document_lines_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into numbered, non-empty lines with token counts, using a Python rule."""

    def split_lines(text: str) -> Iterator[tuple[int, str, int]]:
        for line_no, line in enumerate(text.split("\n"), start=1):
            if line:
                tokens = line.split(" ")
                yield line_no, line, len(tokens) - tokens.count("")

    output_schema = schema_of(line_no=INT, line=TEXT, tokens=INT)
    return expand_rows(
        load(spark, data_dir, "documents"), "text", split_lines, output_schema
    )
