"""Word counts with stop word removal."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lower, split, when

from martwright.functions.text import replace_all, strip_whitespace

# The widely used list of 179 English stop words and contraction stems, plus a standalone em dash.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself yourselves
    he him his himself she she's her hers herself it it's its itself they them their theirs themselves
    what which who whom this that that'll these those am is are was were be been being have has had
    having do does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on off over
    under again further then once here there when where why how all any both each few more most other
    some such no nor not only own same so than too very s t can will just don don't should should've
    now d ll m o re ve y ain aren aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn
    hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn
    shouldn't wasn wasn't weren weren't won won't wouldn wouldn't —
    """.split())


def word_count(
    df: DataFrame, column: str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Count the lowercased words in a text column, ordered by descending frequency.

    Text is tokenized on spaces and line breaks, so punctuation stays attached. Raw tokens are
    pre-aggregated so that only distinct tokens need to be stripped and lowercased.
    """
    # Splitting on a single literal character bypasses the regex engine.
    tokens = split(replace_all(col(column), {"\n": " ", "\r": " "}), " ")
    token_counts = df.select(explode(tokens).alias("token")).groupBy("token").count()
    words = token_counts.select(
        lower(strip_whitespace(col("token"))).alias("word"), "count"
    )
    is_counted = ~col("word").isin("", *(word.lower() for word in stop_words))
    # Use a conditional sum: predicate pushdown would make a filter on the word normalize every raw token.
    return (
        words.groupBy("word")
        .agg(F.sum(when(is_counted, col("count"))).alias("occurrences"))
        .filter(col("occurrences").isNotNull())
        .orderBy(desc("occurrences"), "word")
    )


def count_words_in_files(
    spark: SparkSession, path: str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Count the words in a UTF-8 text file or a directory of such files."""
    return word_count(spark.read.text(path), "value", stop_words)
