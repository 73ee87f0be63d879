"""Detect and remove benchmark contamination in a training corpus.

Each task processes its documents one shard at a time, builds a word-level FM-index over the shard and
searches it for all benchmark phrases. The corpus is never shuffled, and only the phrases are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    octet_length,
    sort_array,
    struct,
)

from martwright.llm.arrays import (
    to_list_array,
    count_pairs,
    flatten_struct_lists,
    sequence_ids_at,
    concat_ranges,
    window_ids,
)
from martwright.llm.columns import SPANS_TYPE, pack, unpack, remove_spans
from martwright.llm.indexes.fm_index import FMIndex
from martwright.llm.runtime import CHUNK_BYTES, make_text_udf
from martwright.llm.texts import AlphanumericWords, lookup_vocabulary_indices
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.sources.scratch import materialize

WINDOW_WORDS = 10

_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, items array<string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with a ``benchmark`` item (``item_id``, ``text``).

    Shorter items must match in full. A word is a run of ASCII letters, ASCII digits and non-ASCII
    characters. Matching is case-insensitive for A to Z only. The following columns are added:

    ``n_words``, ``n_hit``  the total and matched word counts
    ``spans``               the byte ranges of matched words, with overlapping or adjacent ranges merged
    ``items``               the distinct ids of matched items, as sorted strings
    ``contaminated``        whether any word matched

    Rows are evaluated independently, regardless of id. Null document or item text is treated as empty.
    Items with a null id still match but are omitted from ``items``. The benchmark is broadcast in blocks
    of about ``block_bytes``, and each block requires one pass over the corpus.
    """
    spark = docs.sparkSession
    empty_matches = struct(
        array().cast(SPANS_TYPE).alias("spans"),
        array().cast("array<string>").alias("items"),
    )
    marked_df = pack(docs, found=empty_matches)
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        # Materialize the previous pass so executors do not hold every block's phrases at once.
        marked_df = materialize(marked_df) if block_idx else marked_df
        marked_df = _search(
            marked_df,
            spark.sparkContext.broadcast(_Phrases.of(items, window)),
            shard_bytes,
        )
    match_columns = {
        name: col("found")[name] for name in ("n_words", "n_hit", "spans", "items")
    }
    return unpack(marked_df, **match_columns, contaminated=match_columns["n_hit"] > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination`` and return the rest unchanged."""
    marked_df = mark_contamination(pack(docs, text=col("text")), benchmark, window)
    return unpack(marked_df.filter(~col("contaminated")))


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans matched by ``mark_contamination`` from each text, keeping all rows."""
    marked_df = mark_contamination(pack(docs, text=col("text")), benchmark, window)
    cleaned_row = col("row").withField("text", remove_spans(col("text"), col("spans")))
    return unpack(marked_df.withColumn("row", cleaned_row))


@dataclass(frozen=True)
class _Phrases:
    """Distinct benchmark phrases ``words[start:end]``, with an inverted index to the items containing each."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item_ids: pa.Array
    holders: np.ndarray
    holder_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = AlphanumericWords(pc.ascii_lower(items["text"].combine_chunks()))
        symbols, starts, item_idx = words.padded_windows(words.ids + 1, window)
        _, first_idx, phrase_idx = np.unique(
            window_ids(symbols, window)[starts], return_index=True, return_inverse=True
        )
        ends = starts + np.minimum(np.diff(words.offsets)[item_idx], window)
        phrase_idx, postings, _ = count_pairs(phrase_idx, item_idx)
        posting_offsets = np.searchsorted(phrase_idx, np.arange(len(first_idx) + 1))
        item_ids = items["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            symbols - 1,
            starts[first_idx],
            ends[first_idx],
            item_ids,
            postings,
            posting_offsets,
        )

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> list:
        """Index and search one shard. Return the ``_MATCH_SCHEMA`` fields, merging in spans from previous blocks."""
        words = AlphanumericWords(pc.ascii_lower(texts))
        shard_word_ids = lookup_vocabulary_indices(self.vocabulary, words.vocabulary)[
            self.words
        ]
        phrase_idx, starts = FMIndex(words.ids, words.offsets).find(
            shard_word_ids, self.starts, self.ends
        )
        text_idx = sequence_ids_at(words.offsets, starts)
        matches = text_idx, starts, starts + (self.ends - self.starts)[phrase_idx]

        previous_text_idx, *bounds = flatten_struct_lists(previous_spans)
        bounds = (
            np.searchsorted(words.starts, words.byte_offsets[previous_text_idx] + bound)
            for bound in bounds
        )
        spans = map(
            np.concatenate, zip(matches, (previous_text_idx, *bounds), strict=True)
        )
        return [
            *words.coverage(*spans),
            self._items_per_text(text_idx, phrase_idx, len(texts)),
        ]

    def _items_per_text(
        self, text_idx: np.ndarray, phrase_idx: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        text_idx, phrase_idx, _ = count_pairs(text_idx, phrase_idx)
        starts = self.holder_offsets[phrase_idx]
        ends = self.holder_offsets[phrase_idx + 1]
        text_idx, item_idx, _ = count_pairs(
            np.repeat(text_idx, ends - starts),
            self.holders[concat_ranges(starts, ends)],
        )
        return to_list_array(text_idx, self.item_ids.take(item_idx), num_texts)


def _search(marked_df: DataFrame, phrases: Broadcast, shard_bytes: int) -> DataFrame:
    search_udf = make_text_udf(
        marked_df.sparkSession,
        lambda *shard: phrases.value.search(*shard),
        _MATCH_SCHEMA,
        shard_bytes,
    )
    matches_df = marked_df.withColumn(
        "new", search_udf(col("row.text"), col("found.spans"))
    )
    items = sort_array(array_compact(array_union("found.items", "new.items")))
    return matches_df.select("row", col("new").withField("items", items).alias("found"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    offsets_df = materialize(
        with_partitioned_running_totals(
            items_df, [], ["item_id", "text"], {"end": item_bytes}
        )
    )
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.filter(
            col("end").between(start + 1, start + block_bytes)
        ).toArrow()
