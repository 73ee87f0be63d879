"""Exact substring deduplication: remove passages that occur earlier in the corpus.

Matching every document against every shard's index would be quadratic in the corpus size.
Instead, each pass does the following:

1. ``anchors`` finds candidate duplicate segments and the earliest segment for each anchor.
2. The earliest segments form the reference shards. Every window in them is a first occurrence.
3. Each remaining segment is matched only against the index of the shard that contains its anchor's
   earliest segment, and the matching windows are removed.

An unmatched window can only duplicate other unmatched windows, so the next pass processes only
those, using the full window as the anchor. This resolves all of them unless hashes collide. Hashes
are therefore only used for routing; the indexes detect duplicates by comparing the actual text.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from martwright.llm.anchors import Anchors
from martwright.llm.arrays import changes, flatten_struct_lists
from martwright.llm.columns import (
    SPANS_TYPE,
    WORD_PATTERN,
    evaluate_once,
    document_keys,
    alias_columns,
    pack,
    unpack,
    remove_spans,
)
from martwright.llm.indexes.automaton import SuffixAutomaton
from martwright.llm.indexes.run_length import RunLengthIndex
from martwright.llm.reference_shards import ReferenceShards
from martwright.llm.runtime import job_steps, map_chunks, make_text_udf
from martwright.llm.texts import Texts, Words
from martwright.sources.scratch import materialize

# Longer texts are split into overlapping pieces to bound the size of derived rows and arrays.
PIECE_SYMBOLS = 1 << 16

_PIECE_KEYS = ["doc", "version", "piece"]
# Split passages after this many window widths so that many can be matched in parallel.
_PASSAGE_WIDTHS = 10
_BYTES_PER_WORD = 5


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = 1 << 20,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared without normalization. Reference shards are
    indexed with suffix automata, and those with at most ``broadcast_bytes`` of text are broadcast.
    Adds the columns ``n_words``, ``n_removed``, ``spans`` (the removed byte ranges) and ``kept_text``.

    Windows are matched against the original input, not the deduplicated output. A null text has no
    words and stays null. Null ids sort last. Rows with the same id are not deduplicated against
    each other.
    """
    shards = ReferenceShards(
        SuffixAutomaton,
        Words,
        window,
        within_documents=False,
        shard_bytes=shard_bytes,
        broadcast_bytes=broadcast_bytes,
    )
    marked_df = _RepeatDetector(shards, _split_by_words, _BYTES_PER_WORD).mark(docs)
    return unpack(
        marked_df,
        n_words=col("symbols"),
        n_removed=col("removed"),
        spans=col("spans"),
        kept_text=remove_spans(col("row.text"), col("spans")),
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or starts at a lower offset in the same
    document, even if the two overlap. Reference shards are indexed with run-length Burrows-Wheeler
    transforms. Adds the columns ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges) and
    ``kept_bytes``, which is binary because a range can end inside a multibyte character.

    Windows are matched against the original input, not the deduplicated output. A null text is treated
    as empty and null ids sort last. Rows with the same id and text count as one document; different
    texts with the same id are ordered by hash.
    """
    shards = ReferenceShards(
        RunLengthIndex, Texts, window, within_documents=True, shard_bytes=shard_bytes
    )
    marked_df = _RepeatDetector(shards, _split_by_bytes, bytes_per_symbol=1).mark(docs)
    kept_bytes = remove_spans(coalesce("row.text", lit("")), col("spans")).cast(
        "binary"
    )
    return unpack(
        marked_df,
        n_bytes=col("symbols"),
        n_removed=col("removed"),
        spans=col("spans"),
        kept_bytes=kept_bytes,
    )


@dataclass(frozen=True)
class _RepeatDetector:
    shards: ReferenceShards
    pieces_of: Callable[[Column, int], Column]
    bytes_per_symbol: int

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return each packed row with its ``symbols`` and ``removed`` counts and the removed ``spans``."""
        pieces_df = docs.select(
            *alias_columns(**document_keys()),
            inline(self.pieces_of(col("text"), self.shards.width)),
        )
        joined_df = pack(docs, **document_keys()).join(
            self._matches(pieces_df), ["doc", "version"], "left"
        )
        coverage_udf = make_text_udf(
            docs.sparkSession,
            self._cover,
            f"symbols bigint, removed bigint, spans {SPANS_TYPE}",
        )
        return joined_df.select(
            "row", coverage_udf("row.text", "matches").alias("covered")
        ).select("row", "covered.*")

    def _matches(self, pieces_df: DataFrame) -> DataFrame:
        """Run passes until every window is resolved, then collect the matched symbol ranges per document."""
        split = self.shards.split
        width = self.shards.width
        matched_dfs = []
        windows_in_piece = greatest(
            floor(octet_length("text") / self.bytes_per_symbol) - width + 1, lit(1)
        )
        with job_steps(pieces_df.sparkSession) as store:
            for pass_index in itertools.count():
                estimated_windows = (
                    pieces_df.agg(F.sum(windows_in_piece)).first()[0] or 0
                )
                if pass_index and not estimated_windows:
                    break
                anchor_length = width if pass_index else (width + 1) // 2
                anchors = Anchors(
                    split,
                    width,
                    anchor_length,
                    self.shards.within_documents,
                    seed=pass_index,
                )
                segments_df = anchors.shared_segments(
                    pieces_df, estimated_windows, store
                )
                ranges_df = store(
                    self.shards.match(store(self._passages(pieces_df, segments_df)))
                )
                matched_dfs.append(ranges_df.filter(col("text").isNull()))
                pieces_df = ranges_df.dropna(subset="text").drop("end")
            matches_by_doc = functools.reduce(
                DataFrame.unionByName, matched_dfs
            ).groupBy("doc", "version")
            return materialize(
                matches_by_doc.agg(
                    collect_list(struct("piece", "end")).alias("matches")
                )
            )

    def _passages(self, pieces_df: DataFrame, segments_df: DataFrame) -> DataFrame:
        """Route each segment by the piece where its anchor first occurs, and extract the passage text."""
        is_reference = (
            col("is_first")
            if self.shards.within_documents
            else col("doc") == col("first_doc")
        )
        segment = struct(
            "start", "windows", "route", is_reference.alias("is_reference")
        )
        routed_df = segments_df.groupBy(*_PIECE_KEYS).agg(
            collect_set(segment).alias("segments")
        )
        schema = "doc bigint, version bigint, piece int, route int, is_reference boolean, text binary"
        return map_chunks(
            pieces_df.dropDuplicates(_PIECE_KEYS).join(routed_df, _PIECE_KEYS),
            self._cut_passages,
            schema,
        )

    def _cut_passages(self, batch: pa.RecordBatch) -> list:
        """Merge adjacent segments with the same route and reference flag so overlapping text is sent only once."""
        texts = self.shards.split(batch["text"])
        width = self.shards.width
        fields = flatten_struct_lists(batch["segments"])
        order = np.lexsort([fields[1], fields[0]])
        row_indices, starts, window_counts, route, is_reference = (
            field[order] for field in fields
        )
        ends = starts + window_counts
        is_passage_start = changes(
            row_indices, route, is_reference, starts // (_PASSAGE_WIDTHS * width)
        )
        is_passage_start[1:] |= starts[1:] != ends[:-1]
        row_indices, starts, ends = (
            row_indices[is_passage_start],
            starts[is_passage_start],
            ends[np.roll(is_passage_start, -1)] + width - 1,
        )
        doc, version, piece = (
            batch[name].to_numpy()[row_indices] for name in _PIECE_KEYS
        )
        text = texts.excerpts(
            texts.offsets[row_indices] + starts, texts.offsets[row_indices] + ends
        )
        return [
            doc,
            version,
            piece + starts,
            route[is_passage_start],
            is_reference[is_passage_start],
            text,
        ]

    def _cover(self, texts: pa.Array, matches: pa.ListArray) -> list:
        symbols = self.shards.split(texts)
        row_indices, starts, ends = flatten_struct_lists(matches)
        return symbols.coverage(
            row_indices,
            symbols.offsets[row_indices] + starts,
            symbols.offsets[row_indices] + ends,
        )


def _split_by_bytes(text: Column, width: int) -> Column:
    return evaluate_once(
        text.cast("binary"),
        lambda content: _split_with_overlap(
            F.length(content),
            width,
            lambda start, length: content.substr(start, length),
        ),
    )


def _split_by_words(text: Column, width: int) -> Column:
    def split_word_array(words: Column) -> Column:
        return _split_with_overlap(
            size(words),
            width,
            lambda start, length: array_join(F.slice(words, start, length), " "),
        )

    single_piece = array(
        struct(lit(0).alias("piece"), text.cast("binary").alias("text"))
    )
    overlapping_pieces = evaluate_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), split_word_array
    )
    return when(octet_length(text) <= 2 * PIECE_SYMBOLS, single_piece).otherwise(
        overlapping_pieces
    )


def _split_with_overlap(
    symbols: Column, width: int, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return overlapping pieces that contain each window exactly once. ``slice_fn`` takes a 1-based start and a length."""
    length = lit(PIECE_SYMBOLS + width - 1)
    starts = when(
        symbols >= width, sequence(lit(0), symbols - width, lit(PIECE_SYMBOLS))
    )
    return transform(
        starts,
        lambda start: struct(
            start.alias("piece"),
            slice_fn(start + 1, length).cast("binary").alias("text"),
        ),
    )
