"""Match passages against sharded indexes of reference text.

Each passage has a location (``doc``, ``version``, ``piece``), a ``text`` and a shard key (``route``).
Passages marked ``is_reference`` are indexed. The rest are queries, each matched against its shard's index.
"""

from __future__ import annotations

import itertools
import math
import operator
import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    when,
)

from martwright.llm.arrays import changes, concat_ranges, window_runs
from martwright.llm.indexes.automaton import SuffixAutomaton
from martwright.llm.indexes.run_length import RunLengthIndex
from martwright.llm.runtime import Batches, map_batches, sorted_runs, text_chunks
from martwright.llm.texts import Texts
from martwright.operators.skew import get_shuffle_partitions

Index = RunLengthIndex | SuffixAutomaton

# Matched spans have null text. Unmatched spans keep their text so that the next pass can check them.
_PASSAGE_SCHEMA = "doc bigint, version bigint, piece int, end int, text binary"

# Index lookups are vectorized across texts, so a chunk needs thousands of texts to amortize each step.
_STREAMED_BYTES = 4 << 20


@dataclass(frozen=True)
class ReferenceShards:
    """Indexes of about ``shard_bytes`` of text each, searched for windows of ``width`` symbols.

    ``within_documents`` controls whether a window can match an earlier one in the same document.

    Indexes for the hottest shards, up to ``broadcast_bytes`` of reference text in total, are built
    once and broadcast so that their query passages need no shuffle. All other shards are shuffled
    to the same tasks as their query passages and indexed there.
    """

    index: type[Index]
    split: type[Texts]
    width: int
    within_documents: bool
    shard_bytes: int
    broadcast_bytes: int = 0

    def match(self, passages: DataFrame) -> DataFrame:
        """Split each query passage into maximal spans of matched and unmatched windows."""
        size = octet_length("text")
        is_reference = col("is_reference")
        size_aggs = [
            F.sum(when(condition, size).otherwise(0))
            for condition in (is_reference, ~is_reference)
        ]
        reference_bytes, query_bytes = (
            total or 1 for total in passages.agg(*size_aggs).first()
        )
        n_tasks = get_shuffle_partitions(passages)
        passages = passages.withColumn(
            "shard",
            pmod("route", math.ceil(reference_bytes / self.shard_bytes)).cast("int"),
        )

        # At most ``n_tasks`` shards can each exceed one task's share of the query bytes.
        loads = passages.groupBy("shard").agg(
            size_aggs[0].alias("indexed"), size_aggs[1].alias("streamed")
        )
        hot_shards = loads.orderBy(desc("streamed"), "shard").limit(n_tasks).collect()
        cumulative_bytes = itertools.accumulate(load.indexed for load in hot_shards)
        broadcast_shards = [
            load.shard
            for load, total in zip(hot_shards, cumulative_bytes, strict=True)
            if total <= self.broadcast_bytes
        ]
        salt_counts = {
            load.shard: math.ceil(load.streamed * n_tasks / query_bytes)
            for load in hot_shards
        }

        shuffled_spans = self._match_dealt(
            passages.filter(~col("shard").isin(broadcast_shards)), salt_counts, n_tasks
        )
        if not broadcast_shards:
            return shuffled_spans
        return shuffled_spans.unionByName(
            self._match_broadcast(passages.filter(col("shard").isin(broadcast_shards)))
        )

    def _match_broadcast(self, passages: DataFrame) -> DataFrame:
        def build_indexes(batches: Batches) -> Iterator[list]:
            for shard, runs in _group_by_shard(batches):
                yield [[shard], [pickle.dumps(self._build(list(runs)))]]

        reference = passages.filter("is_reference").repartition(
            get_shuffle_partitions(passages), "shard"
        )
        serialized_indexes = map_batches(
            reference.sortWithinPartitions("shard"),
            build_indexes,
            "shard int, index binary",
        )
        indexes = passages.sparkSession.sparkContext.broadcast(
            {
                shard: pickle.loads(index)
                for shard, index in serialized_indexes.collect()
            }
        )

        def match_batches(batches: Batches) -> Iterator[list]:
            for shard, run in sorted_runs(
                (batch.sort_by("shard") for batch in batches), "shard"
            ):
                yield from self._stream(indexes.value[shard], run)

        return map_batches(
            passages.filter(~col("is_reference")), match_batches, _PASSAGE_SCHEMA
        )

    def _match_dealt(
        self, passages: DataFrame, salt_counts: Mapping[int, int], n_tasks: int
    ) -> DataFrame:
        """Match via a shuffle, salting hot shards by load and replicating their reference passages to each salt."""
        shard = col("shard")

        def lookup_by_shard(values: list[int]) -> Column:
            shard_map = map_from_arrays(
                lit(list(salt_counts)).cast("array<int>"),
                lit(values).cast("array<int>"),
            )
            return when(shard.isin(list(salt_counts)), shard_map[shard])

        *task_offsets, _ = itertools.accumulate(salt_counts.values(), initial=0)
        n_salts = greatest(lookup_by_shard(list(salt_counts.values())), lit(1))
        query_salt = array(pmod(F.hash("doc", "version", "piece"), n_salts))
        salt = explode(
            when(col("is_reference"), sequence(lit(0), n_salts - 1)).otherwise(
                query_salt
            )
        )
        task = pmod(
            coalesce(lookup_by_shard(task_offsets), shard) + col("part"), n_tasks
        ).cast("int")
        salted = (
            passages.withColumn("part", salt)
            .withColumn("task", task)
            .repartitionById(n_tasks, "task")
        )

        def build_and_match(batches: Batches) -> Iterator[list]:
            for _, runs in _group_by_shard(batches):
                reference_batches, index = [], None
                for run in runs:
                    n_references = run["is_reference"].true_count
                    if index is None:
                        reference_batches.append(run[:n_references])
                    if n_references < len(run):
                        index = index or self._build(reference_batches)
                        yield from self._stream(index, run[n_references:])

        return map_batches(
            salted.sortWithinPartitions("shard", desc("is_reference")),
            build_and_match,
            _PASSAGE_SCHEMA,
        )

    def _build(self, reference_batches: list[pa.RecordBatch]) -> Index:
        return self.index(
            self.split(pa.Table.from_batches(reference_batches)["text"].unique())
        )

    def _stream(self, index: Index, passages: pa.RecordBatch) -> Iterator[list]:
        """Yield ``_PASSAGE_SCHEMA`` batches with one row per run of consecutive matched or unmatched windows."""
        for chunk in text_chunks([passages], _STREAMED_BYTES):
            texts = self.split(chunk["text"])
            is_match = index.matched_windows(texts, self.width)
            self._settle_copies(is_match, chunk, texts)
            passage_idx, starts, ends = window_runs(is_match, texts.offsets, self.width)
            ends = ends + self.width - 1
            doc, version, position = _locate_offsets(
                chunk, passage_idx, starts - texts.offsets[passage_idx]
            )
            text = pa.array(
                texts.excerpts(starts, ends), pa.binary(), mask=is_match[starts]
            )
            yield [doc, version, position, position + ends - starts, text]

    def _settle_copies(
        self, is_match: np.ndarray, passages: pa.RecordBatch, texts: Texts
    ) -> None:
        """Deduplicate unmatched spans by text, marking all but the earliest as matched in ``is_match``.

        Periodic text would otherwise send one span per period into the next pass.
        """
        runs = window_runs(is_match, texts.offsets, self.width)
        passage_idx, starts, ends = (column[~is_match[runs[1]]] for column in runs)
        encoded_text = pa.array(
            texts.excerpts(starts, ends + self.width - 1), pa.large_binary()
        ).dictionary_encode()
        locations = _locate_offsets(
            passages, passage_idx, starts - texts.offsets[passage_idx]
        )
        keys = [
            encoded_text.indices.to_numpy(),
            *(locations if self.within_documents else locations[:1]),
        ]
        order = np.lexsort(keys[::-1])
        dense_rank = np.cumsum(changes(*(key[order] for key in keys)))
        duplicates = order[
            dense_rank > np.maximum.accumulate(dense_rank * changes(keys[0][order]))
        ]
        is_match[concat_ranges(starts[duplicates], ends[duplicates])] = True


def _locate_offsets(
    passages: pa.RecordBatch, passage_idx: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert passage-relative offsets to their document, version and position within the document."""
    doc, version, passage_start = (
        passages[name].to_numpy()[passage_idx] for name in ("doc", "version", "piece")
    )
    return [doc, version, passage_start + offsets]


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, Batches]]:
    for shard, runs in itertools.groupby(
        sorted_runs(batches, "shard"), operator.itemgetter(0)
    ):
        yield shard, (run for _, run in runs)
