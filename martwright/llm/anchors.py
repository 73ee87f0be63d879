"""Find candidate duplicate windows of symbols in a corpus, with no false negatives.

A window's anchor is its minimizer: the shorter n-gram inside it with the smallest hash.
Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate.
Adjacent windows usually share an anchor and are grouped into a segment. Only segments are shuffled.

Each task ranks segments in groups of bounded size. A group's earliest segment per anchor is the leader.
Only leaders are compared across groups; the other segments (followers) get the result through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.arrays import (
    changes,
    run_offsets,
    window_hashes,
    window_minima,
    window_runs,
)
from martwright.llm.runtime import Batches, map_batches, text_chunks
from martwright.llm.texts import Texts
from martwright.operators.skew import get_shuffle_partitions
from martwright.sources.scratch import Store

# A segment covers ``windows`` consecutive windows from ``start``, within the document piece at offset ``piece``.
# ``leader`` is the hash of the piece that contains the segment's leader.
_POSITION_COLUMNS = ["doc", "version", "piece", "start"]
_SEGMENT_DTYPE = np.dtype(
    {
        "names": ["anchor", "leader", *_POSITION_COLUMNS, "windows", "state"],
        "formats": ["<i8", "<i4", "<i8", "<i8", "<i4", "<i4", "<i2", "i1"],
    }
)
_SHARED_SEGMENT_SCHEMA = (
    "anchor bigint, leader int, doc bigint, version bigint, piece int, start int, windows int, "
    "is_first boolean, first_doc bigint, route int"
)

# Segment states, based only on the task's own partition of the corpus.
_ALONE, _FIRST_OF_SEVERAL, _NOT_FIRST = range(3)

_SEGMENTS_IN_MEMORY = 500_000
# Hashing makes many passes over its arrays, so keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class Anchors:
    """Minimizers of ``length`` symbols for windows of ``width`` symbols. ``split`` tokenizes texts into symbols."""

    split: type[Texts]
    width: int
    length: int
    within_documents: bool
    seed: int = 0

    def shared_segments(
        self, pieces: DataFrame, num_windows: int, store: Store
    ) -> DataFrame:
        """Return all segments with a repeated anchor, flagging the earliest per anchor as ``is_first``.

        ``first_doc`` and ``route`` hold the earliest segment's document and piece hash. ``pieces`` has
        columns ``doc``, ``version``, ``piece`` and ``text``; ``num_windows`` estimates its total window count.
        Unless ``within_documents`` is set, ``is_first`` requires the anchor to repeat in a later document.
        """
        num_buckets = max(
            get_shuffle_partitions(pieces),
            math.ceil(2 * num_windows / (self._choices + 1) / _SEGMENTS_IN_MEMORY),
        )
        # Sort so that a retried task assigns every segment to the same bucket, regardless of input row order.
        pieces = pieces.sortWithinPartitions("doc", "version", "piece")
        bucketed_df = map_batches(
            pieces,
            lambda batches: self._deal(batches, num_buckets),
            "bucket int, segments binary",
        )
        shared_df = store(
            map_batches(
                bucketed_df.repartitionById(num_buckets, "bucket"),
                self._keep_shared,
                _SHARED_SEGMENT_SCHEMA,
            )
        )

        join_keys = ["anchor", "leader"]
        leader_columns = ["first_doc", "route"]
        is_leader = col("route").isNotNull()
        leaders = shared_df.filter(is_leader)
        followers = shared_df.filter(~is_leader).drop(*leader_columns)
        return leaders.unionByName(
            followers.join(leaders.select(*join_keys, *leader_columns), join_keys)
        ).drop("leader")

    @property
    def _choices(self) -> int:
        return self.width - self.length + 1

    def _deal(self, batches: Batches, num_buckets: int) -> Iterator[list]:
        """Serialize segments by bucket. Leaders are bucketed by anchor; followers are salted to avoid skew."""
        for segments in self._segment_groups(batches):
            segments, first_indices = self._rank(segments)
            segments["leader"] = _piece_hashes(segments)[first_indices]
            bucket_ids = np.where(
                segments["state"] == _NOT_FIRST,
                segments["doc"] ^ segments["version"],
                0,
            )
            bucket_ids = (bucket_ids + (segments["anchor"] >> 8)) % num_buckets
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            bucket_offsets = run_offsets(bucket_ids[order])
            buckets = np.split(segments.take(order), bucket_offsets[1:-1])
            yield [
                bucket_ids[order[bucket_offsets[:-1]]],
                [bucket.tobytes() for bucket in buckets],
            ]

    def _segment_groups(self, batches: Batches) -> Iterator[np.ndarray]:
        buffer, num_segments = [], 0
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            buffer.append(self._segments(chunk))
            num_segments += len(buffer[-1])
            if num_segments >= _SEGMENTS_IN_MEMORY:
                yield np.concatenate(buffer)
                buffer, num_segments = [], 0
        if num_segments:
            yield np.concatenate(buffer)

    def _segments(self, pieces: pa.RecordBatch) -> np.ndarray:
        texts = self.split(pieces["text"])
        hashes = window_hashes(texts.fingerprints(), self.length, self.seed)
        # Pack the position into the low 32 bits of each hash so that ties resolve to the leftmost minimum.
        packed_hashes = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = window_minima(packed_hashes, self._choices)
        piece_indices, starts, ends = window_runs(minimizers, texts.offsets, self.width)

        segments = np.zeros(len(starts), _SEGMENT_DTYPE)
        segments["anchor"] = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)
        for name in ("doc", "version", "piece"):
            segments[name] = pieces[name].to_numpy()[piece_indices]
        segments["start"], segments["windows"] = (
            starts - texts.offsets[piece_indices],
            ends - starts,
        )
        return segments

    def _keep_shared(self, batches: Batches) -> Iterator[list]:
        content = b"".join(Texts(batch["segments"]).content for batch in batches)
        segments = np.frombuffer(content, _SEGMENT_DTYPE)
        is_follower = segments["state"] == _NOT_FIRST
        ranked, first_indices = self._rank(segments.compress(~is_follower))
        is_repeated = ranked["state"][first_indices] == _FIRST_OF_SEVERAL
        leaders = ranked.compress(is_repeated)
        followers = segments.compress(is_follower)
        first_indices = first_indices[is_repeated]
        yield [
            *_segments_to_columns(leaders),
            ranked["doc"][first_indices],
            ranked["leader"][first_indices],
        ]
        yield [
            *_segments_to_columns(followers),
            pa.nulls(len(followers)),
            pa.nulls(len(followers)),
        ]

    def _rank(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set the state of segments that share an anchor, deduplicating those from duplicate input rows.

        Return the segments and, for each, the index of the earliest returned segment with the same anchor.
        """
        order = np.argsort(segments["anchor"])
        is_new_anchor = changes(segments["anchor"][order])
        is_singleton = np.empty(len(segments), bool)
        is_singleton[order] = is_new_anchor & np.roll(is_new_anchor, -1)

        shared = segments.compress(~is_singleton)
        shared = shared.take(
            np.lexsort(
                [shared[name] for name in reversed(["anchor", *_POSITION_COLUMNS])]
            )
        )
        distinct_indices = np.flatnonzero(
            changes(*(shared[name] for name in ("anchor", *_POSITION_COLUMNS)))
        )
        # Followers from an earlier ranking are excluded here, so keep _FIRST_OF_SEVERAL if any copy of the leader has it.
        is_repeated = np.logical_or.reduceat(
            shared["state"] == _FIRST_OF_SEVERAL, distinct_indices
        )
        shared = shared.take(distinct_indices)
        is_first = changes(shared["anchor"])
        first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        is_later = (
            ~is_first
            if self.within_documents
            else shared["doc"] != shared["doc"][first_indices]
        )
        shared["state"][first_indices[is_later | is_repeated]] = _FIRST_OF_SEVERAL
        shared["state"][~is_first] = _NOT_FIRST
        singletons = segments.compress(is_singleton)
        return np.concatenate([singletons, shared]), np.concatenate(
            [np.arange(len(singletons)), first_indices + len(singletons)]
        )


def _piece_hashes(segments: np.ndarray) -> np.ndarray:
    hashes = window_hashes(
        (segments["doc"] ^ segments["version"]) + segments["piece"], 1
    )
    return (hashes >> np.uint64(32)).astype(np.int32)


def _segments_to_columns(segments: np.ndarray) -> list[np.ndarray]:
    fields = [
        segments[name].copy()
        for name in ("anchor", "leader", *_POSITION_COLUMNS, "windows")
    ]
    return [*fields, segments["state"] == _FIRST_OF_SEVERAL]
