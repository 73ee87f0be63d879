"""Cluster near-duplicates with circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Candidate pairs are never materialized, because one cluster may cover a large part of the corpus:

1. Documents with the same shingle set are collapsed into one node.
2. Each LSH bucket is labelled with its minimum node id, and buckets with the same label form a cell.
   Any two nodes that share a bucket share a cell, but each node belongs to only a few cells.
3. Each task verifies one size-bounded block of a cell using the full shingle sets, and returns only
   the edges needed to span the components it finds.
4. Blocks of the same cell are then compared with each other, but only where that could still merge
   two components. This is the only step that can scale superlinearly, and only with the number of
   texts that are similar to a large cluster without being connected to it.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.functions.numeric import divide_truncated
from martwright.llm.columns import document_keys, alias_columns, pack, unpack
from martwright.llm.components import connected_components, relabel
from martwright.llm.runtime import (
    Batches,
    job_steps,
    map_batches,
    map_chunks,
    sorted_runs,
    make_text_udf,
)
from martwright.llm.shingles import Similarity
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.operators.skew import join_lookup, get_shuffle_partitions
from martwright.sources.scratch import Store, materialize

BLOCK_SHINGLES = 1 << 19

_DOCUMENT_KEYS = ["doc", "version"]
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"
_MAX_NODES_PER_BLOCK = 1024
# Long, repetitive texts have few distinct shingles but still use memory, so count at least one per this many bytes.
_BYTES_PER_SHINGLE = 8


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    Null texts and texts without words never match. Null ids sort last. Matching uses only the text,
    so duplicate rows all get the same result.
    """
    clustered = _cluster_documents(docs, similarity, block_shingles)
    min_id = col("keeper.doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        *alias_columns(component_id=min_id, kept=min_id.eqNullSafe(col("doc_id"))),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the row with the minimum id, unchanged, from each cluster found by ``group_near_duplicates``.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    canonical_keys = (
        _cluster_documents(docs, similarity, block_shingles)
        .select("keeper.doc", "keeper.version")
        .distinct()
    )
    rows = pack(docs, **document_keys()).withColumn(
        "others", to_json(col("row").dropFields("text"))
    )
    rows = rows.groupBy(*_DOCUMENT_KEYS).agg(min_by("row", "others").alias("row"))
    return unpack(rows.join(canonical_keys, _DOCUMENT_KEYS, "left_semi"))


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the keys of its cluster's canonical document (``keeper``)."""
    sketch_udf = make_text_udf(docs.sparkSession, similarity.sketch, _SKETCH_SCHEMA)
    doc_metadata = struct(
        *alias_columns(**document_keys(), n_bytes=octet_length("text")), "doc_id"
    )
    with job_steps(docs.sparkSession) as store:
        sketches = store(
            docs.select(
                *alias_columns(itself=doc_metadata, sketch=sketch_udf("text"))
            ).select("itself", "sketch.*")
        )
        shingle_sets = sketches.filter(col("n_shingles") > 0).groupBy(
            "digest", "n_shingles"
        )
        shingle_sets = shingle_sets.agg(
            F.min("itself").alias("first"), first("buckets").alias("buckets")
        )
        nodes = store(shingle_sets.withColumn("node", monotonically_increasing_id()))

        members = store(_cell_members(nodes))
        candidates = nodes.join(members.select("node").distinct(), "node").select(
            "node", "n_shingles", "first.*"
        )
        texts = docs.select(*alias_columns(**document_keys()), "text").join(
            candidates, _DOCUMENT_KEYS
        )
        texts = store(
            texts.select("node", "n_shingles", "text").dropDuplicates(["node"])
        )

        labelled = nodes.select("digest", "first", col("node").alias("component"))
        for components in _CandidateVerifier(
            texts, similarity, block_shingles, store
        ).components(members):
            labelled = relabel(labelled, "component", components)
        labelled = store(labelled)
        canonical_docs = labelled.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        canonical_docs = store(
            join_lookup(labelled, canonical_docs, ["component"]).select(
                "digest", "keeper"
            )
        )
        rows = join_lookup(sketches.drop("buckets"), canonical_docs, ["digest"])
        return materialize(
            rows.select(
                "itself.doc_id",
                "n_shingles",
                coalesce("keeper", "itself").alias("keeper"),
            )
        )


def _cell_members(nodes: DataFrame) -> DataFrame:
    banded = nodes.select(
        "node", "n_shingles", "first.n_bytes", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("cell"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return (
        join_lookup(banded, shared_buckets, ["bucket"], "inner")
        .select("cell", "node", "n_shingles", "n_bytes")
        .distinct()
    )


class _CandidateVerifier:
    """Verifies candidate matches within each cell. ``texts`` has each member's ``node``, shingle count and text."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: Similarity,
        block_shingles: int,
        store: Store,
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._store = store

    def components(self, members: DataFrame) -> list[DataFrame]:
        """Return one or two label mappings that, applied in order, map each node to its component."""
        blocked = self._in_blocks(members.withColumn("component", col("node")))
        # Add the cell's minimum node to each of its blocks so that a cluster of duplicates connects in one pass.
        anchor_nodes = blocked.select(
            "cell", "block", *alias_columns(node=col("cell"), component=col("cell"))
        )
        tiles = blocked.select(anchor_nodes.columns).union(anchor_nodes).distinct()
        block_components = self._connect(
            tiles.withColumn("tile", xxhash64("cell", "block"))
        )

        multi_block_cells = blocked.filter(col("block") > 0).select("cell").distinct()
        if multi_block_cells.isEmpty():
            return [block_components]
        members = self._linkable(
            self._store(join_lookup(members, multi_block_cells, ["cell"], "inner"))
        )
        blocked = self._in_blocks(
            relabel(
                members.withColumn("component", col("node")),
                "component",
                block_components,
            )
        )
        return [
            block_components,
            self._connect(
                blocked.join(_assign_candidate_tiles(blocked), ["cell", "block"])
            ),
        ]

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Split each cell, ordered by component, into blocks with a bounded number of nodes, shingles and bytes."""
        capacity = self._block_shingles
        byte_weight = divide_truncated(col("n_bytes"), _BYTES_PER_SHINGLE)
        weight = least(
            greatest("n_shingles", byte_weight, lit(capacity // _MAX_NODES_PER_BLOCK)),
            lit(capacity),
        )
        running_totals = with_partitioned_running_totals(
            members, ["cell"], ["component", "node"], {"so_far": weight}, self._store
        )
        block = divide_truncated(col("so_far") - weight, capacity)
        return self._store(
            running_totals.select("cell", block.alias("block"), "node", "component")
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune nodes with too many unshared shingles to reach the threshold, such as those sharing only a footer."""
        similarity = self._similarity

        def explode_shingles(chunk: pa.RecordBatch) -> list:
            shingle_sets = similarity.hashed_sets(chunk["text"])
            return [
                np.repeat(chunk["node"].to_numpy(), list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            ]

        texts = self._texts.join(members.select("node").distinct(), "node")
        shingle_counts = map_chunks(
            texts, explode_shingles, "node bigint, shingle bigint"
        ).groupBy("shingle")
        shingle_counts = shingle_counts.agg(
            F.min("node").alias("node"), count("*").alias("holders")
        )
        unshared_counts = (
            shingle_counts.filter("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("own"))
        )
        numerator, denominator = similarity.ratio
        n_shared = col("n_shingles") - coalesce("own", lit(0))
        return self._store(
            members.join(unshared_counts, "node", "left").filter(
                denominator * n_shared >= numerator * col("n_shingles")
            )
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Compare the nodes in each ``tile`` pairwise and merge the components of those that match."""
        similarity = self._similarity

        def verify_tiles(batches: Batches) -> Iterator[list]:
            runs = itertools.groupby(
                sorted_runs(batches, "tile"), operator.itemgetter(0)
            )
            edges = (
                _spanning_edges(
                    pa.concat_batches([batch for _, batch in tile]), similarity
                )
                for _, tile in runs
            )
            for edge_batch in itertools.batched(edges, 1000):
                yield list(np.concatenate(edge_batch, axis=1))

        tile_texts = tiles.select("tile", "node", "component").join(
            self._texts.drop("n_shingles"), "node"
        )
        tile_texts = tile_texts.repartition(
            get_shuffle_partitions(tiles), "tile"
        ).sortWithinPartitions("tile")
        return connected_components(
            self._store(map_batches(tile_texts, verify_tiles, "a bigint, b bigint")),
            self._store,
        )


def _assign_candidate_tiles(blocked: DataFrame) -> DataFrame:
    """Assign each block one ``tile`` per block in its cell with which it could merge different components."""
    blocks = blocked.groupBy("cell", "block").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    last_in_cell = F.max("block").over(Window.partitionBy("cell"))
    last_with_same_range = F.max("block").over(
        Window.partitionBy("cell", "low", "high")
    )
    first_candidate = when(
        col("low") == col("high"), last_with_same_range + 1
    ).otherwise(col("block"))
    blocks = blocks.withColumns(
        {"first": first_candidate, "last": last_in_cell}
    ).filter(col("first") <= col("last"))
    pairs = blocks.select(
        "cell", "block", explode(sequence("first", "last")).alias("partner")
    )
    tile_block = explode(array_distinct(array("block", "partner")))
    return pairs.select(
        "cell",
        xxhash64("cell", "block", "partner").alias("tile"),
        tile_block.alias("block"),
    )


def _spanning_edges(tile: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    """Return a 2 x N array of edges from the minimum component id in each connected group of texts to the others."""
    adjacency = similarity.links(tile["text"])
    components = tile["component"].to_numpy()
    roots = components.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(components):
        frontier = np.array([start]) if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = components[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.unique(np.array([roots, components])[:, roots != components], axis=1)
