"""Store a tokenized corpus as compressed wavelet-matrix shards that can be queried without decoding every token.

Executors read and write the shards directly, so the folder must be on a file system that Arrow also supports.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from martwright.llm.arrays import sequence_ids_at
from martwright.llm.columns import alias_columns
from martwright.llm.runtime import (
    Batches,
    job_steps,
    map_batches,
    resolve_filesystem,
    text_chunks,
)
from martwright.llm.token_file import TokenFile
from martwright.llm.tokenizing import Encoding
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.operators.skew import get_shuffle_partitions
from martwright.sources.filesystem import entries, exists, full_uri

_SHARD_METADATA_SCHEMA = "task int, number int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_CHUNK_BYTES = 4 << 20

# Takes a shard and the global position of its first token, and yields batches as lists of columns.
_ShardQuery = Callable[[TokenFile, int], Iterable[list]]


def write_token_shards(
    docs: DataFrame, folder: str, encoding: Encoding, shard_tokens: int = 8 << 20
) -> TokenShards:
    """Tokenize documents without truncation into shards of about ``shard_tokens`` tokens, in a new or empty folder.

    Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker. Duplicate
    rows are preserved. Null text is treated as empty and produces only the end-of-document ID; empty input
    produces no shards. Each task attempt uses unique file names, and the manifest lists only the files
    from successful attempts, so readers never see partial output from a lost executor.
    """
    spark = docs.sparkSession
    if exists(spark, folder) and entries(spark, folder):
        raise FileExistsError(
            f"will not write token shards into {folder}, which is not empty"
        )
    folder = full_uri(spark, folder)

    def write_partition(batches: Batches) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        file_system, path = resolve_filesystem(folder)
        for shard_index, shard in enumerate(
            _build_shards(batches, encoding, shard_tokens)
        ):
            name = f"tokens-{partition_id:06}-{shard_index:04}-{attempt_id}.wm"
            content = shard.to_bytes()
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{name}") as stream:
                stream.write(content)
            yield [
                [partition_id],
                [shard_index],
                [name],
                [len(shard.doc_ids)],
                [shard.matrix.size],
                [len(content)],
            ]

    # Identical rows are interchangeable, so break ties by input partition ID to spread them across partitions.
    tiebreakers = alias_columns(version=xxhash64("text"), origin=spark_partition_id())
    df = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8("text").alias("text"),
        *tiebreakers,
    )
    order = [asc_nulls_last("doc_id"), "version"]
    df = (
        df.repartitionByRange(*order, "origin")
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    with job_steps(spark) as store:
        files_df = store(map_batches(df, write_partition, _SHARD_METADATA_SCHEMA))
        files_df = with_partitioned_running_totals(
            files_df, [], ["task", "number"], {"end": col("n_tokens")}, store
        )
        start = (col("end") - col("n_tokens")).alias("start")
        manifest_df = files_df.select(
            "file", start, "n_documents", "n_tokens", "n_bytes"
        )
        manifest_df.hint("rebalance").write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based and global across documents."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` position, ``n_documents``, ``n_tokens`` and ``n_bytes``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Decode each document into a row of ``doc_id``, ``start`` and ``ids``."""

        def decode_shard(shard: TokenFile, start: int) -> Iterator[list]:
            ids = pa.ListArray.from_arrays(
                shard.offsets.astype(np.int32), shard.tokens().view(np.int32)
            )
            yield [shard.doc_ids, start + shard.offsets[:-1], ids]

        return self._each_file(
            self.manifest(), decode_shard, "doc_id bigint, start bigint, ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Decode each document, but return only ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

        The checksum is computed over the token IDs as little-endian unsigned 32-bit integers.
        """

        def compute_checksums(shard: TokenFile, start: int) -> Iterator[list]:
            tokens = shard.tokens()
            crcs = [
                zlib.crc32(tokens[begin:end])
                for begin, end in itertools.pairwise(shard.offsets.tolist())
            ]
            yield [
                shard.doc_ids,
                start + shard.offsets[:-1],
                np.diff(shard.offsets),
                crcs,
            ]

        return self._each_file(
            self.manifest(),
            compute_checksums,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return each ``position`` in ``[start, end)`` with its ``token``, reading only the overlapping shards."""

        def read_range(shard: TokenFile, shard_start: int) -> Iterator[list]:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.matrix.size)
            )
            yield [shard_start + positions, shard.tokens_at(positions)]

        files_df = self.manifest().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._each_file(files_df, read_range, "position bigint, token int")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each requested ``token`` with its number of ``occurrences``. An empty corpus returns no rows."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: TokenFile, _: int) -> Iterator[list]:
            yield [unique_tokens, [shard.count(token) for token in unique_tokens]]

        shard_counts_df = self._each_file(
            self.manifest(), count_tokens, "token int, occurrences bigint"
        )
        return shard_counts_df.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the global ``position``, ``doc_id`` and in-document ``offset`` of each occurrence of a token."""

        def find_occurrences(shard: TokenFile, start: int) -> Iterator[list]:
            positions = shard.positions_of(token)
            doc_indices = sequence_ids_at(shard.offsets, positions)
            yield [
                start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            ]

        return self._each_file(
            self.manifest(),
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _each_file(
        self, files_df: DataFrame, query: _ShardQuery, schema: str
    ) -> DataFrame:
        folder = full_uri(self.spark, self.folder)

        def query_shards(batches: Batches) -> Iterator[list]:
            file_system, path = resolve_filesystem(folder)
            for entry in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                with file_system.open_input_stream(f"{path}/{entry['file']}") as stream:
                    yield from query(
                        TokenFile.from_bytes(stream.read()), entry["start"]
                    )

        return map_batches(
            files_df.select("file", "start").repartition(
                get_shuffle_partitions(files_df)
            ),
            query_shards,
            schema,
        )


def _build_shards(
    batches: Batches, encoding: Encoding, shard_tokens: int
) -> Iterator[TokenFile]:
    doc_ids, tokens, lengths = [], [], []

    def flush_shard() -> TokenFile:
        columns = (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(tokens),
        )
        for buffer in (doc_ids, tokens, lengths):
            buffer.clear()
        return TokenFile.build(*columns)

    for chunk in text_chunks(batches, min(_CHUNK_BYTES, shard_tokens)):
        token_ids, token_counts = encoding.encode(chunk["text"])
        doc_ids.append(pa.array(chunk["doc_id"].to_pylist(), pa.int64()))
        tokens.append(token_ids)
        lengths.append(token_counts)
        if sum(map(len, tokens)) >= shard_tokens:
            yield flush_shard()
    if tokens:
        yield flush_shard()
