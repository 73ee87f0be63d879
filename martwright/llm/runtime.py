"""Helpers for running NumPy code on executors with bounded memory and disk usage."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import martwright
from martwright.llm.arrays import lengths_to_offsets
from martwright.sources.filesystem import write_new_file
from martwright.sources.scratch import Store, create_scratch_dir, working_tables

# Arrays derived from a text take about 30x its size, so tasks process this much text at a time.
CHUNK_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to rows of ``schema``. ``func`` yields lists of columns."""
    _distribute_package(df.sparkSession)
    struct_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_struct_array(
                _to_struct_array(columns, struct_type)
            )

    return df.mapInArrow(apply, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows bounded by ``text`` size. It returns a list of columns matching ``schema``."""
    return map_batches(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., list],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column as its first argument and returns a struct of ``schema``.

    ``func`` receives its arguments as Arrow arrays, one chunk at a time, and returns one array per field.
    """
    _distribute_package(spark)
    struct_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in _chunk_rows(columns[0], chunk_bytes)
        )
        return pa.chunked_array(
            [_to_struct_array(func(*chunk), struct_type) for chunk in chunks],
            struct_type,
        ).combine_chunks()

    return arrow_udf(apply, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each has at most ``chunk_bytes`` in its ``text`` column, or a single row."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _chunk_rows(batch["text"], chunk_bytes)
    )


def sorted_runs(batches: Batches, key_col: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer column ``key_col`` changes, yielding (key, batch slice) pairs."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch[key_col]), 0
        for value, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield value, batch[start:end]
            start = end


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-formatted URI, for use inside tasks."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


@contextmanager
def job_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a store for the intermediate results of a long job. Its tables are removed on exit.

    Within the block, Spark deletes a step's shuffle files as soon as the step is materialized rather than
    at a later garbage collection, so the job only needs disk space for one step's shuffles at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with working_tables(spark) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def small_batches(spark: SparkSession, batch_bytes: int = 1 << 20) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``batch_bytes``.

    Each batch is held both off-heap in the JVM and in Python, and both processes retain that memory.
    """
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_value)


def _to_struct_array(columns: list, struct_type: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def _chunk_rows(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@functools.cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors. If it runs from an archive, ``--py-files`` has already done so."""
    package_dir = Path(martwright.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    scratch_dir = create_scratch_dir(spark)
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_new_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
