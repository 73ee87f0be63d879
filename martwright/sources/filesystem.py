"""Path and file utilities built on the same Hadoop FileSystem API that Spark uses for I/O."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Prefixes of marker and checksum files, which Spark does not read as data.
_HIDDEN_PREFIXES = ("_", ".")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def has_arrived(spark: SparkSession, path: str) -> bool:
    """Return whether an input is ready, either as a single file or as a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path) or is_complete(spark, path)


def entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, excluding hidden ones."""
    fs, hadoop_path = _resolve(spark, directory)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of the first data file found in a directory, or None. Avoids a full listing."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if not (name := statuses.next().getPath().getName()).startswith(
            _HIDDEN_PREFIXES
        ):
            return f"{directory}/{name}"
    return None


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{literal_path(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first bytes of a ``DataFrame.inputFiles`` URI, decompressing based on the file extension."""
    fs, hadoop_path = _resolve(spark, unquote(uri))
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the target is not the output of a previous Spark job, since overwriting would delete its contents."""
    if not exists(spark, path) or is_complete(spark, path):
        return
    non_spark_entries = [
        name for name in entries(spark, path) if not name.startswith("part-")
    ]
    if non_spark_entries:
        raise FileExistsError(
            f"will not replace {path}: {non_spark_entries[0]} was not written by a Spark job"
        )


def data_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a directory's data files, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.agg(F.sum("length")).first()[0] or 0


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way in any context."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted on application exit and return its fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return full_uri(spark, path)


@contextmanager
def short_lived_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a directory, yield its fully qualified URI, and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, path)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve(spark, temp_dir)
        fs.delete(hadoop_path, True)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it once complete, failing if the target exists."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_new_file(spark, temp_path, content)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
