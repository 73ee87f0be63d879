"""Read and write web archive (WARC) files as DataFrames with one row per record.

Executors stream the files directly, so they must be on a file system that Arrow also supports.
"""

from __future__ import annotations

import gzip
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from http.client import responses
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    encode,
    lit,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from martwright.llm.columns import alias_columns
from martwright.llm.runtime import Batches, map_batches, resolve_filesystem
from martwright.operators.skew import get_shuffle_partitions
from martwright.sources.filesystem import entries, exists, full_uri

# Maps column names to the WARC header fields defined in ISO 28500.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
}
RECORD_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in _FIELDS),
        "status int, headers array<struct<name: string, value: string>>, payload binary",
    ]
)

_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD = 1024


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every ``.warc`` and ``.warc.gz`` file in a folder. Each file is read by a single task.

    HTTP responses are parsed into ``status``, ``headers`` and ``payload``, which holds the raw body
    as sent. For other records, ``payload`` is the entire content block. Corrupt or truncated files
    raise an error to prevent silent data loss.
    """

    def read_partition(batches: Batches) -> Iterator[list]:
        for uri in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with _open_archive(uri) as stream:
                yield from _to_column_batches(_parse_records(stream, uri))

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return map_batches(
        files_df.select("path").repartition(get_shuffle_partitions(files_df)),
        read_partition,
        RECORD_SCHEMA,
    )


def write_warc(df: DataFrame, folder: str, compression_level: int = 6) -> int:
    """Write one ``.warc.gz`` file per partition, with one gzip member per record, and return the record count.

    The folder must be new or empty. Null payloads are written as empty, and non-Latin-1 characters
    in HTTP headers are replaced with question marks.

    A Python worker cannot distinguish executor loss from the end of its input. Tasks therefore write to
    hidden temporary files, and only those from successful attempts are committed by renaming.
    """
    spark = df.sparkSession
    if exists(spark, folder) and entries(spark, folder):
        raise FileExistsError(
            f"will not write archives into {folder}, which is not empty"
        )
    folder = full_uri(spark, folder)

    def write_partition(batches: Batches) -> Iterator[list]:
        file_system, path = resolve_filesystem(folder)
        file_system.create_dir(path)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for batch in batches:
                for record in batch["record"]:
                    stream.write(
                        gzip.compress(record.as_buffer(), compression_level, mtime=0)
                    )
                record_count += len(batch)
        yield [[TaskContext.get().partitionId()], [temp_path], [record_count]]

    task_results = map_batches(
        _serialize_records(df),
        write_partition,
        "task int, hidden string, written bigint",
    ).collect()
    file_system, path = resolve_filesystem(folder)
    for result in task_results:
        file_system.move(result.hidden, f"{path}/records-{result.task:06}.warc.gz")
    return sum(result.written for result in task_results)


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file, detecting gzip by magic bytes. Arrow decompresses it without per-member Python overhead."""
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_stream(path, compression=None) as raw_stream:
        compression = (
            "gzip" if raw_stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
        )
    with io.BufferedReader(
        file_system.open_input_stream(path, compression, _BUFFER_BYTES), _BUFFER_BYTES
    ) as stream:
        try:
            yield stream
        except OSError as exc:
            raise OSError(f"{uri} cannot be read to its end: {exc}") from exc


def _parse_records(stream: BinaryIO, uri: str) -> Iterator[tuple]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{uri} has {line[:40]!r} where a record should begin")
        header_lines = (
            line.decode(errors="replace")
            for line in itertools.takewhile(bytes.strip, stream)
        )
        fields = {name.lower(): value for name, value in _parse_headers(header_lines)}
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{uri} has a record without a length or shorter than it: {fields.get('warc-record-id')}"
            )
        yield *(
            fields.get(name.lower()) for name in _FIELDS.values()
        ), *_parse_response(block)


def _parse_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]] | None, bytes]:
    status_line = _STATUS_LINE.match(block)
    if not status_line:
        return None, None, block
    header_block, *body = _BLANK_LINE.split(block[status_line.end() :], maxsplit=1)
    return (
        int(status_line[1]),
        _parse_headers(header_block.decode("latin-1").split("\n")),
        b"".join(body),
    )


def _parse_headers(lines: Iterable[str]) -> list[tuple[str, str]]:
    """Parse ``name: value`` headers, unfolding continuation lines that start with whitespace."""
    headers = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip(' \t\r\n')}"))
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip(" \t\r\n")))
    return headers


def _to_column_batches(records: Iterator[tuple]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record[-1]) + _RECORD_OVERHEAD
        if batch_bytes >= _BATCH_BYTES:
            yield list(zip(*batch, strict=True))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch, strict=True))


def _serialize_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a binary ``record`` column in Spark, leaving only compression to Python."""
    status = col("status").cast("int")
    reasons = create_map(
        *(
            lit(part)
            for code, reason in responses.items()
            for part in (int(code), reason)
        )
    )
    status_line = concat_ws(
        " ", lit("HTTP/1.1"), status, coalesce(reasons[status], lit(""))
    )
    http_header = encode(
        regexp_replace(
            _format_header_block(status_line, col("headers")), r"[^\x00-\xFF]", "?"
        ),
        "ISO-8859-1",
    )
    parts = (
        coalesce(part, lit(b""))
        for part in (when(status.isNotNull(), http_header), "payload")
    )
    blocks_df = df.select(*_FIELDS, "status", concat(*parts).alias("block"))

    content_type = when(status.isNull(), "application/octet-stream").otherwise(
        "application/http; msgtype=response"
    )
    fields = {name: col(column) for column, name in _FIELDS.items()}
    fields |= {"Content-Type": content_type, "Content-Length": F.length("block")}
    headers = (
        struct(*alias_columns(name=lit(name), value=value.cast("string")))
        for name, value in fields.items()
    )
    warc_header = _format_header_block(lit("WARC/1.1"), array(*headers)).cast("binary")
    return blocks_df.select(
        concat(warc_header, "block", lit(b"\r\n\r\n")).alias("record")
    )


def _format_header_block(start_line: Column, headers: Column) -> Column:
    """Format a header block, skipping unnamed or null-valued headers and replacing embedded line breaks with spaces."""

    def format_header(header: Column) -> Column:
        text = when(
            header["name"] != "", concat(header["name"], lit(": "), header["value"])
        )
        return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))

    return concat_ws("\r\n", start_line, transform(headers, format_header), lit("\r\n"))
