"""Reading and writing WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from martwright.llm.revisits import canonical_url, resolve_revisits
from martwright.llm.warc import RECORD_SCHEMA, read_warc, write_warc
from martwright.sources.schemas import TEXT
from tests.llm.corpus import make_partitioned_df
from tests.support import assert_maps, rows_of

PAGE_URL = "http://example.org/a"
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.0/revisit/server-not-modified"


def at(second):
    return (
        None if second is None else f"2026-03-08T02:{second // 60:02}:{second % 60:02}Z"
    )


def response(name, second, url=PAGE_URL, headers=(), status=200, truncated=None):
    return (
        name,
        "response",
        url,
        at(second),
        None,
        truncated,
        status,
        list(headers),
        f"body of {name}".encode(),
    )


def revisit(name, second, url=PAGE_URL, headers=()):
    return (
        name,
        "revisit",
        url,
        at(second),
        NOT_MODIFIED_PROFILE,
        None,
        304,
        list(headers),
        b"",
    )


def records(spark, rows):
    return make_partitioned_df(spark, rows, DataType.fromDDL(RECORD_SCHEMA))


def test_urls_are_canonicalized(spark):
    expected = {
        "<HTTP://Example.ORG:80>": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1#top": "https://example.org/A?a=1&b=2",
        "https://example.org:80/?utm_medium=y&": "https://example.org:80/",
        "no address": None,
        None: None,
    }
    assert_maps(spark, canonical_url, TEXT, expected)


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark):
    rng = random.Random(11)
    urls = [PAGE_URL] * 6 + [f"{PAGE_URL}/{i}" for i in range(4)]
    factories = rng.choices([response, revisit], k=400)
    rows = [
        factory(f"r{i:03}", rng.randrange(90), rng.choice(urls))
        for i, factory in enumerate(factories)
    ]

    def find_original_id(revisit_row):
        candidates = [
            (row[3], row[0])
            for row in rows
            if row[1:3] == ("response", revisit_row[2]) and row[3] < revisit_row[3]
        ]
        return max(candidates, default=(None, None))[1]

    resolved_df = resolve_revisits(records(spark, rows + rows[:50])).select(
        "record_id", "original_id", "payload"
    )
    expected_ids = [
        (row[0], find_original_id(row))
        for row in rows + rows[:50]
        if row[1] == "revisit"
    ]
    assert rows_of(resolved_df) == sorted(
        (
            record_id,
            original_id,
            f"body of {original_id}".encode() if original_id else b"",
        )
        for record_id, original_id in expected_ids
    )


def test_resolution_checks_cache_validators_and_merges_only_allowed_headers(spark):
    etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    other_etag = ("ETag", '"2"')
    last_modified = ("Last-Modified", "Monday")
    cases = [
        ([etag], [etag], "resolved"),
        ([etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([weak_etag], [etag], "validators differ"),
        ([etag, last_modified], [other_etag, last_modified], "validators differ"),
        ([last_modified], [etag, last_modified], "resolved"),
        ([last_modified], [("Last-Modified", "Friday")], "validators differ"),
        ([], [etag], "validators differ"),
        ([etag], [], "resolved"),
    ]
    rows = [
        response(f"s{n}", 1, f"{PAGE_URL}/{n}", stored_headers)
        for n, (stored_headers, _, _) in enumerate(cases)
    ]
    rows += [
        revisit(f"v{n}", 2, f"{PAGE_URL}/{n}", revisit_headers)
        for n, (_, revisit_headers, _) in enumerate(cases)
    ]
    stored_headers = [
        ("Content-Length", "9"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("Server", "old"),
        ("Age", "1"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("VARY", "c"),
        ("Connection", "close, Age"),
        ("Age", "7"),
        ("Expires", "soon"),
    ]
    rows += [
        response("full", 1, PAGE_URL, stored_headers),
        response("gone", 2, status=404),
        response("cut", 3, truncated="length"),
    ]
    rows += [
        revisit("merged", 4, "HTTP://EXAMPLE.org/a#top", revisit_headers),
        revisit("same moment", 1),
        (None,) * 9,
    ]
    rows += [revisit("no date", None), revisit("no url", 9, None)]
    rows += [response("nowhere", 1, None), response("never", None)]
    rows += [
        (
            "bare",
            "revisit",
            PAGE_URL,
            at(9),
            NOT_MODIFIED_PROFILE,
            None,
            None,
            None,
            None,
        )
    ]

    records_df = records(spark, rows).withColumns(
        {name: lit("mine") for name in ("url", "key", "resolution")}
    )
    resolved = {row.record_id: row for row in resolve_revisits(records_df).collect()}
    assert {record_id: row.resolution for record_id, row in resolved.items()} == {
        **{f"v{n}": resolution for n, (_, _, resolution) in enumerate(cases)},
        "merged": "resolved",
        "bare": "resolved",
        "same moment": "no earlier response",
        "no date": "no address or date",
        "no url": "no address or date",
    }
    merged = resolved["merged"]
    assert (merged.status, merged.payload, merged.url) == (200, b"body of full", "mine")
    assert merged.headers == [
        stored_headers[0],
        *stored_headers[3:],
        ("VARY", "c"),
        ("Expires", "soon"),
    ]
    assert resolved["bare"].headers == stored_headers
    assert (
        resolved["v3"].status,
        resolved["v3"].payload,
        resolved["v3"].original_id,
    ) == (304, b"", "s3")


def test_warc_records_round_trip(spark, tmp_path):
    edge_case_payload = b"\r\n\r\nWARC/1.1\r\n\xff" + b"long " * 400_000
    rows = [
        response("a", 1, f"{PAGE_URL}/é", [("ETag", '"1"')]),
        revisit("b", 2),
        (*response("c", 3)[:-1], edge_case_payload),
    ]
    rows += [("d", "metadata", None, None, None, None, None, None, b"note: none")] * 2
    assert write_warc(records(spark, rows), str(tmp_path)) == len(rows)
    assert rows_of(read_warc(spark, str(tmp_path))) == rows


def test_reads_uncompressed_files_and_rejects_truncated_records(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nServer: one\n\ttwo\n\nhello"
    content = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )
    (tmp_path / "whole.warc").write_bytes(content)
    records_df = read_warc(spark, str(tmp_path)).select(
        "warc_type", "status", "headers", "payload"
    )
    assert rows_of(records_df) == [("response", 200, [("Server", "one two")], b"hello")]
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(content[:-8]))
    with pytest.raises(PythonException, match="short.warc.gz has a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_malformed_headers_are_sanitized_on_write(spark, tmp_path):
    headers = [
        ("A", "é漢🙂"),
        None,
        ("", "no name"),
        (None, "x"),
        ("B", None),
        ("C", "two\r\nlines"),
    ]
    write_warc(
        records(spark, [response("r\n1", 5, headers=headers, status=299)]),
        str(tmp_path / "crawl"),
    )
    block = b"HTTP/1.1 299 \r\nA: \xe9??\r\nC: two  lines\r\n\r\nbody of r\n1"
    fields = [
        "WARC/1.1",
        "WARC-Record-ID: r 1",
        "WARC-Type: response",
        f"WARC-Target-URI: {PAGE_URL}",
        f"WARC-Date: {at(5)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    written = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "crawl").glob("*.warc.gz")
    )
    assert written == "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    "trailer", [b"", bytes(8)], ids=["cut short", "wrong checksum"]
)
def test_corrupt_gzip_member_raises_error_with_file_name(spark, tmp_path, trailer):
    member = gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    (tmp_path / "damaged.warc.gz").write_bytes(member + member[:-8] + trailer)
    with pytest.raises(
        PythonException, match="damaged.warc.gz cannot be read to its end"
    ):
        read_warc(spark, str(tmp_path)).collect()
