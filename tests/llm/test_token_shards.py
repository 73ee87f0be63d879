"""Token shards, checked against encoding each full text directly with the tokenizer."""

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64
from tokenizers import Tokenizer

from martwright.llm import tokenizing
from martwright.llm.queries import word_encoding
from martwright.llm.token_file import TokenFile
from martwright.llm.token_shards import write_token_shards
from tests.llm.corpus import make_partitioned_df, generate_rows_with_duplicates
from tests.support import rows_of

TOKENIZER = Tokenizer.from_file(word_encoding().tokenizer_path)
ROWS = generate_rows_with_duplicates(seed=10) + [
    (2000, "It's <|endoftext|> ΟΔΟΣ e\u0301 \u0301"),
    (2001, "long text " * 5000),
]


def encode(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    docs_df = make_partitioned_df(spark, ROWS).withColumns(
        {name: lit("mine") for name in ("version", "origin")}
    )
    return write_token_shards(
        docs_df,
        str(tmp_path_factory.mktemp("token shards")),
        word_encoding(),
        shard_tokens=1500,
    )


@pytest.fixture(scope="module")
def expected(spark):
    sorted_rows = (
        make_partitioned_df(spark, ROWS)
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .collect()
    )
    encoded_docs = [encode(row.text) for row in sorted_rows]
    start_offsets = itertools.accumulate(map(len, encoded_docs), initial=0)
    return [
        (row.doc_id, next(start_offsets), ids)
        for row, ids in zip(sorted_rows, encoded_docs, strict=True)
    ]


def test_documents_round_trip_in_order_and_orphan_files_are_ignored(shards, expected):
    assert shards.manifest().count() > 3
    Path(shards.folder.removeprefix("file:"), "tokens-000000-0000-lost.wm").write_bytes(
        b"left by a failed task"
    )
    assert [
        tuple(row) for row in shards.documents().orderBy("start").collect()
    ] == expected
    checksums = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert [
        tuple(row) for row in shards.checksums().orderBy("start").collect()
    ] == checksums


def test_token_range_count_and_occurrence_queries(shards, expected):
    tokens = [token for _, _, ids in expected for token in ids]
    target_id = tokens[3]
    assert (
        rows_of(shards.tokens_between(1000, 4000)) == list(enumerate(tokens))[1000:4000]
    )
    assert dict(shards.counts([1, target_id, 60_000]).collect()) == {
        1: len(ROWS),
        target_id: tokens.count(target_id),
        60_000: 0,
    }
    assert rows_of(shards.occurrences(target_id)) == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == target_id
    ]


def test_write_rejects_directory_with_existing_shards(spark, shards):
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_partitioned_df(spark, []), shards.folder, word_encoding()
        )


def test_token_file_is_compressed_and_detects_corruption():
    tokens = np.random.default_rng(0).zipf(1.5, 50_000) % 49_000
    content = bytearray(
        TokenFile.build(pa.array([1]), np.array([len(tokens)]), tokens).to_bytes()
    )
    assert len(content) < len(tokens)
    assert TokenFile.from_bytes(content).tokens().tolist() == tokens.tolist()
    content[len(content) // 2] ^= 1
    with pytest.raises((ValueError, OSError)):
        TokenFile.from_bytes(content)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("aΣ's \t\x0b\x1c\x85\u00a0\u0301.9"), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert word_encoding().encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in encode(text)
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for _, text in ROWS:
        assert word_encoding().encode(pa.array([text], pa.string()))[
            0
        ].tolist() == encode(text)


def test_whitespace_preserving_tokenizer_encodes_full_text_but_rejects_by_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = pa.array(["two  words"])
    ids, _ = tokenizing.Encoding(path, end_id=50256).encode(texts)
    assert ids.tolist() == [*Tokenizer.from_file(path).encode("two  words").ids, 50256]
    with pytest.raises(ValueError, match="by_word"):
        tokenizing.Encoding(path, end_id=50256, by_word=True).encode(texts)
