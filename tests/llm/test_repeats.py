"""Test byte- and word-level deduplication against a dictionary of each window's first occurrence."""

import math
import random
from unittest import mock

import pytest
from pyspark.sql.functions import lit, xxhash64

from martwright.llm import anchors, repeats
from martwright.llm.repeats import (
    PIECE_SYMBOLS,
    remove_repeated_bytes,
    remove_repeated_words,
)
from martwright.llm.texts import Words
from martwright.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_partitioned_df,
    generate_words,
    generate_rows_with_duplicates,
    split_words,
)


def find_repeated_positions(documents, width, occurrence_key):
    """Return the positions to remove from each ``(sort_key, symbols)``, ordering occurrences by ``occurrence_key``."""
    first_seen = {}
    for sort_key, symbols in sorted(documents):
        for start in range(len(symbols) - width + 1):
            first_seen.setdefault(
                symbols[start : start + width], occurrence_key(sort_key, start)
            )
    return [
        {
            position
            for start in range(len(symbols) - width + 1)
            if first_seen[symbols[start : start + width]]
            < occurrence_key(sort_key, start)
            for position in range(start, start + width)
        }
        for sort_key, symbols in documents
    ]


def nulls_last(doc_id):
    return math.inf if doc_id is None else doc_id


def check_words(result, width):
    documents = [
        (nulls_last(row.doc_id), tuple(split_words(row.text))) for row in result
    ]
    expected = find_repeated_positions(documents, width, lambda sort_key, _: sort_key)
    for row, (_, words), removed in zip(result, documents, expected, strict=True):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.kept_text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert removed or row.kept_text == row.text
    assert sum(map(len, expected)) > 100


def check_bytes(result, width):
    result = result.withColumn("tie", xxhash64("text")).collect()
    documents = [
        ((nulls_last(row.doc_id), row.tie), (row.text or "").encode()) for row in result
    ]
    expected = find_repeated_positions(documents, width, lambda *occurrence: occurrence)
    for row, (_, content), removed in zip(result, documents, expected, strict=True):
        assert (row.n_bytes, row.n_removed) == (len(content), len(removed))
        assert [span.start for span in row.spans] == sorted(
            start for start in removed if start - 1 not in removed
        )
        assert row.kept_bytes == bytes(
            byte for position, byte in enumerate(content) if position not in removed
        )
    assert sum(map(len, expected)) > 500
    return result


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (13, {}),
        (13, {"shard_bytes": 400, "broadcast_bytes": 1500}),
        (3, {"shard_bytes": 400, "broadcast_bytes": 0}),
    ],
)
def test_removes_words_repeated_from_earlier_documents(spark, width, sizes):
    rows = generate_rows_with_duplicates(seed=width + len(sizes))
    docs_df = make_partitioned_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("doc", "version", "row", "n_words")}
    )
    result = remove_repeated_words(docs_df, width, **sizes).collect()
    assert [(row.doc, row.version, row.row) for row in result] == [("mine",) * 3] * len(
        rows
    )
    check_words(result, width)


@pytest.mark.parametrize(("width", "sizes"), [(100, {}), (17, {"shard_bytes": 2000})])
def test_removes_repeated_bytes_after_first_occurrence(spark, width, sizes):
    rows = generate_rows_with_duplicates(seed=width)
    docs_df = make_partitioned_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("piece", "matches", "spans")}
    )
    assert len(
        check_bytes(remove_repeated_bytes(docs_df, width, **sizes), width)
    ) == len(rows)


def test_finds_repeats_across_chunk_boundaries_in_long_text(spark):
    words = generate_words(random.Random(4), PIECE_SYMBOLS + 500)
    text = " ".join(words)
    byte_boundary_text = text.encode()[
        PIECE_SYMBOLS - 150 : PIECE_SYMBOLS + 150
    ].decode(errors="ignore")
    word_boundary_text = " ".join(words[PIECE_SYMBOLS - 20 : PIECE_SYMBOLS + 20])
    docs_df = make_partitioned_df(
        spark,
        [
            (1, byte_boundary_text),
            (2, word_boundary_text),
            (3, text),
            (4, text[-2600:]),
        ],
    )
    check_words(remove_repeated_words(docs_df).collect(), 13)
    check_bytes(remove_repeated_bytes(docs_df), 100)


def test_finds_repeat_when_first_document_spans_multiple_segment_groups(
    spark, monkeypatch
):
    # The segment limit is read on the workers, so it has to be patched there.
    class SmallGroupAnchors(anchors.Anchors):
        def _segment_groups(self, batches):
            with mock.patch.object(anchors, "_SEGMENTS_IN_MEMORY", 1000):
                yield from super()._segment_groups(batches)

    monkeypatch.setattr(repeats, "Anchors", SmallGroupAnchors)
    rng = random.Random(5)
    passage = generate_words(rng, 150)
    rows = [
        (1, " ".join(passage + generate_words(rng, PIECE_SYMBOLS) + passage)),
        (2, " ".join(passage)),
    ]
    check_words(
        remove_repeated_words(make_partitioned_df(spark, rows).coalesce(1)).collect(),
        13,
    )


@pytest.mark.parametrize("ids", [([1], [1, 2]), ([1, 2], [1])])
@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_removes_duplicate_text_when_original_row_is_in_two_partitions(
    spark, remove, ids
):
    text = " ".join(generate_words(random.Random(6), 150))
    rows_rdd = spark.sparkContext.parallelize(ids, 2).flatMap(
        lambda doc_ids: [(doc_id, text) for doc_id in doc_ids]
    )
    result = remove(spark.createDataFrame(rows_rdd, DOCUMENTS_SCHEMA)).collect()
    text_length = len(
        text.encode() if remove is remove_repeated_bytes else split_words(text)
    )
    assert sorted((row.doc_id, row.n_removed) for row in result) == [
        (1, 0),
        (1, 0),
        (2, text_length),
    ]


@pytest.mark.parametrize("copies_in_task", [1, 20])
def test_duplicates_are_routed_through_earliest_copy_in_each_task(
    spark, copies_in_task
):
    num_tasks = 4
    text = " ".join(f"w{number}" for number in range(60)).encode()
    materialized_dfs = []
    rows = [(doc, 7, 0, text) for doc in range(num_tasks * copies_in_task)]
    pieces_df = spark.sparkContext.parallelize(rows, num_tasks).toDF(
        "doc bigint, version bigint, piece int, text binary"
    )

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    segments_df = anchors.Anchors(Words, 13, 7, within_documents=False).shared_segments(
        pieces_df, 48 * len(rows), materialize_spy
    )
    assert dict(segments_df.groupBy("doc").sum("windows").collect()) == {
        doc: 48 for doc, *_ in rows
    }
    assert [
        row.first_doc
        for row in segments_df.select("first_doc", "route").distinct().collect()
    ] == [0]
    unrouted_counts = (
        materialized_dfs[0]
        .filter("route IS NULL")
        .groupBy("anchor", "leader")
        .count()
        .collect()
    )
    assert {row["count"] for row in unrouted_counts} == {copies_in_task - 1} - {0}
