"""Test the corpus queries and pipeline on a small corpus with known cases and on an empty corpus."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm import cli, queries, sql
from martwright.llm.quality import score_quality, train_quality_model
from martwright.sources.scratch import materialize
from tests.llm.corpus import replace_random_words, generate_words
from tests.support import assert_matches_sql, rows_of

COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "kept": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
}


def write_folder(data_dir, **tables):
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    words = {doc_id: generate_words(rng, 120) for doc_id in range(60)}
    texts = {
        doc_id: (" ".join if doc_id < 40 else " $$ ".join)(doc_words)
        for doc_id, doc_words in words.items()
    }
    texts |= {
        60: None,
        61: "too short",
        62: texts[1],
        63: " ".join(replace_random_words(rng, words[2], 1)),
    }
    documents = [
        (doc_id, text, None, ["a", "a", "b", None][doc_id % 4], 7)
        for doc_id, text in texts.items()
    ]
    data_dir = write_folder(
        tmp_path,
        documents=documents + documents[:1],
        benchmark=[(1, " ".join(words[3][50:60]))],
        labels=[(doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)],
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(rows_of(docs_df))
    quality_filtered, deduplicated, decontaminated, mixed, tokenized = results
    assert quality_filtered == documents[:1] + documents[:40] + documents[62:]
    assert deduplicated == documents[:40]
    assert decontaminated == documents[:3] + documents[4:40]
    assert set(mixed) < set(decontaminated)
    source_counts = [
        sum(row[3] == source for row in mixed) for source in ("a", "b", None)
    ]
    assert source_counts == pytest.approx([6.5, 13, 19.5], abs=0.5)
    assert [row[0] for row in tokenized] == [row[0] for row in mixed]


def test_digests_hash_retained_words_and_matched_item_ids(spark, tmp_path):
    passage = "a b c d e f g h i j k l m"
    documents = [
        (1, passage),
        (2, f"\tOne\x0b two {passage}\r\nthree\u00a0four "),
        (3, None),
    ]
    data_dir = write_folder(
        tmp_path,
        documents=[(*row, None, None, None) for row in documents],
        benchmark=[(9, "one two"), (10, passage)],
    )
    assert rows_of(queries.repeated_words(spark, data_dir)) == [
        (1, 13, 0, sha256(passage)),
        (2, 16, 13, sha256("One two three\u00a0four")),
        (3, 0, 0, sha256("")),
    ]
    assert rows_of(queries.benchmark_contamination(spark, data_dir)) == [
        (1, 13, 13, 1, sha256("10"), True),
        (2, 16, 15, 2, sha256("10,9"), True),
        (3, 0, 0, 0, sha256(""), False),
    ]


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.document_languages,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.shard_layout,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_folder(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.CONTAMINATION),
        (queries.repeated_words, sql.REPEATED_WORDS),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "repeats", "groups"],
)
def test_query_matches_sql_on_sample_data(spark, sample_tables, query, statement):
    assert_matches_sql(query(spark, sample_tables), statement, sample_tables)


def test_language_and_quality_models_are_accurate_on_held_out_sample_data(
    spark, sample_tables
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "labels")
    )
    held_out_df = (
        queries.document_languages(spark, sample_tables)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    assert (
        scored_df.selectExpr(
            "avg(int((quality_score >= 0.5) = (quality = 1)))"
        ).first()[0]
        >= 0.9
    )


def test_cli_writes_full_operator_output(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        documents=[(1, "a red fox ran", "en", "web", 7)],
        benchmark=[(1, "Red fox")],
    )
    path_args = [
        f"{data_dir}/documents.parquet",
        f"{data_dir}/clean",
        "--benchmark",
        f"{data_dir}/benchmark.parquet",
    ]
    cli.main(["decontaminate", *path_args, "--cut"], spark)
    assert rows_of(spark.read.parquet(f"{data_dir}/clean")) == [
        (1, "a  ran", "en", "web", 7)
    ]
