"""Test decontamination against a brute-force n-gram search."""

import re

import pytest
from pyspark.sql.functions import lit

from martwright.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    mark_contamination,
)
from martwright.sources.schemas import BIGINT, TEXT, schema_of
from tests.llm.corpus import (
    ascii_lower,
    make_partitioned_df,
    generate_rows_with_duplicates,
)
from tests.support import rows_of

ITEMS_SCHEMA = schema_of(item_id=BIGINT, text=TEXT)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 700}])
def test_mark_contamination_matches_brute_force(spark, sizes):
    rows = generate_rows_with_duplicates(seed=1)
    rows.append((5000, rows[9][1] * 300 + rows[0][1]))
    items = [
        (9, rows[0][1][:200].upper()),
        (10, rows[0][1][150:]),
        (10, rows[20][1]),
        (None, rows[30][1]),
    ]
    items += [(2, "ONE"), (3, "one, two!"), (3, "one, two!"), (4, None), (5, "?!")]
    items += [(6, "x " * 12), (7, "É"), (8, "a b")]
    marked_rows = mark_contamination(
        make_partitioned_df(spark, rows),
        make_partitioned_df(spark, items, ITEMS_SCHEMA),
        **sizes
    ).collect()
    assert len(marked_rows) == len(rows)
    assert 10 < sum(row.contaminated for row in marked_rows) < len(rows) - 10
    for row in marked_rows:
        assert (
            row.n_words,
            row.n_hit,
            row["items"],
            row.contaminated,
        ) == brute_force_contamination(row.text, items)


def test_removes_adjacent_matches_as_one_span_and_preserves_other_columns(spark):
    docs_df = make_partitioned_df(
        spark,
        [(1, "Café: red fox, blue jay. Red owl; red fox"), (2, "clean"), (3, None)],
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("contaminated", "spans", "row", "found")}
    )
    items_df = make_partitioned_df(
        spark, [(1, "red fox"), (2, "blue jay")], ITEMS_SCHEMA
    )
    extra_values = ("mine",) * 4
    clean_rows = [(2, "clean", *extra_values), (3, None, *extra_values)]
    assert rows_of(cut_contamination(docs_df, items_df)) == [
        (1, "Café: . Red owl; ", *extra_values),
        *clean_rows,
    ]
    assert rows_of(drop_contaminated(docs_df, items_df)) == clean_rows


def test_empty_benchmark_marks_no_contamination(spark):
    marked_df = mark_contamination(
        make_partitioned_df(spark, [(1, "some words")]),
        make_partitioned_df(spark, [], ITEMS_SCHEMA),
    )
    assert rows_of(marked_df) == [(1, "some words", 2, 0, [], [], False)]
