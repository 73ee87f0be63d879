"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martwright.llm.components import connected_components
from martwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from martwright.llm.shingles import Similarity
from martwright.sources.schemas import BIGINT, schema_of
from martwright.sources.scratch import materialize
from tests.llm.corpus import (
    ascii_lower,
    replace_random_words,
    make_partitioned_df,
    generate_words,
    generate_rows_with_duplicates,
    split_words,
)
from tests.support import rows_of


def get_shingles(text):
    words = tuple(split_words(ascii_lower(text)))
    return (
        {words[start : start + 3] for start in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def compare_all_pairs(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 85 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            for index in (merged := groups[i] | groups[j]):
                groups[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def generate_near_duplicates(rng):
    """Return chains of near duplicates made by successively editing one text, plus texts sharing only its prefix."""
    texts = [generate_words(rng, 60)]
    for _ in range(90):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randint(1, 2)))
    texts += [texts[0][:45] + generate_words(rng, 15) for _ in range(10)]
    return list(
        zip(
            rng.sample(range(2000, 3000), len(texts)), map(" ".join, texts), strict=True
        )
    )


@pytest.mark.parametrize("block_shingles", [1 << 19, 600])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    tokens = [f"n{number}" for number in range(22)]
    borderline_rows = [
        (5001, " ".join(tokens)),
        (5002, " ".join(tokens[:19]).upper()),
        (5003, " ".join(tokens[4:])),
    ]
    rows = (
        generate_rows_with_duplicates(seed=5)
        + generate_near_duplicates(random.Random(6))
        + borderline_rows
    )
    grouped_rows = rows_of(
        group_near_duplicates(
            make_partitioned_df(spark, rows), Similarity(3, 0.85), block_shingles
        )
    )
    assert sorted(grouped_rows, key=repr) == sorted(compare_all_pairs(rows), key=repr)
    assert grouped_rows[-3:] == [
        (5001, 20, 5001, True),
        (5002, 17, 5001, False),
        (5003, 16, 5003, True),
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rng = random.Random(7)
    words = generate_words(rng, 30_000)
    expected_rows = [
        (None, "no id"),
        (1, " ".join(words)),
        (3, "twice"),
        (4, None),
        (5, None),
        (6, " ".join(words[:15_000])),
    ]
    duplicate_rows = [
        (2, " ".join(replace_random_words(rng, words, 100))),
        (3, "twice"),
        (None, "TWICE"),
    ]
    docs_df = make_partitioned_df(spark, expected_rows + duplicate_rows).withColumns(
        {name: lit("mine") for name in ("doc", "kept", "row")}
    )
    assert rows_of(drop_near_duplicates(docs_df)) == [
        (*row, "mine", "mine", "mine") for row in expected_rows
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    similarity = Similarity(shingle_words=1)
    matches = []
    for pair in range(40):
        texts = [
            " ".join(f"{pair}-{word}" for word in words)
            for words in (range(80), range(20, 100))
        ]
        left_signature, right_signature = map(
            similarity.signature, similarity.hashed_sets(pa.array(texts))
        )
        matches.append(left_signature == right_signature)
    assert np.mean(matches) == pytest.approx(0.6, abs=0.02)
    band_matches = np.reshape(matches, (-1, similarity.band_rows)).all(axis=1)
    assert band_matches.mean() == pytest.approx(0.6**similarity.band_rows, rel=0.3)


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = make_partitioned_df(
        spark, [(node, node + 2) for node in range(60)], schema_of(a=BIGINT, b=BIGINT)
    )
    labels = dict(connected_components(edges_df, materialize).collect())
    assert sorted(labels) == list(range(62))
    assert (
        len({(node % 2, label) for node, label in labels.items()})
        == len(set(labels.values()))
        == 2
    )
