"""Test source mixing against hand-calculated targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm.mixing import cyclic_weights, mix_sources, plan_mix
from martwright.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of
from tests.llm.corpus import make_partitioned_df, split_words

SOURCE_DOCUMENTS_SCHEMA = schema_of(doc_id=BIGINT, text=TEXT, source=TEXT)
WEIGHTS_SCHEMA = schema_of(source=TEXT, weight=DOUBLE)


def test_mix_is_deterministic_and_approximates_capped_and_redistributed_targets(spark):
    rng = random.Random(8)
    rows = [(None, None, "a"), (1, " ", "empty"), (2, "", None)]
    for source, size in {"B": 7000, "a": 100, "b": 900, "é": 1000, None: 1000}.items():
        for length in (rng.randint(1, 19) for _ in range(size // 20)):
            rows += [
                (len(rows), "w " * length, source),
                (len(rows), "v\n" * (20 - length), source),
            ]
    docs_df = make_partitioned_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA).withColumns(
        {name: lit("mine") for name in ("copies", "row", "weight")}
    )
    weights_df = cyclic_weights(docs_df, [1, 2, 3])
    assert dict(weights_df.collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "empty": 1,
        "é": 2,
        None: 3,
    }

    # Capping "a" at 300 pushes "b" and null over their caps too. The remaining 4,000 words are split 1:2 by weight.
    targets = {
        "B": 4000 / 3,
        "a": 300,
        "b": 2700,
        "empty": 0,
        "é": 8000 / 3,
        None: 3000,
    }
    plan_rows = plan_mix(docs_df, weights_df).collect()
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(len(split_words(row.text)) for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 19 / 2
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )

    mixed_rows = mix_sources(docs_df.repartition(5), weights_df).collect()
    assert Counter(map(tuple, mixed_rows)) == Counter(
        {(*row[:3], "mine", "mine", "mine"): row.copies for row in plan_rows}
    )


def test_sampling_is_proportional_to_preference_and_excludes_unweighted_sources(spark):
    rows = [(doc_id, "word", "web") for doc_id in range(4000)] + [
        (1, "word", "other")
    ] * 1000
    weights_df = make_partitioned_df(
        spark, [("web", 2.0), ("unused", 1.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(
        make_partitioned_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        weights_df,
        share=0.3,
        preference=col("doc_id") % 4,
    )
    sample_counts = Counter(
        (row.source, row.doc_id % 4) for row in plan_df.filter("copies > 0").collect()
    )
    assert sample_counts.total() == 1500
    assert sample_counts == pytest.approx(
        {("web", 1): 250, ("web", 2): 500, ("web", 3): 750}, abs=45
    )
