"""K-d tree sharding: size balance, data locality and slot assignment."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, floor, lit

from martwright.llm.sharding import assign_shards, write_shards
from martwright.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of
from tests.llm.corpus import make_partitioned_df

DOCUMENTS_SCHEMA = schema_of(doc_id=BIGINT, text=TEXT, lang=TEXT, x=DOUBLE)


def test_shards_are_balanced_and_only_oversized_groups_are_split(spark):
    rng = random.Random(9)
    rows = [
        (
            doc_id,
            f"{doc_id % 900}" + "é" * (doc_id % 45),
            rng.choice(["en", "en", "de", None]),
            rng.random(),
        )
        for doc_id in range(1200)
    ]
    rows += [(7, "the same row " * 4, "en", 0.5)] * 700 + [
        (None, None, None, None),
        (1, "z" * 292, "de", float("nan")),
    ]
    docs_df = make_partitioned_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("mine") for name in ("slot", "group", "_slice")}
    )
    sharded_rows = assign_shards(docs_df, [col("lang"), col("x")], shards=6).collect()
    assert Counter(
        (row.doc_id, row.text, row.group) for row in sharded_rows
    ) == Counter((*row[:2], "mine") for row in rows)

    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shard_sizes[row.shard] += len((row.text or "").encode()) + 8
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(6))
    assert all(
        abs(size - shard_sizes.total() / 6) <= 300 for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same row " * 4
    ]


def test_grid_is_partitioned_into_quadrants_of_target_size(spark, tmp_path):
    docs_df = make_partitioned_df(
        spark, [(doc_id, f"{doc_id:02}") for doc_id in range(64)]
    )
    sharded_df = assign_shards(
        docs_df, [col("doc_id") % 8, floor(col("doc_id") / 8) * 1000], target_bytes=160
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(stored_df.inputFiles()) == 4
    assert {row.doc_id: row.shard for row in stored_df.collect()} == {
        n: 2 * (n % 8 // 4) + n // 32 for n in range(64)
    }
