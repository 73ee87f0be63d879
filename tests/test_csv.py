"""CSV parsing is independent of input split boundaries. All data is synthetic, and much is deliberately malformed."""

import csv
import gzip
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, count, count_distinct, count_if, lit

from martwright.sources import csv_files
from martwright.sources.csv_records import read_records
from martwright.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of
from martwright.sources.scratch import materialize
from tests.awkward_tables import TEXTS
from tests.support import largest_partition_share, rows_of, settings, write_file

ITEMS_SCHEMA = schema_of(id=BIGINT, name=TEXT, price=DOUBLE)

SINGLE_LINE_CASES = {
    'id,name\n1,12" pan\n2,a\uffff\x00b\n': [["1", '12" pan'], ["2", "a\uffff\x00b"]],
    "id,name\n\n   \n3,x": [["   "], ["3", "x"]],
    'id,name\r4,"a,""b"""\r5,"c"d\r6,e,f': [
        ["4", 'a,"b"'],
        "text after a closing quote",
        "surplus fields",
    ],
}
MULTILINE_CASES = {
    'id,name\n1,12" pan\n2,"a\nb"\n3,"\uffff"\n': [
        ["1", '12" pan'],
        ["2", "a\nb"],
        ["3", "\uffff"],
    ],
    'id,name\r4,"a\rb"\r5,c\r': [["4", "a\rb"], ["5", "c"]],
    'id,name\r\n6,"p\r\nq"\r\n': [["6", "p\r\nq"]],
    'id,name\n7,"open\n8,b\n9,"c"\n10,d\n': [
        "unclosed quote",
        ["8", "b"],
        ["9", "c"],
        ["10", "d"],
    ],
}


def with_split_size(spark, split_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})


def read_records_with_split_size(spark, path, split_bytes):
    def materialize_and_reset_split_size(df):
        """Use small splits for the input text only; intermediate tables would otherwise need thousands of tasks."""
        materialized_df = materialize(df)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        return materialized_df

    with with_split_size(spark, split_bytes):
        return (
            read_records(spark, str(path), materialize_and_reset_split_size)
            .rows.filter("NOT is_header")
            .collect()
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 7])
@pytest.mark.parametrize(
    "cases",
    [SINGLE_LINE_CASES, SINGLE_LINE_CASES | MULTILINE_CASES],
    ids=["plain", "line breaks"],
)
def test_parsed_records_are_independent_of_split_size(
    spark, tmp_path, cases, block_bytes
):
    for i, content in enumerate(cases):
        write_file(tmp_path / f"{i}.csv", content)
    results = (
        row.problem or row.fields
        for row in read_records_with_split_size(spark, tmp_path, block_bytes)
    )
    assert sorted(results, key=repr) == sorted(
        (row for rows in cases.values() for row in rows), key=repr
    )


def test_random_quote_sequences_match_sequential_parsing(spark, tmp_path):
    lines = [
        '"',
        '"',
        "a",
        "a",
        'a,"b',
        'b"',
        'b",c',
        '"x"',
        '",b,"',
        'a,""',
        'a"b,"c',
        'a",",c',
        "",
    ]
    remaining = "\n".join(random.Random(5).choices(lines, k=900)) + "\n"
    path = write_file(tmp_path / "noise.csv", "header\n" + remaining)
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n][^,\n]*|)'
    expected = Counter()
    while remaining := remaining.lstrip("\n"):
        record = (
            re.match(rf"{field_pattern}(?:,{field_pattern})*(?=\n)", remaining)
            or re.match(".*", remaining)
        )[0]
        expected[record] += 1
        remaining = remaining[len(record) :]
    assert (
        Counter(row.record for row in read_records_with_split_size(spark, path, 90))
        == expected
    )


def test_multiline_fields_are_preserved_across_split_boundaries(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        *TEXTS,
        "\n",
        '"',
        '"\n"',
        "a\n\n,\nb",
        "left\nright",
        "longer than a block\n" * 300,
    ]
    records = [
        ("left", "right"),
        *((rng.choice(texts) or None, rng.choice(texts) or None) for _ in range(200)),
    ]
    with open(tmp_path / "items.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NOTNULL).writerows(
            [("left", "right"), (), *records]
        )
    write_file(tmp_path / "small.csv", '"left","right"\nshort')
    with with_split_size(spark, 4000):
        parsed_df = csv_files.read_csv_as_strings(spark, str(tmp_path))
    assert Counter(map(tuple, parsed_df.collect())) == Counter(
        [*records, ("short", None)]
    )


@pytest.mark.parametrize(
    ("name", "ending"), [("x", "\n"), ("x", "\r"), ("x\ny", "\r\n"), ("x\ry", "\n")]
)
def test_single_file_is_read_in_parallel(spark, tmp_path, name, ending):
    path = write_file(
        tmp_path / "items.csv",
        ending.join(["id,name", *(f'{n},"{name}"' for n in range(2000))]),
    )
    with with_split_size(spark, 2000):
        items_df = csv_files.read_csv(spark, path, ITEMS_SCHEMA)
        assert rows_of(items_df) == [(item_id, name, None) for item_id in range(2000)]
        assert largest_partition_share(items_df) < 0.3


def test_columns_are_matched_by_exact_header_name(spark, tmp_path):
    path = write_file(
        tmp_path / "my items.csv",
        '\ufeff,price,Name,"a.b, c",id\r\n0,1.5,NA,x,7.0\r\n1,junk,,y,8\r\n',
    )
    assert csv_files.read_csv_as_strings(spark, path).columns == [
        "",
        "price",
        "Name",
        "a.b, c",
        "id",
    ]
    assert rows_of(csv_files.read_csv(spark, path, ITEMS_SCHEMA)) == [
        (7, None, 1.5),
        (8, None, None),
    ]
    assert rows_of(csv_files.read_csv_as_strings(spark, path).select("Name")) == [
        (None,),
        ("NA",),
    ]


def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id,price\n1,2\n"))
    write_file(tmp_path / "b.csv", "\nprice,id\n4,3\n")
    assert rows_of(csv_files.read_csv(spark, str(tmp_path), ITEMS_SCHEMA)) == [
        (1, None, 2.0),
        (3, None, 4.0),
    ]
    write_file(tmp_path / "c.csv", "id\n5\n")
    with pytest.raises(Exception, match="c.csv: missing columns"):
        csv_files.read_csv(spark, str(tmp_path), ITEMS_SCHEMA).count()


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    with pytest.raises(Exception, match="surplus fields: 2,b,c"):
        csv_files.read_csv(
            spark,
            write_file(tmp_path / "items.csv", "id,name\n1,a\n2,b,c\n"),
            ITEMS_SCHEMA,
        ).count()


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    lines = [
        "whole,wide,padded,junk,day,blank",
        *["+1,1,1,1,2026-01-01,"] * 500,
        f"-2,{2**63}, 2 ,x,2026-01-02,",
    ]
    inferred_df = csv_files.read_csv(
        spark, write_file(tmp_path / "items.csv", "\n".join(lines))
    )
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "string",
    ]
    assert rows_of(inferred_df)[0] == (-2, 2.0**63, 2.0, "x", "2026-01-02", None)


def test_empty_file_has_no_columns_or_rows(spark, tmp_path):
    path = write_file(tmp_path / "items.csv", "")
    assert csv_files.read_csv_as_strings(spark, path).columns == []
    assert csv_files.read_csv(spark, path, ITEMS_SCHEMA).collect() == []


def test_single_partition_export_round_trips_with_parallel_read(spark, tmp_path):
    name_expr = concat(lit('a,"b"\n'), "id")
    source_df = spark.range(0, 600_000, numPartitions=1).withColumn("name", name_expr)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stored_df = csv_files.write_csv(source_df, str(tmp_path / "items.csv"))
        assert largest_partition_share(stored_df) < 0.5
        counts_df = stored_df.agg(
            count("*"), count_distinct("id"), count_if(col("name") == name_expr)
        )
        assert counts_df.first() == (600_000,) * 3
