"""Read JSON arrays or JSON Lines, and write JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from martwright.sources.filesystem import require_safe_to_overwrite
from martwright.sources.schemas import conform_to_schema, text_schema


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON array files (one task per file) or JSON Lines files (splittable).

    Numbers may be encoded as strings, and missing fields are null. A malformed file raises an error
    because skipping it would lose all of its records. A directory that mixes both layouts also raises.
    """
    array_flags = _detect_array_layouts(spark, path)
    if len(array_flags) > 1:
        raise ValueError(
            f"{path} holds both JSON arrays and JSON Lines; read them apart"
        )
    raw_df = spark.read.schema(text_schema(schema.names)).json(
        path, multiLine=all(array_flags), mode="FAILFAST"
    )
    return conform_to_schema(raw_df, schema)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an export with JSON Lines and read it back. Unlike a JSON array, the output is splittable."""
    require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def _detect_array_layouts(spark: SparkSession, path: str) -> list[bool]:
    """Check whether each file is a single JSON array and return the distinct results.

    The check is needed because multiline mode ignores everything after a file's first JSON value.
    """
    line = col("value")
    lines_df = spark.read.text(path).filter(
        line.rlike(r"\S") & (col("_metadata.file_block_start") == 0)
    )
    lines_df = lines_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
    )
    opens_array, closes_on_first_line = (
        min_by(line.rlike(pattern), "place") for pattern in (r"\A\s*\[", r"\]\s*\z")
    )
    is_one_array = (
        opens_array
        & ~(closes_on_first_line & (count("*") > 1))
        & (count_if(line.startswith("[")) <= 1)
    )
    layouts_df = lines_df.groupBy("file_path").agg(is_one_array.alias("is_one_array"))
    return [
        is_array
        for (is_array,) in layouts_df.select("is_one_array").distinct().collect()
    ]
