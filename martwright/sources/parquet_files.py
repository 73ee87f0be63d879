"""Parquet exports. Use a ``Warehouse`` instead for tables read by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.sources.filesystem import require_safe_to_overwrite


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet directory, overwriting any previous export, and read it back."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
