"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.filesystem import make_temporary_folder, short_lived_folder

# Materializes a DataFrame to shared storage and reads it back.
Store = Callable[[DataFrame], DataFrame]


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return make_temporary_folder(spark, _new_scratch_path(spark))


def working_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the block ends."""
    return short_lived_folder(spark, _new_scratch_path(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Downstream steps see the same rows even after executor loss, benefit from column pruning,
    and are planned with accurate size statistics.
    """
    return _write_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with working_dir(spark) as scratch_dir:
        yield lambda rows: _write_table(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_get_checkpoint_root(spark)}/martwright-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
