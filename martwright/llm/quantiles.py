"""Exact weighted quantiles for groups that may be too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.operators.ordering import with_partitioned_running_totals
from martwright.sources.scratch import Store


def weighted_cutoffs(points: DataFrame, key: str, store: Store) -> DataFrame:
    """For each ``key``, find the ``position`` at which the cumulative ``weight`` is closest to ``goal``.

    Positions must be unique within a key. Returns the key and the cutoff position as ``cut``, omitting
    keys for which selecting nothing is closest. The error is at most half of one point's weight.
    """
    points = points.select(key, "position", "weight", "goal")
    running_totals = with_partitioned_running_totals(
        points, [key], ["position"], {"so_far": col("weight")}, store
    )
    selected = running_totals.filter(col("so_far") - col("weight") / 2 <= col("goal"))
    return selected.groupBy(key).agg(F.max("position").alias("cut"))
