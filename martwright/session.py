"""SparkSession setup. The library also works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": False,
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # 1 MB of Parquet holds about 100,000 events, enough parsing work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Above this many groups, a task uses sort-based aggregation instead of holding one sketch per day or zone.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 1024,
}


def get_session(
    master: str | None = None, config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the web UI disabled. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
