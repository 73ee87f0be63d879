"""Submit independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.warehouse import Warehouse


def run_in_parallel[Result](
    spark: SparkSession, names: Collection[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action`` concurrently for each name. If one call fails, the others finish before the error is raised."""
    # Threads inherit the caller's job group, so cancelling the job cancels their work too.
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {name: pool.submit(make_inheritable(action), name) for name in names}
    return {name: future.result() for name, future in futures.items()}


def replace_tables(
    warehouse: Warehouse, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and overwrite tables concurrently, and return the stored tables by name."""
    return run_in_parallel(
        warehouse.spark,
        builders,
        lambda name: warehouse.replace(name, builders[name]()),
    )
