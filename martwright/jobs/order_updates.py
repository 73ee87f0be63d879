"""Maintain the latest row per order by upserting numbered batches of new and corrected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright, zeroifnull

from martwright.sources.datasets import SCHEMAS
from martwright.sources.schemas import DATE, INT, conform_to_schema, with_types
from martwright.sources.versioned import VersionedTable

_ORDERS_SCHEMA = with_types(SCHEMAS["shop_orders"], order_date=DATE, delivery=INT)

# IDs are partitioned in contiguous ranges of 2**16, so a batch of recent orders touches few partitions.
_RUN_BITS = 16
_NUM_PARTITIONS = 1024


def current_orders(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table holding the latest row per order, with its source batch number in ``delivery``."""
    partition_expr = pmod(
        shiftright(zeroifnull("order_id"), _RUN_BITS), _NUM_PARTITIONS
    ).cast("int")
    return VersionedTable(
        spark, path, _ORDERS_SCHEMA, ["order_id"], "id_run", partition_expr
    )


def upsert_order_batch(
    table: VersionedTable, orders: DataFrame, batch_number: int
) -> None:
    """Upsert a batch of orders, rewriting only the affected partitions.

    The entire row with the highest batch number is kept. Ties are broken by taking the greatest row,
    compared column by column with nulls lowest, so batches can be replayed or arrive out of order.
    Null IDs are treated as one order. The upsert is atomic and safe to retry if interrupted.
    """
    table.upsert(
        conform_to_schema(
            orders.withColumn("delivery", lit(batch_number)), _ORDERS_SCHEMA
        ),
        "delivery",
    )
