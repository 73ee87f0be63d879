"""Partition documents into equal-sized shards with a k-d tree over metadata, using only DataFrame operations.

Each shard covers a bounding box in the metadata space, so a reader that filters on one language or
length range can skip most shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType

from martwright.functions.numeric import divide_truncated, finite
from martwright.llm.columns import pack, unpack
from martwright.llm.quantiles import weighted_cutoffs
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.sources.scratch import Store, working_tables

_ID_BYTES = 8


def stored_size(text: Column) -> Column:
    """Return a document's size in a shard, in bytes: its text (0 if null) plus its id."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + _ID_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = 256 << 20,
    size: Column | None = None,
    group: Column | None = None,
    max_group_share: float = 0.01,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it (by ``doc_id``, nulls last), both zero-based.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. Each tree node
    is split along whichever of ``dimensions`` has the widest range relative to the whole corpus, at the
    median weighted by ``size``, or at the proportional quantile for an odd number of shards.
    Numeric values are used as is, with null and NaN treated as 0. Other values are hashed.

    Rows with the same ``group`` (by default, the text) and size are colocated at their minimum
    coordinates. A group is only split if it exceeds both the largest document and ``max_group_share`` of
    a shard. Its pieces stay within that limit, and no shard deviates from its target by much more than the
    limit. Duplicate rows each get a slot. With fewer groups than shards, some shards stay empty.
    """
    data_types = [field.dataType for field in docs.select(*dimensions).schema]
    size = (
        stored_size(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(1))
    )
    packed_df = pack(
        docs,
        doc_id=col("doc_id"),
        size=size,
        group=xxhash64("text" if group is None else group, size),
        place=array(*map(_coordinate, dimensions, data_types)),
    )
    id_order = asc_nulls_last("doc_id")
    with working_tables(docs.sparkSession) as store:
        rows_df = store(packed_df)
        total_size, max_doc_size = (
            value or 1 for value in rows_df.agg(F.sum("size"), F.max("size")).first()
        )
        shards = shards or math.ceil(total_size / target_bytes)
        rows_per_piece = divide_truncated(
            lit(max(max_doc_size, int(max_group_share * total_size / shards))),
            col("size"),
        )
        rows_df = with_partitioned_running_totals(
            rows_df, ["group"], [id_order, "place"], {"copy": lit(1)}, store
        )
        rows_df = store(
            rows_df.withColumn(
                "piece", divide_truncated(col("copy") - 1, rows_per_piece)
            )
        )

        min_coordinates = array(
            *(F.min(col("place")[axis]) for axis in range(len(dimensions)))
        )
        points_df = rows_df.groupBy("group", "piece").agg(
            F.sum("size").alias("weight"), min_coordinates.alias("place")
        )
        leaves_df = _assign_leaf_shards(points_df, len(dimensions), shards, store)
        assigned_df = rows_df.join(leaves_df, ["group", "piece"]).select(
            "row", "shard", "doc_id", "group", "copy"
        )
        numbered_df = with_partitioned_running_totals(
            assigned_df, ["shard"], [id_order, "group", "copy"], {"slot": lit(1)}
        )
    return unpack(numbered_df, shard=col("shard"), slot=col("slot") - 1)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory: one Parquet file per ``shard=N``, sorted by slot."""
    assigned_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _coordinate(value: Column, kind: DataType) -> Column:
    if isinstance(kind, NumericType):
        return coalesce(finite(value.cast("double")), lit(0.0))
    return F.hash(value).cast("double")


def _assign_leaf_shards(
    points_df: DataFrame, num_dimensions: int, shards: int, store: Store
) -> DataFrame:
    """Build the k-d tree level by level. A node is identified by its first ``shard`` and covers ``span`` shards."""
    points_df = store(points_df.withColumns({"shard": lit(0), "span": lit(shards)}))
    extents = [
        F.max(col("place")[axis]) - F.min(col("place")[axis])
        for axis in range(num_dimensions)
    ]
    relative_extents = array(
        *(
            extent / (global_extent or 1.0)
            for extent, global_extent in zip(extents, points_df.agg(*extents).first())
        )
    )
    widest_axis = (
        array_position(relative_extents, array_max(relative_extents)) - 1
    ).cast("int")
    position = struct(col("place")[col("axis")].alias("coordinate"), "group", "piece")
    left_span = shiftright("span", 1)

    for _ in range((shards - 1).bit_length()):
        nodes = points_df.filter(col("span") > 1).groupBy("shard", "span")
        target_weight = F.sum("weight") / col("span") * left_span
        nodes = store(
            nodes.agg(widest_axis.alias("axis"), target_weight.alias("goal")).drop(
                "span"
            )
        )
        # Both broadcast tables have one row per node, so they have fewer rows than there are shards.
        projected_df = points_df.join(broadcast(nodes), "shard").withColumn(
            "position", position
        )
        splits_df = store(
            nodes.join(weighted_cutoffs(projected_df, "shard", store), "shard").drop(
                "goal"
            )
        )
        is_left = position <= col("cut")
        child_columns = {
            "shard": when(is_left, col("shard")).otherwise(col("shard") + left_span),
            "span": when(is_left, left_span).otherwise(col("span") - left_span),
        }
        points_df = (
            points_df.join(broadcast(splits_df), "shard", "left")
            .withColumns(child_columns)
            .drop("axis", "cut")
        )
    return points_df.select("group", "piece", "shard")
