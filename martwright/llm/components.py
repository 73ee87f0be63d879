"""Fully distributed connected components by iterative graph contraction, materializing each iteration."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from martwright.operators.skew import join_lookup
from martwright.sources.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the id of a representative node.

    Each iteration maps every node to the minimum of itself and its neighbours, then drops the
    resulting self-loops. Iterations alternate between id order, which contracts a star centred on its
    smallest node in one step, and pseudorandom order, which shrinks any graph by a constant factor.
    """
    mappings = []
    for iteration in itertools.count():
        neighbours = edges.select(
            explode(array("a", "b")).alias("node"), array("a", "b").alias("ends")
        )
        neighbours = neighbours.select("node", explode("ends").alias("other"))
        sort_key = xxhash64(lit(iteration), "other") if iteration % 2 else col("other")
        mappings.append(
            store(
                neighbours.groupBy("node").agg(
                    min_by("other", sort_key).alias("component")
                )
            )
        )
        edges = store(
            relabel(relabel(edges, "b", mappings[-1]), "a", mappings[-1])
            .filter("a != b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = store(relabel(mapping, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes keep their own id."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_component")
    )
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, coalesce("_component", column))
        .select(df.columns)
    )
