"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobalake.llm.common import BROADCAST_ROWS, bounded_broadcast, stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least one that it is linked with over the edges ``a, b``."""
    first = np.arange(n)
    while True:
        least = np.minimum(first[a], first[b])
        lower = first.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def group_rows(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """``rows`` (with ``row`` and ``id``) and their groups over ``edges`` (``a, b``, two rows each).

    ``component_id`` is the smallest id of a row's component; ``kept`` marks one row of each
    component, the one with that id (the first such row if ids repeat; rows without an id come
    last). ``rows`` must be a stored table.
    """
    linked = connected_components(edges)
    linked = linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
    placed = stored(linked.withColumnRenamed("node", "row").join(rows.select("row", "id"), "row"), "linked")
    heads = placed.groupBy("component").agg(F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("head"))
    labels = placed.join(bounded_broadcast(stored(heads, "heads")), "component").select(
        "row", "component_id", (F.col("row") == F.col("head")).alias("kept"), F.lit(True).alias("labelled"))
    return (rows.join(bounded_broadcast(stored(labels, "labels")), "row", "left")
            .withColumns({"component_id": F.when(F.col("labelled"), F.col("component_id")).otherwise(F.col("id")), "kept": F.coalesce("kept", F.lit(True))})
            .drop("labelled"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``) but the least of each component,
    which names it.

    Each round links every node's larger neighbours, then its smaller ones, to the least node
    near it, until all edges lead to the least node of their component. The number of
    rounds grows with the logarithm of the longest path. No node's neighbours are gathered in
    one place: the least neighbour is an aggregate, joined back to the edges.
    """
    def smaller_last(a: str, b: str) -> list:
        return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]

    def held(least: DataFrame) -> DataFrame:
        """The least neighbours in a form that hot nodes can be joined with: they are at most twice as
        many as edges, so few are copied to all tasks; a stored table lets Spark split hot nodes."""
        return F.broadcast(least) if 2 * known[0] <= BROADCAST_ROWS else stored(least, "least")

    pairs = stored(edges.select(*smaller_last("a", "b")).where("u != v").distinct(), "edges")
    known = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        known = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = held(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        least = held(large.groupBy("u").agg(F.min("v").alias("m")))
        moved = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "edges")
