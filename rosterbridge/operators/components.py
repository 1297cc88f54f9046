"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases and paths shrink geometrically, so a path of a thousand edges converges in about
ten iterations. Neighbours are aggregated to their minimum rather than collected into lists, so
the cost of a high-degree node is linear in its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from rosterbridge.operators.joins import lookup
from rosterbridge.sinks.scratch import materialize, release


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbors = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(
        edges, min_neighbors.withColumnRenamed("node", "low"), ["low"], "left"
    ).select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup(edges, min_neighbors, ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge list, ignoring self-loops.

    A component's id is its minimum node. Each iteration is materialised to shared storage and
    released once the next is written, so losing an executor recomputes only part of one iteration.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def link_to_min_node(
    node_tokens: DataFrame, node_col: str, token_col: str
) -> DataFrame:
    """Return ``(node, lowest)`` edges from each token's other nodes to its minimum node.

    This connects all nodes that share a token with one edge per node instead of one per pair.
    """
    shared_tokens = (
        node_tokens.groupBy(token_col)
        .agg(F.min(node_col).alias("lowest"), F.max(node_col).alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    matched_nodes = lookup(node_tokens, shared_tokens, [token_col])
    return matched_nodes.filter(col(node_col) != col("lowest")).select(
        node_col, "lowest"
    )
