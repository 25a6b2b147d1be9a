"""Connected components for graphs of any size and topology."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from txnsieve.operators.joins import GROUP_ROWS, GroupTable
from txnsieve.workspace import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(node, other)`` to ``root``, its component's minimum node. Roots are omitted.

    Alternates small-star and large-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until every component is a star. Each step finds a node's minimum neighbour using partial
    aggregation and joins it back with high-degree nodes salted, so no task receives a whole large neighbourhood.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    edges_df = input_edges_df.filter(node != other).select(
        greatest(node, other), least(node, other)
    )
    for is_small_star in itertools.cycle((True, False)):
        edges_df = materialize(edges_df.toDF("node", "other").distinct(), "edges")
        reversed_edges_df = edges_df.select(other.alias("node"), node.alias("other"))
        nodes_df = (
            edges_df.union(reversed_edges_df)
            .groupBy("node")
            .agg(F.min(other).alias("least"), count("*").alias(GROUP_ROWS))
        )
        nodes_df = materialize(nodes_df, "nodes")
        if nodes_df.filter((min_neighbour < node) & (col(GROUP_ROWS) > 1)).isEmpty():
            return edges_df.toDF("node", "root")
        neighbourhoods = GroupTable.measure(nodes_df, ["node"])
        if is_small_star:
            edges_df = neighbourhoods.join_to(edges_df, "inner").select(
                when(other == min_neighbour, node).otherwise(other), min_neighbour
            )
        else:
            edges_df = neighbourhoods.join_to(reversed_edges_df, "inner").select(
                other, least(min_neighbour, node)
            )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` with a task-local union-find and return each node's minimum connected node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
