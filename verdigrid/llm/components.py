"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.frames import salted_join, checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest node id in it.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. In practice this takes
    a logarithmic number of iterations, and the edge count never increases.
    """
    edges = checkpoint_rows(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.selectExpr("low AS high", "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph held in one task's memory."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*"))
    )
    return (
        node_stats.toDF("node", "least", "degree")
        .filter("least < node AND degree > 1")
        .count()
        == 0
    )


def _with_min_neighbour(adjacency: DataFrame) -> DataFrame:
    node_stats = adjacency.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("least"), F.count("*").alias("degree")
    )
    return salted_join(adjacency, node_stats, "node", "degree", narrow=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_min_neighbour(_symmetrize_edges(edges)).filter("neighbour > node")
    return checkpoint_rows(
        adjacency.selectExpr("neighbour AS high", "least AS low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = _with_min_neighbour(edges.toDF("node", "neighbour"))
    new_edges = adjacency.selectExpr(
        "if(neighbour = least, node, neighbour) AS high", "least AS low"
    )
    return checkpoint_rows(new_edges.distinct())
