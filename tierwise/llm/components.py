"""Connected components, computed locally for a small adjacency matrix or distributed for an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.expressions import aggregate_for_skew_join, disable_broadcast
from tierwise.sources.scratch import materialize


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean adjacency matrix with the smallest row index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``.

    ``edges`` has the same two columns, with root as the smaller endpoint. Large-star and small-star steps alternate
    (Kiveris et al., 2014), so long chains shrink geometrically and no task has to collect a node's adjacency list.
    """
    edges = edges.select("node", "root")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return disable_broadcast(
        aggregate_for_skew_join(edges, ["node"], sf.min("root").alias("smallest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(sf.expr("any(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
