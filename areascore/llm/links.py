"""Cluster near-duplicates into connected components without enumerating all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.operators.graph import connected_components
from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize


class UnionFind:
    """Union-find over a task's rows. Reduces any number of edges to at most ``size - 1``."""

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of corresponding rows in ``left`` and ``right``."""
        while (disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[disjoint]]
            right = self._root[right[disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each non-root row to its root, preserving connectivity."""
        rows = np.flatnonzero(self._root != np.arange(len(self._root)))
        return rows, self._root[rows]


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum member id in each connected component.

    Each member has a ``node``, which any number of duplicates may share, and ``edges`` contains
    ``(node, other)`` pairs. Only nodes with duplicates or edges are included in the final lookup.
    """
    nodes = members.groupBy("node").agg(
        F.min(id_column).alias("least"), F.count("*").alias("n")
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    clustered = materialize(
        labelled.filter((F.col("n") > 1) | F.col("component").isNotNull())
    )
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    component_ids = clustered.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    node_components = lookup_join(clustered, component_ids, ["component"]).select(
        "node", "component_id"
    )
    joined = lookup_join(members, node_components, ["node"], "left")
    return joined.withColumn("component_id", F.coalesce("component_id", id_column))
