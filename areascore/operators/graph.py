"""Iterative graph algorithms on edge lists. Each iteration is checkpointed to truncate lineage."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.operators.joins import lookup_join
from areascore.runtime.limits import MAX_GROUP_ROWS
from areascore.runtime.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (``node``, ``other``) with its ``component``.

    The component id is an arbitrary member node. Each iteration merges every node into the
    neighbour with the smallest hash, which contracts the graph by a constant factor regardless of
    topology, so long chains need only a logarithmic number of iterations. Once the remaining edges
    fit within one task's row limit, they are resolved with union-find.
    """
    row_limit = MAX_GROUP_ROWS.get(edges.sparkSession)
    leader_mappings = []
    checkpointer = IterationCheckpointer()
    with checkpointer.next():
        edges = materialize(edges.select("node", "other"))
    for seed in count():
        leaders = materialize(_select_leaders(edges, seed))
        leader_mappings.append(leaders)
        with checkpointer.next():
            edges = materialize(_contract_edges(edges, leaders))
        if edges.count() <= row_limit:
            break
    labels = edges.coalesce(1).mapInArrow(_union_find, edges.schema)
    for leaders in reversed(leader_mappings):
        labelled = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def propagate_means(source_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate values breadth-first from ``source_nodes`` (``node``, ``value``).

    ``edges`` (``node``, ``other``) lists the neighbours of each node without a value. When first
    reached, a node takes the mean of its neighbours' available values and is not updated again.
    Returns ``node``, ``value``, ``hops`` and ``n_sources`` for all source and reached nodes.
    """
    initial = source_nodes.select(
        "node", "value", F.lit(0).alias("hops"), F.lit(0).alias("n_sources")
    )
    imputed, frontier = initial.limit(0), initial
    pending_edges = edges.select("node", "other")
    checkpointer = IterationCheckpointer()
    for hops in count(1):
        with checkpointer.next():
            # Join only the frontier: nodes adjacent to earlier values have already been imputed.
            frontier_values = frontier.select(F.col("node").alias("other"), "value")
            joined = materialize(
                lookup_join(pending_edges, frontier_values, ["other"], "left")
            )
            matched_by_node = joined.filter(F.col("value").isNotNull()).groupBy("node")
            means = matched_by_node.agg(
                F.avg("value"), F.lit(hops), F.count("*").cast("int")
            )
            imputed = materialize(imputed.union(means))
        frontier = imputed.filter(F.col("hops") == hops)
        if frontier.isEmpty():
            return initial.union(imputed)
        pending_edges = joined.drop("value").join(frontier, "node", "left_anti")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the smallest hash among itself and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    node, neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "other")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min(F.least(node, neighbour))["id"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("node", "other"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    endpoints = F.col("node_leader"), F.col("other_leader")
    cross_edges = edges.filter(endpoints[0] != endpoints[1])
    return cross_edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to one edge from each node to the root of its component."""
    parent: dict[object, object] = {}

    def find_root(node: object) -> object:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            parent[find_root(node)] = find_root(other)
    if parent:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=schema
        )
