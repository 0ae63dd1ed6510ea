"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize

EDGE_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 1_000_000


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)`` via the ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into stars, connecting every node to the smallest node of its local component."""

    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("node", "other")
                for batch in buffer
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= links_per_task:
            yield contract(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield contract(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, points)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return node_stats.filter("points = 1 AND links > 1").isEmpty()


def _link_to_min_neighbor(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbor of its smaller endpoint."""
    min_neighbors = materialize(
        edges.groupBy("node").agg(F.min("other")).toDF("other", "onward")
    )
    return lookup_join(edges, min_neighbors, ["other"], "left").selectExpr(
        "node", "coalesce(onward, other) AS other"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it can reach. Component roots are omitted.

    Alternates the large-star and small-star operations of Kiveris et al. (2014), with small-star extended to all edges
    available to a task. Edges are contracted before the shuffle, so high-degree nodes do not overload any task.
    """
    contract_partition = partial(_contract_to_stars, links_per_task=links_per_task)
    edges = edges.select("node", "other")
    while True:
        edges = materialize(edges.mapInArrow(contract_partition, EDGE_SCHEMA))
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        partitioned_edges = edges.repartitionById(
            num_partitions, F.hash("node")
        ).sortWithinPartitions("node")
        edges = materialize(
            partitioned_edges.mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _link_to_min_neighbor(edges)
