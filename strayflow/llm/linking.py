"""Cluster shingle sets into connected components by exact Jaccard similarity, using an inverted index.

The caller supplies two materialized tables:

* ``sets``: a unique ``node``, its representative document ``id``, and its sorted ``shingles``.
* ``postings``: a ``token`` under which a ``node`` is indexed, the node's set ``size``, the number of ``matches``
  (shared posting lists) required with a smaller set, and ``reach``: the maximum possible overlap with a set whose first
  shared token is this one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.errors import StrayflowError
from strayflow.llm.arrays import from_lists, bounds_to_row_indices
from strayflow.llm.components import EDGE_SCHEMA, connected_components
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize

LONG_POSTING_LIST_SIZE = 16
_SHINGLES_PER_CELL = 2_000_000


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold stored as a fraction, so that all comparisons use integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float) -> JaccardThreshold:
        if not 0 < threshold <= 1:
            raise StrayflowError("a similarity threshold lies above 0 and is at most 1")
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def met(self, overlap, size, other_size):
        """Return whether sets of these sizes meet the threshold when they share ``overlap`` shingles."""
        return overlap * (self.numerator + self.denominator) >= self.numerator * (
            size + other_size
        )

    def possible(self, overlap, size):
        """Return whether a set could meet the threshold with any other set by sharing ``overlap`` shingles."""
        return overlap * self.denominator >= self.numerator * size


def cluster_similar_sets(
    postings: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return ``node``, ``component`` and ``first_id`` (the component's smallest id) for every node that has an edge.

    Large near-duplicate clusters are never expanded into all pairs. Members of a long posting list are first compared
    with its leaders, and afterwards only nodes in different components are compared. The resulting components are the
    same as those of the full similarity graph.
    """
    leader_edges = _verify_pairs(_leader_pairs(postings, similarity), sets, similarity)
    initial_components = connected_components(leader_edges)
    node_postings = materialize(_group_postings_by_node(postings, initial_components))
    labeled_postings = node_postings.select(
        "node", "size", "component", F.inline("entries")
    )
    candidates = _filter_by_prefix_overlap(
        _candidate_pairs(labeled_postings, similarity), node_postings, similarity
    )
    edges = _verify_pairs(candidates, sets, similarity)
    components = connected_components(
        edges.unionByName(initial_components.toDF("node", "other"))
    )

    roots = components.selectExpr("component AS node", "component").distinct()
    members = materialize(
        components.unionByName(roots).join(sets.select("node", "id"), "node")
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("id").alias("first_id"))
    )
    return lookup_join(members, min_ids, ["component"]).select(
        "node", "component", "first_id"
    )


def _leader_pairs(postings: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Pair the members of each long posting list with the leaders of their own and adjacent size buckets.

    A leader is the member with the smallest ``size - reach``, such as the original among corrupted copies.
    """
    bucket_width = max(
        math.log(similarity.denominator / similarity.numerator) / 2, 0.01
    )
    bucketed = postings.withColumn("grade", F.floor(F.log("size") / bucket_width))
    leader = F.min(
        F.struct(F.col("size") - F.col("reach"), -F.col("size"), "node", "size")
    ).alias("leader")
    size_buckets = bucketed.groupBy("token", "grade").agg(
        leader, F.count("*").alias("members")
    )
    leaders = size_buckets.filter(F.col("members") > LONG_POSTING_LIST_SIZE).selectExpr(
        "token",
        "explode(sequence(grade - 1, grade + 1)) AS grade",
        "leader.node AS other",
        "leader.size AS other_size",
    )
    pairs = lookup_join(bucketed, materialize(leaders), ["token", "grade"]).filter(
        "node != other"
    )
    pairs = pairs.filter(
        similarity.met(
            F.least("reach", "other_size"), F.col("size"), F.col("other_size")
        )
    )
    return pairs.select("node", "other", "size").distinct()


def _group_postings_by_node(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Collect each node's postings into ``entries``, so its current ``component`` is joined only once per node."""
    entries = F.collect_list(F.struct("token", "reach", "matches")).alias("entries")
    node_postings = postings.groupBy("node").agg(F.max("size").alias("size"), entries)
    return node_postings.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _candidate_pairs(postings: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return cross-component pairs, larger set first, that share a posting list where both have enough ``reach``."""
    size = F.col("size")
    other_size = F.col("other_size")
    reach = F.col("reach")
    probes = postings.filter(similarity.possible(reach, size))
    index = postings.filter(similarity.met(reach, size, size)).selectExpr(
        "token",
        "component AS other_component",
        "node AS other",
        "size AS other_size",
        "reach AS other_reach",
    )
    can_match = (other_size <= size) & similarity.met(
        F.least("reach", "other_reach"), size, other_size
    )

    # Join probes to one summary per token, component and size first, then expand only the groups that could match.
    group_keys = ["token", "other_component", "other_size"]
    summaries = index.groupBy(group_keys).agg(F.max("other_reach").alias("other_reach"))
    candidate_groups = probes.join(summaries, "token").filter(
        (F.col("component") != F.col("other_component")) & can_match
    )
    hits = (
        candidate_groups.drop("other_reach")
        .join(index, group_keys)
        .filter(can_match)
        .filter("other_size < size OR other < node")
    )
    return hits.groupBy("node", "other", "size", "other_size").agg(
        F.min("matches").alias("matches")
    )


def _filter_by_prefix_overlap(
    pairs: DataFrame, node_postings: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Keep the pairs whose prefixes, each extended by ``matches - 1``, share at least ``matches`` tokens.

    The extra posting lists are checked only for existing pairs, so they can prune candidates but never add any.
    """

    def in_prefix(entry: Column) -> Column:
        return similarity.met(
            entry["reach"] + F.col("matches") - 1, F.col("size"), F.col("other_size")
        )

    node_postings = node_postings.select("node", "entries")
    joined = pairs.join(node_postings, "node").join(
        node_postings.toDF("other", "other_entries"), "other"
    )
    shared_tokens = F.array_intersect(
        *(F.filter(side, in_prefix)["token"] for side in ("entries", "other_entries"))
    )
    return joined.filter(F.size(shared_tokens) >= F.col("matches")).select(
        "node", "other", "size"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the pairs that meet the threshold.

    Pairs are hash-partitioned over a square grid, and each set is shuffled once to each cell that needs it.
    """
    pairs = materialize(pairs)
    total_shingles = pairs.agg(F.sum("size")).first()[0]
    if not total_shingles:
        return pairs.select("node", "other")
    grid_size = math.ceil(math.sqrt(2 * total_shingles / _SHINGLES_PER_CELL))
    cell = F.pmod(F.xxhash64("node"), F.lit(grid_size)) * grid_size + F.pmod(
        F.xxhash64("other"), F.lit(grid_size)
    )
    endpoints = pairs.select(
        cell.alias("cell"),
        F.expr("stack(2, node, other, other, NULL) AS (node, other)"),
    )
    cell_nodes = materialize(
        endpoints.groupBy("cell", "node").agg(F.collect_list("other").alias("others"))
    )

    def verify_cell(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        values, bounds = from_lists(members["shingles"])
        shingles = dict(zip(nodes.tolist(), np.split(values, bounds[1:-1])))
        others, bounds = from_lists(members["others"])
        nodes = nodes[bounds_to_row_indices(bounds)]
        is_match = [
            _meets_threshold(shingles[a], shingles[b], similarity)
            for a, b in zip(nodes.tolist(), others.tolist())
        ]
        return pa.table({"node": nodes[is_match], "other": others[is_match]})

    cells = lookup_join(sets.select("node", "shingles"), cell_nodes, ["node"]).groupBy(
        "cell"
    )
    # Materialize the edges: pipelining them into the next Python step would need a second Python worker per task.
    return materialize(cells.applyInArrow(verify_cell, EDGE_SCHEMA))


def _meets_threshold(
    left: np.ndarray, right: np.ndarray, similarity: JaccardThreshold
) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return similarity.met(
        np.count_nonzero(merged[1:] == merged[:-1]), len(left), len(right)
    )
