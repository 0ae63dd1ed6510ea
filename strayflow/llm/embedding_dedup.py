"""Embedding deduplication by cosine similarity, using a pivot-permutation index (Amato and Savino, 2008).

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the inverted lists of the
first few. Similar vectors have similar signatures, so candidate pairs are members of the same list that share enough
pivots. Each candidate is verified by its cosine similarity in double precision. Tasks emit only match counts and
spanning edges, never the pairs themselves.

Pivots are at least twice the threshold angle apart. Otherwise a dense cluster would contain many nearly equidistant
pivots, whose mostly random order would separate matching vectors. The spacing keeps its members in the same lists.

The vectors within half the threshold angle of their nearest *center* form its *core*. By the triangle inequality, any
two of them match, so large groups of near-duplicates are counted rather than compared pairwise. Centers come from the
same sample as the pivots but need only be the threshold angle apart, so such a group inside a cluster also gets one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.llm.arrays import from_lists, bounds_to_row_indices, to_lists
from strayflow.llm.components import connected_components, min_reachable_nodes
from strayflow.llm.corpus import id_or_surrogate
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize, scratch_scope

# Cap the total number of values across all pivots to limit the broadcast size.
MAX_PIVOT_VALUES = 1 << 23
_MAX_SCORES_PER_BATCH = 1 << 22
# Pivot similarities are computed in single precision; this margin keeps each core safely within its angle.
_CORE_MARGIN = 1e-3
_LINK_COUNT_SCHEMA = "node bigint, other bigint, links bigint"


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Up to ``pivots_per_root * sqrt(n)`` pivots are sampled by hash from the ``n`` distinct vectors. A vector's signature
    is its ``described_by`` nearest pivots, and it is indexed under the first ``listed_under`` of them. Two vectors in
    the same inverted list are a candidate pair if their signatures share at least ``min_shared`` pivots. Lists are
    split into slices of about ``slice_rows`` vectors, and a task holds two slices at a time.
    """

    pivots_per_root: float = 8.0
    described_by: int = 24
    listed_under: int = 7
    min_shared: int = 5
    slice_rows: int = 1024


def dedup_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Flag near-duplicates by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Candidate pairs match if their cosine similarity is at least ``threshold``. ``n_links`` is the number of other rows
    that a row matches, ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that is
    the row's own id. Identical vectors, including duplicate rows, always match. Vectors of different dimensions never
    match, nor do those that are null, empty or zero or contain a null or non-finite value. A null id is replaced by a
    surrogate id of at least 2**62, derived from the vector. Extra columns are ignored, and empty input returns an empty
    result.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    keyed_df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        id_or_surrogate("vec_id", F.col("embedding")).alias("id"),
        F.when(F.expr(is_valid), digest).alias("digest"),
        "embedding",
    )
    with scratch_scope(embeddings.sparkSession) as keep_result:
        grouped = keyed_df.filter("digest IS NOT NULL").groupBy("digest", "embedding")
        distinct_df = grouped.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        nodes = materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )

        indexed_df = materialize(
            _assign_pivots_and_cores(
                nodes, _sample_centers(nodes, index, threshold), index, threshold
            )
        )
        tiles = _build_tiles(indexed_df, index).groupBy(
            "dims", "pivot", "left", "right"
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: _compare_tile(tile, threshold, index), _LINK_COUNT_SCHEMA
        )
        edges = materialize(tile_edges.unionByName(_core_links(indexed_df)))

        components = connected_components(edges.filter("node != other"))
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        joined_df = (
            nodes.drop("embedding")
            .join(components, "node", "left")
            .join(degrees, "node", "left")
        )
        member_exprs = (
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + weight - 1 AS n_links",
        )
        members = materialize(
            joined_df.selectExpr("digest", "id", *member_exprs).filter("n_links > 0")
        )
        min_ids = materialize(
            members.groupBy("component").agg(F.min("id").alias("first_id"))
        )
        matches = materialize(
            lookup_join(members, min_ids, ["component"]).select(
                "digest", "n_links", "first_id"
            )
        )
        result_exprs = (
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first_id, id) AS component_id",
        )
        result_df = lookup_join(keyed_df.drop("embedding"), matches, ["digest"], "left")
        return keep_result(
            result_df.selectExpr(
                "vec_id", *result_exprs, "id = coalesce(first_id, id) AS kept"
            )
        )


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix, L2-normalizing and then truncating or zero-padding to ``dims``."""
    values, bounds = from_lists(column)
    row_idx = bounds_to_row_indices(bounds)
    values = values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), bounds[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values * values, bounds[:-1]))[row_idx]
    if (np.diff(bounds) == dims).all():
        return values.reshape(-1, dims)
    col_idx = np.arange(len(values)) - bounds[row_idx]
    matrix = np.zeros((len(bounds) - 1, dims))
    matrix[row_idx[col_idx < dims], col_idx[col_idx < dims]] = values[col_idx < dims]
    return matrix


def _sample_centers(
    nodes: DataFrame, index: PivotIndex, threshold: float
) -> np.ndarray:
    """Sample a bounded number of centers. Near-duplicate centers would split a core, so only the first is kept."""
    num_nodes, dims = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_nodes:
        return np.ones((1, 1), np.float32)
    sample_size = max(
        1,
        min(
            math.ceil(index.pivots_per_root * math.sqrt(num_nodes)),
            MAX_PIVOT_VALUES // dims,
        ),
    )
    # Prefilter so that each task does not send a full sample of its own.
    prefiltered_df = nodes.filter(
        F.pmod("digest.low", F.lit(num_nodes)) < 2 * sample_size + 64
    )
    sample_table = (
        prefiltered_df.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    sample = _to_unit_vectors(sample_table["embedding"], dims).astype(np.float32)
    return sample[_distinct_vector_indices(sample, threshold)]


def _distinct_vector_indices(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of unit vectors whose cosine similarity to every earlier vector is below ``threshold``."""
    step = max(1, _MAX_SCORES_PER_BATCH // len(vectors))
    masks = (
        np.tril(vectors[i : i + step] @ vectors.T >= threshold, i - 1)
        for i in range(0, len(vectors), step)
    )
    return np.flatnonzero(~np.concatenate([mask.any(axis=1) for mask in masks]))


def _assign_pivots_and_cores(
    nodes: DataFrame, centers: np.ndarray, index: PivotIndex, threshold: float
) -> DataFrame:
    """Add each vector's ``nearest`` pivot indices, ordered by distance, and its ``core`` (-1 if it has none)."""
    dims = centers.shape[1]
    core_threshold = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    pivots = _distinct_vector_indices(centers, 2 * max(threshold, 0) ** 2 - 1)
    centers_broadcast = nodes.sparkSession.sparkContext.broadcast(centers)
    top_k = min(index.described_by, len(pivots))
    step = max(1, _MAX_SCORES_PER_BATCH // len(pivots))

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            cosines = (
                _to_unit_vectors(chunk["embedding"], dims).astype(np.float32)
                @ centers_broadcast.value.T
            )
            distances = -cosines.take(pivots, axis=1)
            nearest = np.argpartition(distances, top_k - 1, axis=1)[:, :top_k]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            in_core = (cosines.max(axis=1) >= core_threshold) & (
                chunk["embedding"].value_lengths().to_numpy() == dims
            )
            ranked = chunk.append_column(
                "nearest", to_lists(nearest.ravel(), np.arange(len(chunk) + 1) * top_k)
            )
            yield ranked.append_column(
                "core",
                pa.array(np.where(in_core, cosines.argmax(axis=1), -1), pa.int32()),
            )

    vectors = nodes.select("node", "weight", "embedding")
    return vectors.mapInArrow(
        index_batches, f"{vectors.schema.toDDL()}, nearest array<int>, core int"
    )


def _core_links(indexed_df: DataFrame) -> DataFrame:
    """Connect each core member to the core's smallest node, and count the rows it matches within the core."""
    members = indexed_df.filter("core >= 0")
    cores = materialize(
        members.groupBy("core").agg(
            F.sum("weight").alias("total"), F.min("node").alias("other")
        )
    )
    return lookup_join(members, cores, ["core"]).selectExpr(
        "node", "other", "total - weight AS links"
    )


def _build_tiles(indexed_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Replicate each inverted list entry to every tile (a pair of slices from its list) that includes its slice.

    The largest core of an oversized list gets dedicated slices, numbered last, which are not paired with each other.
    """
    pivot = F.explode(F.slice("nearest", 1, index.listed_under)).alias("pivot")
    entries = indexed_df.select("*", F.size("embedding").alias("dims"), pivot)
    core_counts = entries.groupBy("dims", "pivot", "core").agg(
        F.count("*").alias("rows")
    )
    list_stats = core_counts.groupBy("dims", "pivot").agg(
        F.expr("sum(rows) AS rows"),
        F.expr("max(IF(core >= 0, rows, 0)) AS flood_rows"),
        F.expr("max_by(core, IF(core >= 0, rows, NULL)) AS flood"),
    )
    oversized_lists = list_stats.filter(F.col("rows") > index.slice_rows).selectExpr(
        "dims",
        "pivot",
        "flood",
        f"ceil(flood_rows / {index.slice_rows}) AS flood_slices",
        f"ceil((rows - flood_rows) / {index.slice_rows}) AS other_slices",
    )
    sliced_df = lookup_join(
        entries, materialize(oversized_lists), ["dims", "pivot"], "left"
    )
    paired_df = (
        sliced_df.fillna({"flood_slices": 0, "other_slices": 1})
        .filter("other_slices > 0")
        .selectExpr(
            *entries.columns,
            "IF(core = flood, other_slices + pmod(hash(node), flood_slices), pmod(hash(node), other_slices)) AS slice",
            "explode(sequence(0L, other_slices + IF(core = flood, 0, flood_slices) - 1)) AS partner",
        )
    )
    return paired_df.withColumns(
        {"left": F.least("slice", "partner"), "right": F.greatest("slice", "partner")}
    )


def _candidate_mask(
    left: np.ndarray, right: np.ndarray, pivot: int, index: PivotIndex
) -> np.ndarray:
    """Return a mask of the ``left``-``right`` signature pairs that share enough pivots and no earlier inverted list."""
    pivots, pivot_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(pivot_indices.reshape(-1, left.shape[1]), [len(left)])
    col_idx = np.arange(len(right))[:, None]
    in_signature, in_earlier_list = np.zeros((2, len(pivots), len(right)), np.uint8)
    in_signature[right, col_idx] = 1
    in_earlier_list[right[:, : index.listed_under], col_idx] = (
        pivots[right[:, : index.listed_under]] < pivot
    )
    num_shared_pivots = sum(in_signature[left_pivots] for left_pivots in left.T)
    num_earlier_lists = sum(
        in_earlier_list[left_pivots] for left_pivots in left.T[: index.listed_under]
    )
    return (num_shared_pivots >= min(index.min_shared, left.shape[1])) & (
        num_earlier_lists == 0
    )


def _compare_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Return each matched node's count of matching rows in the tile and the first node of its local component."""
    dims, pivot, *slice_ids = (
        tile[name][0].as_py() for name in ("dims", "pivot", "left", "right")
    )
    left, right = (
        np.flatnonzero(tile["slice"].to_numpy() == slice_id) for slice_id in slice_ids
    )
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    vectors = _to_unit_vectors(tile["embedding"], dims)
    signatures = from_lists(tile["nearest"])[0].reshape(len(tile), -1)

    cores = tile["core"].to_numpy()
    no_shared_core = (cores[left, None] != cores[right]) | (cores[right] < 0)
    candidates = no_shared_core & _candidate_mask(
        signatures[left], signatures[right], pivot, index
    )
    row_idx, col_idx = np.nonzero(
        np.triu(candidates, 1) if slice_ids[0] == slice_ids[1] else candidates
    )
    # When candidates are dense, a single matrix product is cheaper than gathering the vectors of each pair.
    if len(row_idx) * dims > candidates.size:
        cosines = (vectors[left] @ vectors[right].T)[row_idx, col_idx]
    else:
        cosines = np.einsum("ij,ij->i", vectors[left[row_idx]], vectors[right[col_idx]])
    src = left[row_idx[cosines >= threshold]]
    dst = right[col_idx[cosines >= threshold]]

    degrees = np.bincount(src, weights[dst], len(tile)) + np.bincount(
        dst, weights[src], len(tile)
    )
    roots = nodes[min_reachable_nodes(len(tile), src, dst)]
    return pa.table(
        {"node": nodes, "other": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)
