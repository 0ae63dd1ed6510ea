from collections import Counter

import numpy as np
import pytest

from strayflow.llm.corpus import MIN_SURROGATE_ID
from strayflow.llm.embedding_dedup import PivotIndex, dedup_embeddings
from tests.llm.support import row_multiset, smallest_linked, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _make_similar_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = _normalize(
        noise - np.sum(noise * vectors, axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _dedup(spark, vectors: np.ndarray, index: PivotIndex = PivotIndex()):
    """Return the deduplication result sorted by ID and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32)
    actual = dedup_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), 0.9, index
    ).collect()
    normalized = _normalize(vectors.astype(float))
    return sorted(actual), (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(11)
    bases = _normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            bases,
            3 * _make_similar_vectors(bases[:1000], 0.9001, rng),
            _make_similar_vectors(bases[1000:], 0.8999, rng),
        ]
    )
    actual, adjacency = _dedup(spark, vectors)
    degrees = np.array([row.n_links for row in actual])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.97 * adjacency.sum() == 0.97 * 2000


@pytest.mark.parametrize("cosine", [0.80, 0.83])
def test_finds_all_edges_in_cluster_with_mean_similarity_below_threshold(spark, cosine):
    rng = np.random.default_rng(13)
    background = _normalize(rng.normal(size=(3000, 64)))
    cluster = np.sqrt(cosine) * background[0] + np.sqrt((1 - cosine) / 64) * rng.normal(
        size=(1500, 64)
    )
    actual, adjacency = _dedup(spark, np.vstack([cluster, background[1:]]))
    component_ids = smallest_linked(len(adjacency), zip(*np.nonzero(adjacency)))
    assert adjacency.sum() > 100
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(component_ids)
    ]


def test_counts_are_exact_for_dense_cluster_spanning_many_tiles(spark):
    rng = np.random.default_rng(12)
    background = _normalize(rng.normal(size=(300, 32)))
    tight, loose = (
        _make_similar_vectors(np.repeat(background[:1], 100, axis=0), cosine, rng)
        for cosine in (0.999, 0.975)
    )
    cluster = np.vstack([tight, loose])
    angles = np.arange(6)[:, None] * 0.3
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(np.vstack([background, cluster, cluster[:40], arc]))
    actual, adjacency = _dedup(spark, vectors, PivotIndex(slice_rows=48))
    component_ids = smallest_linked(len(adjacency), zip(*np.nonzero(adjacency)))
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(component_ids)
    ]


def test_large_tight_cluster_skips_pairwise_comparison(spark):
    noise_expr = "transform(sequence(1, 16), slot -> xxhash64(id, slot) / 9.3e18)"
    embedding_expr = f"IF(id < 100000, transform({noise_expr}, value -> 1 + value / 100), {noise_expr})"
    df = spark.range(100_500).selectExpr(
        "id AS vec_id", f"CAST({embedding_expr} AS array<float>) AS embedding"
    )
    cluster = dedup_embeddings(df).filter("vec_id < 100000")
    assert row_multiset(cluster, "n_links", "component_id") == {(99_999, 0): 100_000}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e30]),
        (None, [1e-44, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [0.0, 1.0])]
    actual = dedup_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA))
    expected = [(n, 0, n, True) for n in (*range(12), 22, 23, None)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    component_id_expr = f"IF(component_id < {MIN_SURROGATE_ID}, component_id, NULL)"
    assert row_multiset(
        actual.selectExpr("vec_id", "n_links", component_id_expr, "kept")
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert dedup_embeddings(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
