"""Tests for the quality rules and the quality classifier."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from strayflow.llm import queries
from strayflow.llm.quality_classifier import classify_quality, fit_discriminant
from strayflow.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    robust_estimates,
)
from strayflow.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_corpus,
    random_text,
    table,
    split_words,
)


def _base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def _make_symbol_heavy_text(seed) -> str:
    """Generate synthetic text with a high symbol-to-word ratio."""
    return random_text(seed, 80).replace(" ", "### ")


def _read_labels(sample_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


def test_edge_case_counts_on_corpus_too_small_for_outlier_detection(spark):
    boundary_text = f"a b c d e {random_text(1, 40)} a b c d e"
    rows = [
        (1, boundary_text),
        (2, boundary_text.replace(random_text(1, 1), "")),
        (3, "a\n \n \na\nA\na\r\na"),
        (4, "z " * 6),
    ]
    rows += EDGE_CASE_ROWS
    result_df = evaluate_quality(make_corpus(spark, rows))
    expected_counts = [(doc_id, *_base_counts(text)) for doc_id, text in rows]
    assert row_multiset(result_df) == Counter(
        (*row, not row[-1], None) for row in expected_counts
    )


def test_quality_verdicts_on_sample_corpus(spark, sample_dir, sample_texts):
    results = queries.quality_verdicts(spark, sample_dir).collect()
    labels = _read_labels(sample_dir)
    assert {row.doc_id: tuple(row[1:7]) for row in results} == {
        n: _base_counts(text) for n, text in sample_texts.items()
    }
    evaluated_rows = [
        row for row in results if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in evaluated_rows if labels[row.doc_id] == 1]) > 0.98
    )
    assert (
        np.mean([row.kept for row in evaluated_rows if labels[row.doc_id] == 0]) < 0.15
    )


def test_outliers_are_detected_per_language_and_source(spark):
    inliers = [(n, random_text(n, 80), "en", None) for n in range(300)]
    inliers += [(n, _make_symbol_heavy_text(n), "en", "wiki") for n in range(300, 345)]
    inliers += [
        (500, random_text("small source", 80), "en", "blog"),
        (None, random_text("small language", 80), None, None),
    ]
    outliers = [
        (300, _make_symbol_heavy_text(300), "en", None),
        (501, _make_symbol_heavy_text(1), "en", "blog"),
        (None, _make_symbol_heavy_text(2)),
        (502, None),
    ]
    outliers += [
        (
            503,
            " ".join(word for word in random_text(3, 12).split() for _ in range(2)),
            "en",
            None,
        )
    ]
    docs_df = make_corpus(spark, inliers + outliers)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and row_multiset(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == Counter(inliers)


def test_robust_estimates_tolerate_20_percent_outliers(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([10, -5], covariance, 4000),
            rng.normal([6, 1], 0.3, (1000, 2)),
        ]
    )
    points_df = create_local_dataframe(
        spark,
        [(1, point) for point in points.tolist()],
        "pool bigint, vector array<double>",
    )
    ((_, mean, factor),) = robust_estimates(points_df, np.full(2, 1e-3)).collect()
    factor = np.reshape(factor, (2, 2))
    estimated_cov = np.linalg.inv(factor.T @ factor)
    assert mean == pytest.approx([10, -5], abs=0.15)
    assert estimated_cov / estimated_cov[1, 1] == pytest.approx(covariance, rel=0.1)
    distances = np.linalg.norm((points - mean) @ factor.T, axis=1)
    assert distances[:4000].max() < distances[4000:].min()


def test_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(9)
    classes = [
        rng.normal(size=(size, 3)) @ rng.normal(size=(3, 3)) + label
        for label, size in enumerate((80, 200))
    ]
    rows = [
        (label, point)
        for label, points in enumerate(classes)
        for point in points.tolist()
    ]
    train_df = create_local_dataframe(spark, rows, "label int, vector array<double>")
    scores = [
        row.score
        for row in fit_discriminant(train_df, 3, pooling=0.2, shrinkage=0.1)
        .score(train_df)
        .collect()
    ]

    all_points = np.vstack(classes)
    covariances = [np.cov(points.T, bias=True) for points in classes]
    densities = []
    for points, class_cov in zip(classes, covariances):
        pooled_cov = (
            0.8 * class_cov + 0.2 * (80 * covariances[0] + 200 * covariances[1]) / 280
        )
        shrunk_cov = 0.9 * pooled_cov + np.diag(0.1 * all_points.var(axis=0) + 1e-4)
        centered = all_points - points.mean(axis=0)
        exponent = -0.5 * np.sum(
            centered @ np.linalg.inv(shrunk_cov) * centered, axis=1
        )
        densities.append(
            (len(points) + 1) * np.exp(exponent) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert scores == pytest.approx(densities[1] / sum(densities), rel=1e-6, abs=1e-12)


def test_held_out_accuracy(spark, sample_dir):
    results = queries.quality_scores(spark, sample_dir).collect()
    labels = _read_labels(sample_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in results
    )
    held_out_rows = [row for row in results if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_held_out_duplicate_and_null_labels_do_not_affect_scores(spark):
    docs_df = make_corpus(
        spark,
        [
            *(
                (n, random_text(n, 80) if n % 3 else _make_symbol_heavy_text(n))
                for n in range(60)
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    noisy_labels = [
        (n, 1 - label if zlib.crc32(str(n).encode()) % 5 == 0 else label)
        for n, label in labels
    ]
    noisy_labels += [*noisy_labels[:20], (9004, None), (9006, 7), (None, 1), (777, 0)]
    baseline_results, noisy_results = (
        sorted(
            classify_quality(
                docs_df, table(spark, label_rows, "doc_id bigint, quality int")
            ).collect(),
            key=repr,
        )
        for label_rows in (labels, noisy_labels)
    )
    assert len(baseline_results) == docs_df.count() and all(
        0 <= row.score <= 1 for row in baseline_results
    )
    assert [row.score for row in noisy_results] == pytest.approx(
        [row.score for row in baseline_results]
    )
    scores = {row.doc_id: row.score for row in baseline_results}
    assert scores[9001] == scores[9002] and all(
        (scores[n] > 0.5) == label for n, label in labels
    )


def test_empty_tables(spark):
    empty_labels_df = table(spark, [], "doc_id bigint, quality int")
    assert (
        evaluate_quality(make_corpus(spark, [])).collect()
        == classify_quality(make_corpus(spark, []), empty_labels_df).collect()
        == []
    )
    assert set(
        row_multiset(
            classify_quality(make_corpus(spark, EDGE_CASE_ROWS), empty_labels_df),
            "score",
        )
    ) == {(0.5,)}
