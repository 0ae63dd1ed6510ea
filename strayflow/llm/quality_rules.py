"""Filter out documents whose text statistics are outliers for their language and source.

The baseline is a regularised minimum covariance determinant (MCD) estimate (Rousseeuw and Van Driessen, 1999): the mean
and covariance of the most concentrated subset of a document pool, which is robust to outliers. Each concentration step
(C-step) is one aggregation over all documents, and the estimates stay in a DataFrame, so there is no limit on pool size
or on the number of pools.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.corpus import IDENTITY_COLUMNS, select_keyed_texts, join_findings
from strayflow.llm.gaussians import (
    inverse_cholesky,
    mean_and_covariance,
    moment_sums,
    squared_distance,
)
from strayflow.llm.text_statistics import statistic_vector, with_counts
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize, scratch_scope

# Features used for outlier detection, each with a deviation that is always tolerated. Its square is added to the variance:
# most prose has no symbols or digits, so a single occurrence would otherwise give an infinite distance.
TOLERANCES = {
    "word_length": 0.06,
    "short_words": 0.05,
    "symbols": 0.04,
    "punctuation": 0.05,
    "capitals": 0.07,
    "digits": 0.09,
    "stutters": 0.04,
    "repeated_lines": 0.10,
    "repeated_words": 0.08,
}
_DIMS = len(TOLERANCES)
_POOLS = ("source_pool", "language_pool", "corpus_pool")
_ESTIMATE_SCHEMA = "pool bigint, mean array<double>, factor array<double>, log_determinant double, settled boolean"
_SHELLS_PER_DOUBLING = 16
_RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "distance",
)


@dataclass(frozen=True)
class QualityRule:
    """Thresholds and estimator settings for quality filtering.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    repeated words. The remaining texts form the pools. Each estimate uses the ``support`` fraction of its pool and is
    refined until its log determinant decreases by less than ``settled_within``, for at most ``max_steps`` iterations.
    A text is an outlier if the tail probability of its distance under a Gaussian model is below ``tail``.

    A source with fewer than ``min_pool`` documents in a language falls back to the language pool, and a language below
    that size falls back to the whole corpus. If the corpus is also too small, no outliers are flagged.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    tail: float = 1e-5
    min_pool: int = 40
    settled_within: float = 0.01
    max_steps: int = 10


def evaluate_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` for each input row.

    ``docs`` must also have ``lang`` and ``source``, where null is treated as a regular value. Null or empty texts have
    no words and fail the base rules. Texts are never truncated. A distance equal to the cutoff is not an outlier, and
    the distance is null if no pool is large enough. Duplicate rows each contribute to the estimates and get the same
    result. Ids, including null ids, do not affect the result. Extra columns are ignored; empty input gives empty output.
    """
    return _apply_quality_rules(docs, rule).select("doc_id", *_RESULT_COLUMNS)


def drop_low_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    rejected = materialize(
        _apply_quality_rules(docs, rule)
        .filter("NOT kept")
        .select(*IDENTITY_COLUMNS, "source_pool")
        .distinct()
    )
    return join_findings(
        docs, rejected, "left_anti", source_pool=_pool_key("lang", "source")
    ).select("doc.*")


def _pool_key(*columns: str) -> Column:
    key_parts = [
        part
        for name in columns
        for part in (F.isnull(name), F.col(name).cast("string"))
    ]
    return F.xxhash64(F.lit(len(columns)), *key_parts)


def _apply_quality_rules(docs: DataFrame, rule: QualityRule) -> DataFrame:
    pool_keys = dict(
        zip(_POOLS, (_pool_key("lang", "source"), _pool_key("lang"), _pool_key()))
    )
    base_failed = F.expr(
        f"n_words < {rule.min_words} OR 100 * n_repeat_words > {rule.max_repeat_percent} * n_words"
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        text_counts = with_counts(select_keyed_texts(docs, **pool_keys))
        features = materialize(
            text_counts.withColumns(
                {"base_failed": base_failed, "vector": statistic_vector(TOLERANCES)}
            )
        )
        pool_vectors = features.filter("NOT base_failed").select(
            F.explode(F.array(*_POOLS)).alias("pool"), "vector"
        )
        estimates = robust_estimates(
            pool_vectors, np.array(list(TOLERANCES.values())), rule
        )

        candidate_pools = features.select(
            "source_pool", F.posexplode(F.array(*_POOLS)).alias("width", "pool")
        ).distinct()
        most_specific = F.min_by(F.struct("mean", "factor"), "width").alias("estimate")
        selected_estimates = (
            lookup_join(candidate_pools, estimates, ["pool"])
            .groupBy("source_pool")
            .agg(most_specific)
        )
        source_estimates = materialize(
            selected_estimates.select("source_pool", "estimate.*")
        )
        scored = lookup_join(features, source_estimates, ["source_pool"], "left")
        distance = F.sqrt(squared_distance(_DIMS))
        is_outlier = F.coalesce(
            F.col("distance") > math.sqrt(_chi_square_quantile(1 - rule.tail, _DIMS)),
            F.lit(False),
        )
        scored = scored.withColumn("distance", distance).withColumn(
            "kept", ~F.col("base_failed") & ~is_outlier
        )
        return persist_result(
            scored.select("doc_id", *IDENTITY_COLUMNS, "source_pool", *_RESULT_COLUMNS)
        )


def robust_estimates(
    pool_vectors: DataFrame, tolerances: np.ndarray, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Estimate the robust ``mean`` and inverse Cholesky ``factor`` of ``vector`` for each sufficiently large ``pool``.

    Start from the sample mean and a diagonal covariance of squared tolerances. Each C-step buckets the vectors by
    distance (``shell``), sums the moments per bucket, and refits on the nearest buckets covering the support fraction.
    """
    dims = len(tolerances)
    # Truncating the tails of a normal distribution shrinks its covariance by this factor.
    truncation_factor = (
        _chi_square_cdf(_chi_square_quantile(rule.support, dims), dims + 2)
        / rule.support
    )

    def update_estimate(buckets: pa.Table) -> pa.Table:
        moments = np.array(buckets.sort_by("shell")["sums"].to_pylist())
        counts = moments[:, 0]
        weights = np.clip(
            (rule.support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
        mean, covariance = mean_and_covariance(weights @ moments, dims)
        factor = inverse_cholesky(
            covariance / truncation_factor + np.diag(tolerances**2)
        )
        log_determinant = -2 * np.log(np.diag(factor)).sum()
        converged = (
            buckets["log_determinant"][0].as_py() - log_determinant
            < rule.settled_within
        )
        estimate = {
            "mean": [mean],
            "factor": [factor.ravel()],
            "log_determinant": [log_determinant],
        }
        return pa.table(
            {"pool": buckets["pool"][:1], **estimate, "settled": [converged]}
        )

    sample_mean = F.array(*(F.avg(F.col("vector")[i]) for i in range(dims))).alias(
        "mean"
    )
    pools = (
        pool_vectors.groupBy("pool")
        .agg(sample_mean, F.count("*").alias("size"))
        .filter(F.col("size") >= rule.min_pool)
    )
    initial_factor = F.lit(np.diag(1 / tolerances).ravel()).alias("factor")
    initial_columns = (
        "pool",
        "mean",
        initial_factor,
        F.lit(math.inf).alias("log_determinant"),
        F.lit(False).alias("settled"),
    )
    estimates = materialize(pools.select(*initial_columns))

    distance_bucket = F.floor(
        _SHELLS_PER_DOUBLING * F.log2(squared_distance(dims) + 1e-3)
    ).alias("shell")
    for _ in range(rule.max_steps):
        unconverged = estimates.filter("NOT settled")
        if unconverged.isEmpty():
            break
        buckets = lookup_join(pool_vectors, unconverged, ["pool"]).groupBy(
            "pool", "log_determinant", distance_bucket
        )
        updated = (
            buckets.agg(moment_sums(dims).alias("sums"))
            .groupBy("pool")
            .applyInArrow(update_estimate, _ESTIMATE_SCHEMA)
        )
        estimates = materialize(updated.unionByName(estimates.filter("settled")))
    return estimates.select("pool", "mean", "factor")


def _wilson_hilferty_normal(dims: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-square / degrees of freedom)."""
    return NormalDist(1 - 2 / (9 * dims), math.sqrt(2 / (9 * dims)))


def _chi_square_quantile(probability: float, dims: int) -> float:
    return dims * _wilson_hilferty_normal(dims).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dims: int) -> float:
    return _wilson_hilferty_normal(dims).cdf((value / dims) ** (1 / 3))
