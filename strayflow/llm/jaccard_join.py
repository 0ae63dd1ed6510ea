"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

When shingles are sorted by ascending frequency, two sets that meet the threshold share a shingle in short prefixes.
Prefixes extended by ``m - 1`` shingles share at least ``m``. Longer prefixes mean more postings to scan but fewer
candidates to verify, so each set uses the ``m`` with the lowest estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow.llm.arrays import bounds_to_row_indices, text_chunks, to_lists
from strayflow.llm.corpus import IDENTITY_COLUMNS, select_keyed_texts, join_findings
from strayflow.llm.linking import JaccardThreshold, cluster_similar_sets
from strayflow.llm.lone_tokens import TokenizedBatch, with_singleton_counts
from strayflow.llm.words import Words, fingerprints
from strayflow.operators.joins import lookup_join
from strayflow.runtime import materialize, scratch_scope

MAX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to scanning one posting.
_VERIFY_COST = 0.1
# Sampling rate for singleton counting, as a multiple of the fraction of a set that a match may lack (1 - threshold).
_SINGLETON_MARGIN = 3


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected
    component. ASCII letters are lowercased, and shingles are compared by 64-bit hash. The threshold is inclusive. A
    text with fewer than ``shingle_words`` words is a single shingle; a null, empty or blank text has none and never
    matches. Texts are never truncated. Duplicate rows are treated as copies, a component with only null ids gets a
    surrogate id, extra columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs, shingle_words, threshold).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`jaccard_components`, preserving all columns.

    Duplicate rows are reduced to one, and ties between similar texts with the same id are broken by text hash. Texts
    without words are kept.
    """
    min_id_rows = _assign_components(docs, shingle_words, threshold).filter(
        "id = component_id"
    )
    row_counts = min_id_rows.groupBy(*IDENTITY_COLUMNS, "family").agg(
        F.count("*").alias("rows")
    )
    first = F.min(F.struct("tag", "rows")).alias("first")
    representatives = materialize(
        row_counts.groupBy("id", "family").agg(first).select("id", "first.*")
    )
    deduplicated = join_findings(docs, representatives.filter("rows = 1"), "inner")
    duplicated = representatives.filter("rows > 1")
    if not duplicated.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_findings(docs, duplicated, "inner").dropDuplicates(IDENTITY_COLUMNS)
        )
    return deduplicated.select("doc.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's identity, ``component_id`` and ``family``, which disambiguates components with the same id."""
    similarity = JaccardThreshold.of(threshold)
    texts = select_keyed_texts(docs)
    with scratch_scope(docs.sparkSession) as persist_result:
        profiles = materialize(_profile_shingle_sets(texts, shingle_words, threshold))
        # Prune sets whose prefix contains only singleton shingles, since they cannot match any other set.
        candidates = profiles.filter("size > 0").filter(
            similarity.possible(F.col("size") - F.col("lone"), F.col("size"))
        )
        distinct_sets = candidates.groupBy("fingerprint").agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
        )
        nodes = materialize(
            distinct_sets.select(
                "fingerprint", "first.*", F.monotonically_increasing_id().alias("node")
            )
        )
        sets = materialize(
            _shingle_sets(
                lookup_join(texts, nodes.drop("fingerprint"), IDENTITY_COLUMNS),
                shingle_words,
            )
        )
        if sets.count() > nodes.count():
            sets = materialize(sets.dropDuplicates(["node"]))

        postings = materialize(adaptive_prefixes(sets, similarity))
        clustered = nodes.join(
            cluster_similar_sets(postings, sets, similarity), "node", "left"
        )
        set_components = clustered.selectExpr(
            "fingerprint",
            "coalesce(first_id, id) AS first_id",
            "coalesce(component, node) AS component",
        )
        assignments = lookup_join(
            profiles, materialize(set_components), ["fingerprint"], "left"
        )
        output_exprs = (
            "size AS n_shingles",
            "coalesce(first_id, id) AS component_id",
            "coalesce(component, tag) AS family",
        )
        return persist_result(
            assignments.selectExpr("doc_id", *IDENTITY_COLUMNS, *output_exprs)
        )


def _profile_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each row's set ``size`` and ``fingerprint``, and a lower bound on its singleton shingles (``lone``)."""
    sample_cutoff = np.uint64(min(256, 1 + 256 * _SINGLETON_MARGIN * (1 - threshold)))

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
        for chunk in text_chunks(batches):
            shingles, bounds = _shingles(chunk, shingle_words)
            profiles = chunk.drop_columns("text").append_column(
                "size", pa.array(np.diff(bounds))
            )
            profiles = profiles.append_column(
                "fingerprint", fingerprints(shingles, bounds)
            )
            sampled = np.flatnonzero(shingles & np.uint64(255) < sample_cutoff)
            yield profiles, shingles[sampled], bounds_to_row_indices(bounds)[sampled]

    return with_singleton_counts(
        texts,
        profile_batches,
        "doc_id bigint, id bigint, tag bigint, size bigint, fingerprint binary",
    )


def _shingles(
    chunk: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(chunk["text"], lower=True)
    return words.shingles(words.bounds[:-1], words.bounds[1:], shingle_words)


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, bounds = _shingles(chunk, shingle_words)
            yield chunk.drop_columns("text").append_column(
                "shingles", to_lists(shingles.view(np.int64), bounds)
            )

    return texts.select("node", "id", "text").mapInArrow(
        shingle_batches, "node bigint, id bigint, shingles array<bigint>"
    )


def adaptive_prefixes(sets: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return the postings for each set's prefix, with the required overlap (``matches``) that minimizes its cost.

    Requiring ``m`` matches costs a scan of the extended prefix's posting lists, plus one verification per candidate.
    The candidate count is bounded by both the postings scanned divided by ``m`` and those of the shortest prefix.
    """
    set_tokens = sets.select(
        "node", F.size("shingles").cast("bigint").alias("size"), "shingles"
    )
    set_tokens = set_tokens.select("node", "size", F.explode("shingles").alias("token"))
    token_counts = set_tokens.groupBy("token").agg((F.count("*") - 1).alias("others"))
    shared = set_tokens.join(materialize(token_counts.filter("others > 0")), "token")

    node_window = Window.partitionBy("node")
    ranked = shared.withColumn(
        "reach",
        F.row_number()
        .over(node_window.orderBy(F.desc("others"), "token"))
        .cast("bigint"),
    )
    min_overlap = F.expr(
        f"({similarity.numerator} * size - 1) div {similarity.denominator} + 1"
    )
    # A shingle's level is the smallest number of required matches that puts it in the prefix.
    prefixes = ranked.withColumn("level", min_overlap - F.col("reach") + 1).filter(
        F.col("level") <= MAX_MATCHES
    )

    level_window = node_window.orderBy("level")
    full_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    posting_counts = {
        "entries": F.sum("others").over(
            level_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "least_entries": F.sum(F.when(F.col("level") <= 1, F.col("others"))).over(
            full_window
        ),
    }
    max_candidates = F.least("least_entries", F.try_divide("entries", "level"))
    cost = F.when(
        F.col("level") >= 1,
        F.col("entries") + _VERIFY_COST * F.col("size") * max_candidates,
    )
    postings = prefixes.withColumns(posting_counts).filter("least_entries > 0")
    return postings.select(
        "token",
        "node",
        "size",
        "reach",
        F.min_by("level", cost).over(full_window).alias("matches"),
    )
