"""Document scoring with a gated recurrent (GRU) language model trained on the corpus itself.

Tokens are ASCII-lowercased words, identified by their 64-bit hashes, plus one end token per document. The network
predicts the most frequent words individually and maps the rest to one out-of-vocabulary (OOV) symbol, whose probability
is split in proportion to their smoothed corpus counts. The model is therefore a normalized distribution over the full
vocabulary plus one unknown word, and is comparable with the unigram model it is initialized from.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    run_bounds,
    text_chunks,
    to_lists,
)
from strayflow.llm.corpus import is_held_out, select_texts
from strayflow.llm.gru import END_SYMBOL, Network, Trainer, log_likelihoods
from strayflow.llm.words import Words
from strayflow.runtime import (
    BATCH_BYTES,
    MERGE_GROUP,
    materialize,
    tree_aggregate,
    scratch_scope,
)

SMOOTHING = 0.1
_OOV_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_MAX_LANES = 512
_MIN_UPDATES_PER_CHUNK = 64


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    The hidden state has ``width`` units. The top ``shortlist`` words get their own symbols, in about ``classes``
    softmax classes. Counts of the ``common_words`` most frequent words are broadcast to avoid skewed join keys.

    Training runs for ``epochs`` epochs of ``parts`` jobs each. In a job, every task starts from the current parameters
    and trains on its own partition, with backpropagation truncated to ``window`` tokens. The resulting parameters are
    averaged, weighted by each task's token count.
    """

    width: int = 16
    shortlist: int = 4096
    classes: int = 48
    common_words: int = 1 << 18
    window: int = 16
    rate: float = 0.01
    parts: int = 3
    epochs: int = 1
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts: a table of each ``word`` and its ``count``, and the ``common`` words in rank order."""

    counts: DataFrame
    common: Broadcast
    documents: int
    tokens: int
    distinct_tokens: int

    @property
    def smoothed_total(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct_tokens + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``other_mass`` is the total smoothed count of the words mapped to the OOV symbol."""

    vocabulary: Vocabulary
    network: Network
    parameters: np.ndarray
    other_mass: float


def score_corpus(
    docs: DataFrame, folds: int = 10, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on all but one of ``folds`` folds, and return :func:`score_documents` for all rows, plus ``held_out``.

    Rows with a null id are held out. If the training set is empty, every token is treated as unknown.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        scores = score_documents(
            docs, train_model(docs.where(~is_held_out(folds)), settings)
        )
        return persist_result(
            scores.select(
                "doc_id", is_held_out(folds).alias("held_out"), *scores.columns[1:]
            )
        )


def train_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary and train on every token of every row. Rows are not deduplicated."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(settings.parts))
    texts = select_texts(docs, part.alias("part"))
    vocabulary = _count_words(
        texts.select("text"), max(settings.common_words, settings.shortlist)
    )

    shortlist_counts = vocabulary.common.value[1][: settings.shortlist] + SMOOTHING
    end_mass = vocabulary.documents + SMOOTHING
    oov_mass = max(
        vocabulary.smoothed_total - end_mass - shortlist_counts.sum(), SMOOTHING
    )
    masses = np.concatenate([[end_mass, oov_mass], shortlist_counts])
    # Balance classes by the sum of sqrt(count) to keep the softmax small for frequent words.
    cumulative_sqrt = lengths_to_bounds(np.ceil(np.sqrt(shortlist_counts)))
    class_bounds = run_bounds(
        cumulative_sqrt[:-1] * settings.classes // max(cumulative_sqrt[-1], 1)
    )
    network = Network(
        settings.width,
        np.concatenate([[END_SYMBOL, _OOV_SYMBOL], _FIRST_WORD_SYMBOL + class_bounds]),
    )

    parameters = network.initial(masses / masses.sum(), settings.seed)
    for job in range(settings.epochs * settings.parts):
        shard = texts.where(F.col("part") == job % settings.parts).select("text")
        parameters = _train_and_average(
            shard, vocabulary.common, network, parameters, settings
        )
    return LanguageModel(vocabulary, network, parameters, oov_mass)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each input row.

    ``score`` is the model's log10 probability of the untruncated text, and ``base_score`` is that of the smoothed
    unigram model. Known tokens are those seen in training. A null or empty text is just the end token. Null ids and
    duplicate rows pass through, extra columns are ignored, and empty input gives an empty result.
    """
    vocabulary = model.vocabulary
    common = model.vocabulary.common
    network = model.network
    parameters = model.parameters
    end_count = vocabulary.documents
    oov_mass = model.other_mass

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare words have rank -1, which indexes the appended zero. The join below adds their counts.
        log_counts = np.append(np.log10(common.value[1] + SMOOTHING), 0)
        for chunk, words, ranks in _ranked_words(batches, common):
            symbols, bounds = _encode_symbols(words, ranks, network)
            token_log_counts = np.insert(
                log_counts[ranks], words.bounds[1:], math.log10(end_count + SMOOTHING)
            )
            oov_log_probs = np.where(
                symbols == _OOV_SYMBOL, token_log_counts - math.log10(oov_mass), 0
            )
            network_log_probs = log_likelihoods(
                network, parameters, symbols, bounds
            ) / math.log(10)
            rare_indices = np.flatnonzero(ranks < 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "log_counts": np.add.reduceat(token_log_counts, bounds[:-1]),
                    "score": network_log_probs
                    + np.add.reduceat(oov_log_probs, bounds[:-1]),
                    "rare": to_lists(
                        words.hashes[rare_indices].view(np.int64),
                        np.searchsorted(rare_indices, words.bounds),
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, log_counts double, score double, rare array<bigint>"
    helper_columns = {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
    scored = materialize(
        select_texts(docs).mapInArrow(score_batches, schema).withColumns(helper_columns)
    )

    known_rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
    )
    rare_totals = known_rare.agg(
        F.count("*").alias("n_met"),
        F.sum(F.log10(F.col("count") + SMOOTHING)).alias("met_log_counts"),
    )
    n_unknown = F.col("n_rare") - F.coalesce("n_met", F.lit(0))
    rare_log_counts = F.coalesce("met_log_counts", F.lit(0.0)) + n_unknown * math.log10(
        SMOOTHING
    )
    log_totals = F.col("n_tokens") * math.log10(vocabulary.smoothed_total)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown - int(end_count == 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + rare_log_counts - log_totals).alias("base_score"),
        (F.col("score") + rare_log_counts).alias("score"),
    )


def _count_words(texts: DataFrame, common_words: int) -> Vocabulary:
    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, BATCH_BYTES):
            hashes = np.sort(Words(chunk["text"], lower=True).hashes.view(np.int64))
            runs = run_bounds(hashes)
            yield pa.record_batch({"word": hashes[runs[:-1]], "count": np.diff(runs)})

    totals = (
        texts.mapInArrow(count_batches, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(totals)
    n_docs = texts.count()
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_words = _most_frequent(counts, common_words)
    common = texts.sparkSession.sparkContext.broadcast(
        (top_words["word"].to_numpy(), top_words["count"].to_numpy())
    )
    return Vocabulary(
        counts, common, n_docs, n_words + n_docs, n_distinct + (n_docs > 0)
    )


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, prefiltering with a log2 histogram of counts so tasks emit few candidates."""
    histogram = dict(counts.groupBy(F.floor(F.log2("count"))).count().collect())
    cutoffs = [
        cutoff
        for cutoff in histogram
        if sum(n for bucket, n in histogram.items() if bucket >= cutoff) >= limit
    ]
    candidates = counts.where(F.floor(F.log2("count")) >= max(cutoffs, default=0))
    return candidates.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _ranked_words(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    rank_index = pd.Index(common.value[0])
    for chunk in text_chunks(batches, BATCH_BYTES):
        words = Words(chunk["text"], lower=True)
        yield chunk, words, rank_index.get_indexer(words.hashes.view(np.int64))


def _encode_symbols(
    words: Words, ranks: np.ndarray, network: Network
) -> tuple[np.ndarray, np.ndarray]:
    """Encode documents as a ragged array of symbols, appending the end symbol to each."""
    n_symbols = int(network.class_bounds[-1])
    symbols = np.where(
        (ranks >= 0) & (ranks < n_symbols - _FIRST_WORD_SYMBOL),
        ranks + _FIRST_WORD_SYMBOL,
        _OOV_SYMBOL,
    )
    symbols = np.insert(
        symbols.astype(np.min_scalar_type(-n_symbols - 1)), words.bounds[1:], END_SYMBOL
    )
    return symbols, words.bounds + np.arange(len(words.bounds))


def _train_and_average(
    texts: DataFrame,
    common: Broadcast,
    network: Network,
    parameters: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Train on each partition starting from ``parameters``, and return the token-weighted average of the results.

    Each task emits its parameters multiplied by its token count, followed by that count.
    """

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, parameters, settings.window, settings.rate)
        n_tokens = 0
        for _, words, ranks in _ranked_words(batches, common):
            symbols, _ = _encode_symbols(words, ranks, network)
            trainer.learn(
                symbols,
                min(
                    _MAX_LANES,
                    1 + len(symbols) // (settings.window * _MIN_UPDATES_PER_CHUNK),
                ),
            )
            n_tokens += len(symbols)
        if n_tokens:
            yield pa.record_batch(
                {
                    "sums": [
                        (
                            np.append(trainer.parameters, 1.0).astype(float) * n_tokens
                        ).tobytes()
                    ]
                }
            )

    def sum_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            from_binary(column, np.float64)[0]
            .reshape(-1, len(parameters) + 1)
            .sum(axis=0)
        )

    def merge_sums(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                MERGE_GROUP: group[MERGE_GROUP][:1],
                "sums": [sum_vectors(group["sums"]).tobytes()],
            }
        )

    partial_sums = texts.mapInArrow(train_partition, "sums binary")
    schema = f"{MERGE_GROUP} int, sums binary"
    merged = tree_aggregate(
        partial_sums, lambda groups: groups.applyInArrow(merge_sums, schema)
    )
    sums = sum_vectors(merged.toArrow()["sums"])
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else parameters
