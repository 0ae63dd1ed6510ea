"""Tests for word hashing, singleton token counts and connected components."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.llm.arrays import from_lists, bounds_to_row_indices
from strayflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    min_reachable_nodes,
)
from strayflow.llm.lone_tokens import with_singleton_counts
from strayflow.llm.words import Words, mix64
from strayflow.runtime import create_local_dataframe
from tests.llm.support import get_shingles, smallest_linked

_TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    "\x1c",
    "x" * 7,
    "y" * 31,
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    ),
    st.integers(1, 7),
)
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    words = Words(pa.array(["skipped", *texts])[1:], lower=True)
    hashes, bounds = words.shingles(words.bounds[:-1], words.bounds[1:], width)
    hash_sets = [set(hashes[start:end].tolist()) for start, end in pairwise(bounds)]
    shingle_sets = [get_shingles(text, width) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_within_single_task(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert min_reachable_nodes(30, src, dst).tolist() == smallest_linked(30, edges)


def test_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(150, 300)),
        (310, 311),
        (311, 310),
        (320, 320),
    ]
    rng.shuffle(edges)
    results = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), links_per_task=90
    ).collect()
    assert sorted(results) == [
        (node, root)
        for node, root in enumerate(smallest_linked(400, edges))
        if root != node
    ]


def test_singleton_tokens_are_counted_across_chunks_and_tasks(spark, tiny_batches):
    rng = random.Random(2)
    rows = [
        (row_id, [1, *rng.sample(range(2, 900), rng.randint(0, 20))])
        for row_id in range(60)
    ] + [(60, [])]

    def hash_tokens(batches):
        for batch in batches:
            tokens, bounds = from_lists(batch["tokens"])
            yield batch.select(["row"]), mix64(
                tokens.view(np.uint64)
            ), bounds_to_row_indices(bounds)

    result_df = with_singleton_counts(
        create_local_dataframe(spark, rows, "row bigint, tokens array<bigint>"),
        hash_tokens,
        "row bigint",
    )
    counts = Counter(token for _, tokens in rows for token in tokens)
    assert sorted(result_df.collect()) == [
        (row_id, sum(counts[token] == 1 for token in tokens)) for row_id, tokens in rows
    ]
