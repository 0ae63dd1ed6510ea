import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayflow.errors import StrayflowError
from strayflow.llm import queries
from strayflow.llm.bpe import load_tokenizer, tokenizer_file
from strayflow.llm.packing import pack_documents, pack_pieces
from strayflow.llm.packing_plan import best_fit, plan_sequences
from strayflow.runtime import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text


@pytest.fixture(scope="module")
def tokenizer():
    bpe_tokenizer = load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


def _expected_chunks(
    tokenizer, text: str | None, capacity: int
) -> list[tuple[int, bytes]]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    spans = [(max(end - capacity, 0), end) for end in range(len(ids), 0, -capacity)]
    return [
        (start, struct.pack(f"<{end - start}I", *ids[start:end]))
        for start, end in reversed(spans)
    ]


def _sequence_sizes(placements) -> list[int]:
    sizes = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 9) | st.just(10**12)),
    st.sampled_from([plan_sequences, best_fit]),
)
def test_plan_assigns_each_chunk_once_within_capacity(counts, planner):
    assigned_counts = Counter()
    for pattern, num_sequences in planner(counts, 40):
        assert sum(pattern) <= 40 and num_sequences > 0
        for length in pattern:
            assigned_counts[length] += num_sequences
    assert assigned_counts == +Counter(counts)


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(num_sequences for _, num_sequences in best_fit(counts, 100)) == 11
    assert sum(num_sequences for _, num_sequences in plan_sequences(counts, 100)) == 9


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 1024), (1, 60), (150, 420), (300, 700)]
)
def test_packing_efficiency_exceeds_99_percent(shortest, longest):
    rng = random.Random(10)
    counts = Counter(rng.randint(shortest, longest) for _ in range(50_000))
    total_sequences = sum(
        num_sequences for _, num_sequences in plan_sequences(counts, 1024)
    )
    assert (
        sum(length * count for length, count in counts.items())
        > 0.99 * 1024 * total_sequences
    )


def test_layout_has_expected_chunks_and_valid_placements(
    spark, tokenizer, sample_texts
):
    boundary_rows = [
        (8000 + extra, "a" + " a" * (1022 + extra)) for extra in (0, 1, 1024)
    ]
    rows = [*sample_texts.items(), *boundary_rows, *EDGE_CASE_ROWS]
    placements = queries.sequence_layout(make_corpus(spark, rows)).collect()
    expected = Counter(
        (doc_id, chunk_index, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, text in rows
        for chunk_index, (start, ids) in enumerate(
            _expected_chunks(tokenizer, text, 1024)
        )
    )
    assert Counter(tuple(row[:5]) for row in placements) == expected
    sizes = _sequence_sizes(placements)
    assert max(sizes) <= 1024 and sum(sizes) > 0.99 * 1024 * len(sizes)


def test_skewed_chunk_length_is_distributed_across_partitions(spark, tiny_batches):
    rows = [(n % 400, 0, 3 if n < 600 else 4, -1) for n in range(900)]
    placements = pack_pieces(
        create_local_dataframe(
            spark, rows, "doc_id bigint, piece int, length int, offset int"
        ),
        10,
    )
    assert _sequence_sizes(placements.collect()) == [10] * 300
    assert (
        placements.filter("length = 3")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    with pytest.raises(StrayflowError):
        pack_pieces(placements, 3)


def test_packed_sequences_preserve_chunk_token_ids(spark, tokenizer):
    rows = [(n, random_text(n, n)) for n in range(30)]
    actual = Counter()
    for row in pack_documents(make_corpus(spark, rows), tokenizer, 32, 2).collect():
        ids = bytes(row.ids)
        assert len(ids) == 4 * sum(row.lengths) <= 4 * 32
        for length in row.lengths:
            actual[ids[: 4 * length]] += 1
            ids = ids[4 * length :]
    assert actual == Counter(
        ids for _, text in rows for _, ids in _expected_chunks(tokenizer, text, 32)
    )


def test_handles_empty_input(spark):
    assert queries.sequence_layout(make_corpus(spark, [])).collect() == []
