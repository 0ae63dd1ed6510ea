import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from strayflow.llm.substring_dedup import (
    PassageRule,
    band_keys,
    dedup_passages,
    remove_spans,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    jaccard_groups,
    ascii_lower,
    random_text,
    get_shingles,
    split_words,
)

RULE = PassageRule()


def _windows(text: str, width: int) -> set[tuple]:
    return get_shingles(text, width) if len(split_words(text)) >= width else set()


def _paragraphs(text: str, width: int) -> list[tuple[range, set]]:
    """Return the word index range and shingle set of each paragraph."""
    bounds, words = [0], split_words(text)
    for _, group in groupby(
        (len(split_words(line)) for line in text.split("\n")),
        lambda length: length >= width,
    ):
        line_lengths, offset = list(group), bounds[-1]
        end = offset + sum(line_lengths)
        for length in line_lengths:
            offset += length
            if offset - bounds[-1] >= width and end - offset >= width:
                bounds.append(offset)
        bounds.append(end)
    return [
        (range(a, b), get_shingles(" ".join(words[a:b]), 5))
        for a, b in pairwise(bounds)
        if b - a >= width
    ]


def _wrap_lines(text: str, *words_per_line: int) -> str:
    words = iter(split_words(text))
    return "\n".join(
        " ".join(next(words) for _ in range(count)) for count in words_per_line
    )


def test_removes_near_duplicate_passages_spanning_short_lines(spark):
    # The synthetic copies have an edit in every 50-word window, so only LSH banding can match them.
    first = random_text("first", 96)
    second = random_text("second", 180)
    long_line = random_text("long", 60)
    rows = [
        (0, _wrap_lines(first, 25, 48, 2, 21)),
        (1, _wrap_lines(second, *[20] * 9)),
        (2, _wrap_lines(replace_words(first, 47, mark=2), 25, 48, 2, 21)),
        (
            3,
            f"Title\n{long_line}\n{_wrap_lines(replace_words(first, 47, mark=3), 30, 0, 30, 36)}",
        ),
        (4, replace_words(first, 47, mark=4)),
        (5, _wrap_lines(replace_words(second, 40, 85, 132), *[20] * 9)),
    ]
    results = dedup_passages(make_corpus(spark, rows)).collect()
    expected = {**dict(rows[:2]), 2: "", 3: f"Title\n{long_line}", 4: "", 5: ""}
    assert {row.doc_id: row.text for row in results} == expected


def test_paragraph_dedup_matches_all_pairs_jaccard(spark):
    # The synthetic copies differ in the middle and share no exact window, so only LSH banding can match them.
    rng = random.Random(6)
    base_texts = [random_text(seed, 70) for seed in (0, 0, 0, 1, 2, 3)]
    edit_positions = ([35], [35], [35, 69], [35, 10], [35, 20, 50])
    paragraphs = [
        replace_words(rng.choice(base_texts), *rng.choice(edit_positions), mark=doc_id)
        for doc_id in range(90)
    ]
    rows = [
        (doc_id, f"Title {doc_id}\n{paragraph}\nEnd {doc_id}")
        for doc_id, paragraph in enumerate(paragraphs)
    ]
    canonical_ids = jaccard_groups(
        [get_shingles(paragraph, 5) for paragraph in paragraphs], 80
    )
    expected = {
        n: text if canonical_ids[n] == n else f"Title {n}\nEnd {n}" for n, text in rows
    }

    results = dedup_passages(make_corpus(spark, rows)).collect()
    assert (
        10 < len(set(canonical_ids)) < 70
        and {row.doc_id: row.text for row in results} == expected
    )


def test_detects_duplicate_passages_at_any_offset(spark, tiny_batches):
    passages = [random_text(f"passage {i}", 50 + i) for i in range(8)]
    short_passage = random_text("short", RULE.min_words - 1)
    rows = [
        (
            n,
            f"{random_text(n, 5 * n)} a{n} {passages[n % 8]} b{n} {random_text(-n - 1, 30)} c{n} {short_passage}",
        )
        for n in range(32)
    ]
    rows += [
        (40, passages[0].title().replace("É", "é").replace(" ", "\n")),
        (None, passages[1]),
        rows[0],
        rows[9],
    ]
    results = dedup_passages(make_corpus(spark, rows + EDGE_CASE_ROWS)).collect()

    assert len(results) == len(rows + EDGE_CASE_ROWS)
    unchanged_rows = [
        (doc_id, text or "") for doc_id, text in [*rows[:8], rows[0], *EDGE_CASE_ROWS]
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in results if not row.spans), key=repr
    ) == sorted(unchanged_rows, key=repr)
    for row in (row for row in results if row.spans):
        original = dict(rows)[row.doc_id].encode()
        ((start, stop),) = row.spans
        removed = " ".join(split_words(ascii_lower(original[start:stop].decode())))
        assert removed in passages
        assert row.removed_bytes == stop - start
        assert split_words(row.text) == split_words(
            (original[:start] + original[stop:]).decode()
        )


@pytest.mark.parametrize("width", [3, 12, 50])
def test_removes_exactly_the_words_in_duplicate_windows_and_paragraphs(
    spark, tiny_batches, width
):
    # Concatenate random slices of one synthetic text, one word per line, so passages start and end mid-paragraph.
    rng = random.Random(width)
    source_words = split_words(random_text("source", 8 * width)) + ["la"] * 2 * width
    rows = []
    for doc_id in range(24):
        starts = [rng.randrange(len(source_words)) for _ in range(3)]
        segments = [
            source_words[start : start + rng.randint(width - 2, 2 * width)]
            for start in starts
        ]
        rows.append(
            (doc_id, "\n".join(word for segment in segments for word in segment))
        )
    rows.append((24, rows[3][1]))

    paragraphs = [
        (doc_id, *paragraph)
        for doc_id, text in rows
        for paragraph in _paragraphs(text, width)
    ]
    canonical_ids = jaccard_groups([shingles for *_, shingles in paragraphs], 80)
    duplicate_paragraphs = [
        (para_doc_id, indices)
        for (para_doc_id, indices, _), canonical_id in zip(paragraphs, canonical_ids)
        if paragraphs[canonical_id][0] < para_doc_id
    ]

    seen_windows, expected = set(), {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        duplicate_starts = [
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in seen_windows
        ]
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + width)
        }
        removed_indices |= {
            i
            for para_doc_id, indices in duplicate_paragraphs
            if para_doc_id == doc_id
            for i in indices
        }
        expected[doc_id] = "\n".join(
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        )
        seen_windows |= _windows(text, width)

    results = dedup_passages(
        make_corpus(spark, rows), PassageRule(min_words=width)
    ).collect()
    assert {row.doc_id: row.text for row in results} == expected
    assert sum(0 < len(expected[doc_id]) < len(text) for doc_id, text in rows) > 3


def test_removes_only_duplicates_from_sample_corpus(spark, sample_texts):
    seen_windows, seen_paragraphs = set(), []
    for row in (
        dedup_passages(make_corpus(spark, sample_texts.items()))
        .orderBy("doc_id")
        .collect()
    ):
        original = sample_texts[row.doc_id]
        doc_paragraphs = [shingles for _, shingles in _paragraphs(original, 50)]
        assert not _windows(row.text, 50) & _windows(original, 50) & seen_windows
        if row.spans and not _windows(original, 50) & seen_windows:
            assert any(
                2 * len(a & b) >= len(a | b)
                for a in doc_paragraphs
                for b in seen_paragraphs
            )
        assert row.spans or row.text == original
        seen_windows |= _windows(original, 50)
        seen_paragraphs += doc_paragraphs


def test_lsh_bands_reach_target_recall_at_similarity_threshold():
    rule, num_pairs = PassageRule(recall=0.99), 3000
    hashes = np.random.default_rng(7).integers(0, 2**64, (num_pairs, 100), np.uint64)
    bounds = np.arange(num_pairs + 1) * 90
    left_keys, right_keys = (
        band_keys(subset.ravel(), bounds, rule)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.985
    assert not (left_keys[1:] == right_keys[:-1]).any()


@pytest.mark.parametrize(
    ("text", "spans", "left"),
    [
        (b"a b c", [(2, 3)], b"a c"),
        (b"a b\nc", [(2, 3)], b"a\nc"),
        (b"a\nb c", [(2, 3)], b"a\nc"),
        (b"a\nb\nc", [(0, 1), (4, 5)], b"b"),
        (b"a\nb", [(0, 1), (2, 3)], b""),
    ],
)
def test_remove_spans_leaves_no_extra_whitespace(text, spans, left):
    assert (
        remove_spans(text, [{"position": start, "stop": stop} for start, stop in spans])
        == left
    )


def test_empty_table(spark):
    assert dedup_passages(make_corpus(spark, [])).collect() == []
