import random
from collections import Counter, defaultdict

from strayflow.llm import queries, sql
from strayflow.llm.line_dedup import apply_bitmap, dedup_lines, drop_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    row_multiset,
    sql_row_multiset,
    make_corpus,
    ascii_lower,
    random_text,
)


def _key(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def _brute_force(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[_key(line)].add((doc_id is not None, doc_id))
    canonical_doc_ids = {
        key: max(ids)[1]
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(_key(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_deduplicates_lines_across_batches_and_partitions(spark, tiny_batches):
    rng = random.Random(5)
    footer = random_text("footer", 12)
    line_pool = [
        *(random_text(seed, 12) for seed in range(40)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    variants = [
        footer,
        f" \t{footer.title().replace('É', 'é')}\r",
        f"{footer}\n{footer}",
        f"\u00a0{footer}",
    ]
    texts = [
        "\n".join(
            [*rng.choices(line_pool, k=3), line_pool[-1 - n % 4], rng.choice(variants)]
        )
        for n in range(60)
    ]
    rows = list(enumerate(texts, -20))
    rows += [rows[0], rows[-1], (None, footer), (7, footer), *EDGE_CASE_ROWS]

    actual = dedup_lines(make_corpus(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.n_lines, row.n_dropped, row.text) for row in actual
    ) == Counter(_brute_force(rows))
    assert all((row.keep_bitmap is None) == (row.n_dropped == 0) for row in actual)
    first_doc = next(row for row in actual if row.doc_id == rows[0][0])
    assert (
        apply_bitmap(rows[0][1].encode(), first_doc.keep_bitmap).decode()
        == first_doc.text
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert row_multiset(
        queries.boilerplate_lines(spark, sample_dir)
    ) == sql_row_multiset(sample_dir, sql.BOILERPLATE_LINES)


def test_preserves_columns_when_bitmaps_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("strayflow.operators.joins.BROADCAST_BYTES", 0)
    footer = random_text("footer", 12)
    docs = make_corpus(spark, [*((n, f"é{n}\n{footer}") for n in range(5)), (5, None)])
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.dtypes == docs.dtypes and set(
        row_multiset(deduplicated, *CONFLICTING_COLUMNS)
    ) == {CONFLICTING_COLUMNS}
    expected = [
        *((n, f"é{n}", 2) for n in range(4)),
        (4, f"é4\n{footer}", len(footer) + 3),
        (5, None, None),
    ]
    assert row_multiset(deduplicated, "doc_id", "text", "n_chars") == Counter(expected)


def test_handles_empty_input(spark):
    assert dedup_lines(make_corpus(spark, [])).collect() == []
