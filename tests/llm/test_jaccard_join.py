import random
from collections import Counter

import pytest

from strayflow.llm import queries, sql
from strayflow.llm.corpus import MIN_SURROGATE_ID
from strayflow.llm.jaccard_join import (
    adaptive_prefixes,
    drop_near_duplicates,
    jaccard_components,
)
from strayflow.llm.linking import JaccardThreshold
from strayflow.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    sql_row_multiset,
    make_corpus,
    replace_words,
    jaccard_groups,
    random_text,
    get_shingles,
)


def _make_near_duplicates() -> list[str]:
    """Generate a near-duplicate cluster, a chain of overlapping windows, and pairs at and just below each threshold."""
    rng = random.Random(3)
    base = random_text("flood", 120)
    words = random_text("chain", 400).split()
    texts = [
        replace_words(
            base, *rng.sample(range(120), rng.randint(0, 4)), mark=rng.randint(0, 1)
        )
        for _ in range(90)
    ]
    texts += [
        " ".join(words[start : start + rng.randint(90, 110)])
        for start in rng.sample(range(280), 60)
    ]
    for seed, (long_length, short_length) in enumerate(
        [(12, 11), (22, 19), (14, 12), (24, 19)]
    ):
        texts += [
            random_text(seed, long_length),
            random_text(seed, short_length).upper().replace("É", "é"),
        ]
    return texts + [
        " ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(60)
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, width, percent):
    texts = _make_near_duplicates()
    rows = [
        *zip(random.Random(4).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    roots = jaccard_groups(shingle_sets, percent)
    expected = [
        (doc_id, len(shingles), rows[root][0])
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    ]

    components = jaccard_components(make_corpus(spark, rows), width, percent / 100)
    actual = components.selectExpr(
        "doc_id",
        "n_shingles",
        f"IF(component_id < {MIN_SURROGATE_ID}, component_id, NULL)",
    )
    assert row_multiset(actual) == Counter(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    assert row_multiset(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == sql_row_multiset(sample_dir, sql.NEAR_DUPLICATE_GROUPS)


def test_prefix_length_grows_with_verification_cost(spark):
    shingle_sets = [
        (0, range(10)),
        (1, range(10)),
        (2, range(100, 1100)),
        (3, range(100, 1100)),
    ]
    df = create_local_dataframe(
        spark,
        [(node, list(shingles)) for node, shingles in shingle_sets],
        "node bigint, shingles array<bigint>",
    )
    probes = adaptive_prefixes(df, JaccardThreshold.of(0.9)).filter(
        "10 * (reach + matches - 1) >= 9 * size"
    )
    prefixes = probes.groupBy("node", "size", "matches").count().collect()
    matches = {row.node: row.matches for row in prefixes}
    assert matches[0] == 1 < matches[2]
    assert all(row["count"] == row.size // 10 + row.matches for row in prefixes)


def test_keeps_one_row_per_component(spark):
    base = random_text("base", 200)
    duplicates = [
        (8, base),
        (9, replace_words(base, 7)),
        (None, replace_words(base, 9)),
        (3, replace_words(base, 50)),
    ]
    docs = make_corpus(spark, [(3, base), (3, base), *duplicates, *EDGE_CASE_ROWS])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and not row_multiset(
        deduplicated
    ) - row_multiset(docs)
    assert row_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in {(3, base), *EDGE_CASE_ROWS} - {(9005, "oNE\n")}
    )


def test_handles_empty_input(spark):
    assert jaccard_components(make_corpus(spark, [])).collect() == []
