"""Small test corpora and reference implementations of shared steps. All text is synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import duckdb

from strayflow.runtime import create_local_dataframe

# Added to every test table to expose name collisions with the operators' own columns.
CONFLICTING_COLUMNS = tuple(
    "id tag doc kept node size spans score length vector component_id new_text".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words: int, words_per_line: int = 0) -> str:
    """Generate random words, split into lines of ``words_per_line`` words if specified."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdfklmnrsté", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at ``positions`` with placeholders suffixed with ``mark``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{mark}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "One"),
    (9005, "oNE\n"),
    (
        9006,
        "Ünï\u00a0cödé \u2003 😀😀 \x00 \x1f 漢字\u0085\u2028 İ it's <|endoftext|> #1 & 2%  \n\n",
    ),
    (9007, random_text("long", 40_000, 90)),
    (9008, "x" * 3_000),
    (9009, random_text("twice", 70)),
    (9009, random_text("twice", 70)),
    (9010, random_text("one id", 70)),
    (9010, random_text("two texts", 70)),
    (None, random_text("no id", 70)),
    (None, None),
    (-(2**63), random_text("lowest id", 70)),
]


def table(spark, rows, schema: str, num_partitions: int = 3):
    """Create a repartitioned DataFrame from ``rows`` with ``CONFLICTING_COLUMNS`` appended."""
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        create_local_dataframe(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(num_partitions)
    )


def make_corpus(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return table(
        spark,
        full_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        num_partitions,
    )


def row_multiset(df, *columns) -> Counter:
    """Collect rows as a multiset for order-independent comparison, optionally selecting ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def sql_row_multiset(data_dir: str, sql: str) -> Counter:
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return Counter(connection.sql(sql).fetchall())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_linked(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(component) for component in components]


def jaccard_groups(sets: list[set], threshold_percent: int) -> list[int]:
    """Label connected components with :func:`smallest_linked`, using all-pairs Jaccard similarity to find edges."""
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return smallest_linked(len(sets), edges)
