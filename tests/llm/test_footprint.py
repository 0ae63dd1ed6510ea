"""Tests for join input size during linking and for worker memory usage."""

import pyarrow as pa

from strayflow.llm import arrays
from strayflow.llm.linking import _group_postings_by_node
from strayflow.runtime import create_local_dataframe


def test_component_is_looked_up_once_per_node(spark):
    columns = (
        "id AS token",
        "id % 3 AS node",
        "500L AS size",
        "id AS reach",
        "2L AS matches",
    )
    postings = spark.range(300).selectExpr(*columns)
    components = create_local_dataframe(
        spark, [(2, 0)], "node bigint, component bigint"
    )
    grouped = _group_postings_by_node(postings, components).selectExpr(
        "node", "component", "size", "size(entries)"
    )
    assert sorted(grouped.collect()) == [
        (0, 0, 500, 100),
        (1, 1, 500, 100),
        (2, 0, 500, 100),
    ]


def test_releases_freed_memory_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(
        arrays, "release_freed_memory", lambda: events.append("released")
    )
    for chunk in arrays.text_chunks(pa.record_batch({"text": [text]}) for text in "ab"):
        events += chunk["text"].to_pylist()
    assert events == ["a", "released", "b", "released"]
