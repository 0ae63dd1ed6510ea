"""Tests for model persistence, stored tables, and scratch space."""

import json
import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.mllib.clustering import KMeansModel
from pyspark.mllib.linalg import Vectors

from strayflow.errors import StrayflowError, TooManyRowsError, InvalidModelError
from strayflow.functions.hashing import token_buckets
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder, OneHotEncoder
from strayflow.operators.scoring import score
from strayflow.runtime import (
    collect_bounded,
    new_scratch_path,
    create_local_dataframe,
    materialize,
    scratch_scope,
)
from strayflow.sources import stored_table
from strayflow.sources.legacy_models import load_legacy_detector
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.model_folder import load_detector, save_detector
from strayflow.sources.stored_table import StoredTable, get_latest_versions
from tests.support.records import (
    make_src_bytes_detector,
    make_connection,
    make_dataframe,
)


def test_save_detector_overwrites_previous_model_and_preserves_precision(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not part of the model")
    save_detector(spark, make_src_bytes_detector(*range(9)), tmp_path)
    encoder = OneHotEncoder({"name": ["名前", "", "a\nb"]}, features=["name"])
    detector = Detector([[1 / 3, 5e-324], [math.pi, -1.7e308]], 0.1 + 0.2, encoder)
    save_detector(spark, detector, tmp_path)
    assert load_detector(spark, tmp_path) == detector
    assert (tmp_path / "notes.txt").exists()


def test_threshold_can_be_edited_or_loaded_from_separate_path(spark, tmp_path):
    save_detector(spark, make_src_bytes_detector(0), tmp_path / "model")
    (tmp_path / "model" / "threshold.txt").write_text(" 2.5e3 \nraised by hand\n")
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "part-00000").write_text("7")
    assert load_detector(spark, tmp_path / "model").threshold == 2500
    assert load_detector(spark, tmp_path / "model", tmp_path / "parts").threshold == 7


@pytest.mark.parametrize("name", ["metadata.json", "centers.jsonl", "threshold.txt"])
@pytest.mark.parametrize(
    "damage",
    [
        Path.unlink,
        lambda path: path.write_text(""),
        lambda path: path.write_text("1,5"),
    ],
)
def test_load_detector_rejects_missing_or_corrupt_files(spark, tmp_path, name, damage):
    save_detector(spark, make_src_bytes_detector(0, 1), tmp_path)
    damage(tmp_path / name)
    with pytest.raises(InvalidModelError):
        load_detector(spark, tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "torn",
        "no centres",
        "extra centre",
        "short",
        "threshold '1,5'",
        "unlisted",
        "absent",
    ],
)
def test_catalog_rejects_invalid_models(spark, odd_tables, name):
    with pytest.raises(InvalidModelError):
        ModelCatalog.open(spark, odd_tables.folder).detector(name)


def test_mllib_model_uses_hash_buckets_of_its_spark_version(spark, tmp_path):
    record = make_connection()
    slots = HashedEncoder().slots
    legacy_indices = [
        slots[name].start
        + token_buckets(record[name], slots[name].stop - slots[name].start, "spark1")[0]
        for name in ("protocol_type", "service", "flag")
    ]
    model_dir = tmp_path / "model"
    centers = [np.full(70, 9.0), Vectors.sparse(70, legacy_indices, [1.0] * 3)]
    KMeansModel(centers).save(spark.sparkContext, str(model_dir))
    (model_dir / "threshold.txt").write_text("0.5")
    df = make_dataframe(spark, [record])
    assert score(df, load_legacy_detector(spark, model_dir)).collect() == [
        (1, 0.0, False)
    ]
    assert (
        score(df, load_legacy_detector(spark, model_dir, spark_version=3))
        .first()
        .is_anomaly
    )


def test_rejects_mllib_model_without_centers(spark, tmp_path):
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-00000").write_text(
        json.dumps({"version": "1.0", "k": 6})
    )
    (tmp_path / "threshold.txt").write_text("12.5")
    with pytest.raises(InvalidModelError, match="data is missing"):
        load_legacy_detector(spark, tmp_path)


def make_key_version_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, version int")


def test_upserts_keep_latest_version_and_ignore_replayed_batches(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.add(make_key_version_df(spark, ("a", 5), ("b", 5)), "first")
    table.add(make_key_version_df(spark, ("b", 1), ("c", 1)), "second/with. odd name")
    table.add(make_key_version_df(spark, ("a", 9)), "first")
    history_df = StoredTable(spark, tmp_path).history()
    assert sorted(get_latest_versions(history_df, ["key"]).collect()) == [
        ("a", 5),
        ("b", 1),
        ("c", 1),
    ]
    assert sorted(get_latest_versions(history_df, ["key"], ["version"]).collect()) == [
        ("a", 5),
        ("b", 5),
        ("c", 1),
    ]


def test_write_interrupted_before_rename_is_not_visible(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    table = StoredTable(spark, tmp_path)
    table.add(make_key_version_df(spark, ("a", 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table.files, "move", raise_interrupted)
        table.add(make_key_version_df(spark, ("b", 1)), "second")
    assert table.read().collect() == [("a", 1)] and not table.has("second")
    assert spark.read.parquet(str(tmp_path)).count() == 1
    table.add(make_key_version_df(spark, ("b", 1)), "second")
    assert sorted(table.read().collect()) == [("a", 1), ("b", 1)]


def test_replaced_batches_are_archived_and_ignored_on_replay(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for version in [0, 1, 2, 0]:
        table.replace(
            make_key_version_df(spark, ("shared", version)), f"batch {version}"
        )
    assert table.read().collect() == [("shared", 2)]
    assert len(list((tmp_path / "_retired").glob("*/_SUCCESS"))) == 2


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    assert StoredTable(spark, tmp_path, "key string").read().collect() == []
    with pytest.raises(StrayflowError, match="no stored table"):
        StoredTable(spark, tmp_path).read()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as persist_result:
        inner_dir = get_table_dir(materialize(spark.range(3)))
        result_df = persist_result(spark.range(3))
        assert inner_dir.exists()
    assert not inner_dir.exists() and outer_df.count() == result_df.count() == 3
    assert (
        inner_dir.parent
        == Path(urlparse(new_scratch_path(spark, "anything")).path).parent
    )


def test_scratch_path_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StrayflowError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "rows")
