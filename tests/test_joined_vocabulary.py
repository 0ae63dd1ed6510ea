"""Test one-hot encoding that joins against a vocabulary table."""

import pickle

import numpy as np
from pyspark.sql import functions as F

from strayflow.operators import categories, joins
from strayflow.operators.detector import Detector
from strayflow.operators.kmeans import KMeansSettings
from strayflow.operators.scoring import score
from strayflow.plans import experiments, onehot
from strayflow.queries import features
from strayflow.sources.model_folder import load_detector, save_detector
from tests.support.records import make_connection, make_dataframe


def test_large_vocabulary_is_saved_with_detector_but_not_serialized_to_tasks(
    spark, tmp_path
):
    constants = {name: F.lit(value) for name, value in make_connection().items()}
    df = (
        spark.range(20_000)
        .withColumns(constants)
        .withColumn("service", F.expr("lpad(id, 1000, '0')"))
    )
    encoder = categories.fit_onehot(df)
    assert encoder.dims == 38 + 19_999 and len(pickle.dumps(encoder)) < 10_000

    centers = np.zeros((2, encoder.dims))
    centers[1, encoder.slots["service"].start + 12_345] = 1
    save_detector(spark, Detector(centers, 1.0, encoder), str(tmp_path))
    reloaded = load_detector(spark, str(tmp_path))
    assert reloaded == Detector(centers, 1.0, encoder)
    clusters = dict(score(df, reloaded, ["id"]).select("id", "cluster_no").collect())
    assert clusters == {row_id: int(row_id == 12_345) for row_id in range(20_000)}


def test_shuffle_join_matches_in_memory_vocabulary(spark, odd_tables, monkeypatch):
    def run_queries():
        queries = features.onehot_features, features.onehot_encoder_reuse
        return [sorted(query(spark, odd_tables.folder).collect()) for query in queries]

    in_memory_results = run_queries()
    monkeypatch.setattr(categories, "HELD_VOCABULARY_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert run_queries() == in_memory_results


def test_jobs_with_joined_vocabulary_skip_unseen_categories(spark, monkeypatch):
    monkeypatch.setattr(categories, "HELD_VOCABULARY_BYTES", 0)
    train_df, test_df = (
        make_dataframe(
            spark, [make_connection(service=service) for service in services]
        ).withColumn("label", F.lit("normal."))
        for services in (["http", "smtp"] * 50, ["http", "smtp", "new"])
    )
    (row,) = onehot.train_and_score(
        spark, train_df, test_df, kmeans=KMeansSettings(k=2)
    ).collect()
    assert (row.dims, row.scored_rows, row.unseen_rows) == (39, 2, 1)
    comparison_rows = experiments.compare_encodings(
        train_df, test_df, KMeansSettings(k=2)
    ).collect()
    assert [(row.dims, row.test_rows) for row in comparison_rows] == [(70, 2), (39, 2)]
