"""Save and load a detector as a directory of three small text files on any Hadoop file system.

``metadata.json`` holds ``k`` and the encoder, ``centers.jsonl`` one center per line, and ``threshold.txt`` the
threshold on its first line. Numbers are written at full precision. An encoder's lookup table, if any, is a Parquet
directory next to the file that holds the encoder's config.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import files
from strayflow.errors import InvalidModelError
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import Encoder, restore_encoder
from strayflow.runtime import create_local_dataframe
from strayflow.sources.model_checks import parse_metadata, build_validated_detector

METADATA_FILE = "metadata.json"
CENTERS_FILE = "centers.jsonl"
THRESHOLD_FILE = "threshold.txt"


def save_detector(spark: SparkSession, detector: Detector, model_dir: str) -> None:
    """Save a detector to ``model_dir``, overwriting any existing model and leaving other files untouched.

    The metadata is truncated first and written last, so an interrupted save leaves a directory that fails to load
    rather than a mix of two models.
    """
    encoder_config = _store_encoder(
        detector.encoder, files.join_path(model_dir, METADATA_FILE)
    )
    metadata = {
        "class": "kmeans_detector",
        "version": "1.0",
        "k": detector.k,
        "encoder": encoder_config,
    }
    centers = [
        {"cluster_no": index, "center": center}
        for index, center in enumerate(detector.centers.tolist())
    ]
    files.write_text(spark, files.join_path(model_dir, METADATA_FILE), "")
    files.write_text(
        spark,
        files.join_path(model_dir, CENTERS_FILE),
        "".join(json.dumps(row) + "\n" for row in centers),
    )
    save_threshold(
        spark, detector.threshold, files.join_path(model_dir, THRESHOLD_FILE)
    )
    files.write_text(
        spark, files.join_path(model_dir, METADATA_FILE), json.dumps(metadata) + "\n"
    )


def load_detector(
    spark: SparkSession, model_dir: str, threshold_path: str | None = None
) -> Detector:
    """Load a detector, optionally overriding its threshold file. Raises ``InvalidModelError`` if it is invalid."""
    metadata_json = read_model_file(spark, files.join_path(model_dir, METADATA_FILE))
    center_lines = read_model_file(
        spark, files.join_path(model_dir, CENTERS_FILE)
    ).splitlines()
    threshold_text = read_model_file(
        spark, threshold_path or files.join_path(model_dir, THRESHOLD_FILE)
    )
    try:
        encoder = _load_stored_encoder(
            spark,
            parse_metadata(metadata_json)["encoder"],
            files.join_path(model_dir, METADATA_FILE),
        )
        centers = [
            (int(row["cluster_no"]), list(map(float, row["center"])))
            for row in map(json.loads, center_lines)
        ]
    except (KeyError, TypeError, ValueError) as error:
        raise InvalidModelError(
            f"the model in {model_dir} is incomplete or damaged"
        ) from error
    return build_validated_detector(
        str(model_dir), metadata_json, centers, threshold_text, encoder
    )


def read_center_slots(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return each center coordinate of a valid hashed or one-hot detector, with its feature and the threshold."""
    detector = load_detector(spark, model_dir)
    slot_names = [
        (slot, *name) for slot, name in enumerate(detector.encoder.slot_names())
    ]
    centers_df = spark.read.schema("cluster_no int, center array<double>").json(
        files.join_path(model_dir, CENTERS_FILE)
    )
    values_df = centers_df.select(
        "cluster_no", F.posexplode("center").alias("slot", "value")
    )
    slots_df = values_df.join(
        create_local_dataframe(
            spark, slot_names, "slot int, feature string, bucket_no int"
        ),
        "slot",
    )
    threshold = F.lit(detector.threshold).alias("threshold")
    return slots_df.select(
        "cluster_no", "slot", "feature", "bucket_no", "value", threshold
    )


def save_threshold(spark: SparkSession, threshold: float, path: str) -> None:
    """Write a threshold as the first line of a text file."""
    files.write_text(spark, path, f"{float(threshold)!r}\n")


def save_encoder(spark: SparkSession, encoder: Encoder, path: str) -> None:
    """Save a fitted encoder as a standalone JSON file, plus its lookup table if it has one."""
    files.write_text(spark, path, json.dumps(_store_encoder(encoder, path)) + "\n")


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load an encoder saved by :func:`save_encoder`."""
    return _load_stored_encoder(spark, json.loads(read_model_file(spark, path)), path)


def _store_encoder(encoder: Encoder, path: str) -> dict:
    """Write the encoder's table, if any, to a new directory next to ``path`` and return the config for that file."""
    if encoder.table is None:
        return encoder.describe()
    suffix = f".table-{uuid.uuid4().hex}"
    encoder.table.write.parquet(f"{path}{suffix}")
    return {**encoder.describe(), "table_suffix": suffix}


def _load_stored_encoder(
    spark: SparkSession, encoder_config: dict, path: str
) -> Encoder:
    settings = dict(encoder_config)
    if "table_suffix" not in settings:
        return restore_encoder(settings)
    table_path = f"{path}{settings.pop('table_suffix')}"
    if not files.exists(spark, table_path):
        raise InvalidModelError(f"the model is incomplete: {table_path} is missing")
    return restore_encoder(settings, spark.read.parquet(table_path))


def read_model_file(spark: SparkSession, path: str) -> str:
    """Read a model artifact as text. Raises ``InvalidModelError`` if it is missing."""
    if not files.exists(spark, path):
        raise InvalidModelError(f"the model is incomplete: {path} is missing")
    return files.read_text(spark, path)
