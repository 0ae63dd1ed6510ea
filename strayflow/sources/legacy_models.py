"""Load detectors saved by MLlib's ``KMeansModel.save``: ``metadata/`` and ``data/``, plus a threshold file.

``HashingTF`` changed its hash function in Spark 2 and again in Spark 3. Centers trained on earlier versions depend on
the old token-to-bucket mapping, so they are loaded with an encoder that uses the matching hash function. The model
directory does not record its Spark version; the caller must supply it.
"""

from __future__ import annotations

from pyspark.sql import Row, SparkSession

from strayflow import files
from strayflow.errors import InvalidModelError
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.runtime import collect_bounded
from strayflow.sources.model_checks import build_validated_detector
from strayflow.sources.model_folder import THRESHOLD_FILE, read_model_file

# MLlib's Parquet schema for a center. Sparse vectors have indices; dense vectors have only values.
_CENTER_SCHEMA = (
    "id int, point struct<size: int, indices: array<int>, values: array<double>>"
)
_MAX_CENTERS = 100_000
_HASH_BY_SPARK_VERSION = {1: "spark1", 2: "spark2"}


def load_legacy_detector(
    spark: SparkSession,
    model_dir: str,
    threshold_path: str | None = None,
    spark_version: int = 1,
) -> Detector:
    """Load a hashed detector that was trained under the given major version of Spark."""
    metadata_json = read_model_file(spark, files.join_path(model_dir, "metadata"))
    threshold_text = read_model_file(
        spark, threshold_path or files.join_path(model_dir, THRESHOLD_FILE)
    )
    data_path = files.join_path(model_dir, "data")
    if not files.exists(spark, data_path):
        raise InvalidModelError(f"the model is incomplete: {data_path} is missing")
    center_rows = collect_bounded(
        spark.read.schema(_CENTER_SCHEMA).parquet(data_path), _MAX_CENTERS, "centres"
    )
    centers = [(row.id, _to_dense_vector(row.point)) for row in center_rows]
    encoder = HashedEncoder(
        hash_name=_HASH_BY_SPARK_VERSION.get(spark_version, "murmur3")
    )
    return build_validated_detector(
        str(model_dir), metadata_json, centers, threshold_text, encoder
    )


def _to_dense_vector(point: Row) -> list[float]:
    if point["indices"] is None:
        return point["values"]
    values_by_index = dict(zip(point["indices"], point["values"]))
    return [values_by_index.get(index, 0.0) for index in range(point["size"])]
