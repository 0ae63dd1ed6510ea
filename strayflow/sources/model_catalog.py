"""Catalog of hashed detectors stored in two tables: ``saved_models`` (metadata and threshold) and ``model_centers``."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strayflow.errors import InvalidModelError
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.runtime import collect_bounded
from strayflow.sources.model_checks import (
    STATUS_VALID,
    THRESHOLD_PATTERN,
    find_center_defect,
    validate_model,
    build_validated_detector,
)
from strayflow.sources.tables import read_table

_MAX_ROWS = 100_000


@dataclass(frozen=True)
class ModelCatalog:
    """Loads and audits saved detectors."""

    saved_models: DataFrame
    model_centers: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> ModelCatalog:
        """Open the catalog in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "saved_models"),
            read_table(spark, data_dir, "model_centers"),
        )

    def detector(self, name: str) -> Detector:
        """Load the named model with its threshold. Raises ``InvalidModelError`` if it is missing or invalid."""
        models, centers = self._fetch(self._parts().filter(F.col("model_name") == name))
        if not models:
            raise InvalidModelError(f"there is no saved model {name!r}")
        return build_validated_detector(
            name,
            models[0].metadata_json,
            centers[name],
            models[0].threshold_text,
            HashedEncoder(),
        )

    def uncalibrated(self, name: str) -> Detector:
        """Load only the named model's centers, for jobs that need no threshold or calibrate a new one."""
        centers_df = self.model_centers.filter(F.col("model_name") == name).selectExpr(
            "cluster_no", "center"
        )
        centers = collect_bounded(centers_df.coalesce(1), _MAX_ROWS, "centres")
        if defect := find_center_defect(centers, len(centers), HashedEncoder().dims):
            raise InvalidModelError(f"model {name!r} is not sound: {defect}")
        return Detector([center for _, center in sorted(centers)])

    def sound_detectors(self) -> dict[str, Detector]:
        """Return all valid models by name. Invalid models are skipped; :meth:`audit` reports why."""
        models, centers = self._fetch(self._parts())
        encoder = HashedEncoder()
        artifacts = {
            row.model_name: (
                row.metadata_json,
                centers[row.model_name],
                row.threshold_text,
            )
            for row in models
        }
        valid_names = sorted(
            name
            for name in artifacts
            if validate_model(*artifacts[name], encoder.dims).status == STATUS_VALID
        )
        return {
            name: build_validated_detector(name, *artifacts[name], encoder)
            for name in valid_names
        }

    def audit(self) -> DataFrame:
        """Return one row per saved model with its ``k``, ``center_count``, ``threshold`` and ``status``."""
        is_finite = (
            "forall(center, value -> coalesce(abs(value) < double('inf'), false))"
        )
        center_stats_df = self.model_centers.groupBy("model_name").agg(
            F.expr("count(*) AS center_count"),
            F.expr(
                "min(cluster_no) = 0 AND max(cluster_no) + 1L = count(DISTINCT cluster_no) AS gapless"
            ),
            F.expr("count(DISTINCT cluster_no) AS numbers"),
            F.expr(
                f"every(size(center) = {HashedEncoder().dims} AND {is_finite}) AS well_formed"
            ),
        )
        # The parser stops after one value, so wrap the JSON to make trailing content a parse error.
        metadata_sql = (
            """try_parse_json(concat('{"metadata":', metadata_json, ',"end":0}'))"""
        )
        declared_k = "variant_get(parsed, '$.metadata.k')"
        raw_threshold = F.regexp_extract("threshold_text", THRESHOLD_PATTERN, 1)
        models_df = self.saved_models.withColumns(
            {"parsed": F.expr(metadata_sql), "number": raw_threshold.try_cast("double")}
        )
        has_integer_k = f"schema_of_variant({declared_k}) = 'BIGINT' AND variant_get(parsed, '$.end') IS NOT NULL"
        return models_df.join(center_stats_df, "model_name", "left").selectExpr(
            "model_name",
            f"IF({has_integer_k}, nullif(greatest(try_cast({declared_k} AS int), 0), 0), NULL) AS k",
            "coalesce(center_count, 0) AS center_count",
            "IF(abs(number) < double('inf'), number, NULL) AS threshold",
            "CASE WHEN k IS NULL THEN 'bad_metadata' "
            "WHEN (gapless AND numbers = k AND center_count = k) IS NOT TRUE THEN 'missing_centers' "
            "WHEN NOT well_formed THEN 'bad_center' "
            f"WHEN threshold IS NULL THEN 'bad_threshold' ELSE '{STATUS_VALID}' END AS status",
        )

    def _parts(self) -> DataFrame:
        """Union both tables so that a model can be fetched in a single Spark job."""
        return self.saved_models.unionByName(
            self.model_centers, allowMissingColumns=True
        )

    @staticmethod
    def _fetch(catalog_df: DataFrame) -> tuple[list[Row], dict[str, list]]:
        models, centers = [], defaultdict(list)
        for row in collect_bounded(
            catalog_df.coalesce(1), _MAX_ROWS, "saved models and centres"
        ):
            if row.cluster_no is None:
                models.append(row)
            else:
                centers[row.model_name].append((row.cluster_no, row.center))
        return models, centers
