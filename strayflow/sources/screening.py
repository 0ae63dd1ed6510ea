"""Handle unscorable rows by quarantining them or failing the job. They are never dropped silently."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow import files
from strayflow.errors import UnscorableRowsError
from strayflow.functions.columns import as_json_record, select_fields_where, is_scorable
from strayflow.operators.detector import Detector
from strayflow.operators.encoders import Encoder
from strayflow.operators.encoding import PassthroughColumns
from strayflow.operators.scoring import score
from strayflow.operators.training_set import TrainingSet, cached_training_set
from strayflow.runtime import new_scratch_path
from strayflow.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)


def build_skipped_column(df: DataFrame, encoder: Encoder | None = None) -> Column:
    """Build the ``skipped`` column: null if scorable, else the ``reason`` and the full row as a JSON ``record``."""
    return _build_skip_details(
        df, encoder.has_unseen_value() if encoder else F.lit(False)
    )


def score_with_skipped(
    df: DataFrame, detector: Detector, passthrough_cols: PassthroughColumns = ()
) -> DataFrame:
    """Return each row's ``passthrough_cols``, :func:`build_skipped_column` value and scores in one Python pass.

    Scoring already looks up every value, so rows that may contain an unseen value get a provisional ``skipped``
    record, which is cleared if they are scored successfully.
    """
    provisional_skip = _build_skip_details(df, detector.encoder.may_have_unseen_value())
    scored_df = score(
        df, detector, [*passthrough_cols, provisional_skip], keep_unscorable=True
    )
    is_skipped = F.expr("is_anomaly IS NULL OR skipped.reason = 'faulty_feature'")
    return scored_df.withColumn("skipped", F.when(is_skipped, F.col("skipped")))


def _build_skip_details(df: DataFrame, is_unseen: Column) -> Column:
    record = as_json_record(df.columns).alias("record")
    faulty, unseen = (
        F.struct(F.lit(reason).alias("reason"), record)
        for reason in ("faulty_feature", "unseen_value")
    )
    return F.when(~is_scorable(), faulty).when(is_unseen, unseen).alias("skipped")


@dataclass(frozen=True)
class Screening:
    """In ``strict`` mode any unscorable row fails the job. Otherwise each input's unscorable rows are written to a
    :class:`StoredTable` under ``quarantine_path``, which defaults to a new directory in the shared scratch space.
    """

    quarantine_path: str | None = None
    strict: bool = False

    def settle(self, df: DataFrame, input_name: str) -> int:
        """Quarantine and count the rows flagged by :func:`build_skipped_column`. In strict mode, raise if any exist."""
        spark = df.sparkSession
        skipped_df = df.select(
            select_fields_where(F.isnotnull("skipped"), F.col("skipped"))
        )
        if self.strict:
            if first_row := skipped_df.first():
                raise UnscorableRowsError(
                    f"{first_row.reason} in the {input_name} input: {first_row.record}"
                )
            return 0
        path = files.join_path(
            self.quarantine_path or new_scratch_path(spark, "quarantine"), input_name
        )
        table = StoredTable(spark, path)
        table.replace(skipped_df)
        _log.info("unscorable rows of the %s input are in %s", input_name, path)
        return table.read().count()

    @contextmanager
    def encoded(
        self,
        df: DataFrame,
        input_name: str,
        encoder: Encoder,
        part_col: Column | None = None,
        passthrough_cols: PassthroughColumns = (),
    ) -> Iterator[tuple[TrainingSet, int]]:
        """Yield the training set for ``df`` and the number of quarantined rows, reading the input once.

        In strict mode, unscorable rows raise an error before the ``with`` block is entered.
        """
        with cached_training_set(
            df,
            encoder,
            part_col,
            [*passthrough_cols, build_skipped_column(df)],
            keep_unscorable=True,
        ) as unfiltered_set:
            training_set, unscorable_df = unfiltered_set.split_off_unscorable("skipped")
            yield training_set, self.settle(unscorable_df, input_name)
