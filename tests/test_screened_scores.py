"""Tests for scoring and validating one-hot encoded rows in a single pass."""

import json

from strayflow.operators import encoders
from strayflow.operators.detector import Detector
from strayflow.sources.screening import score_with_skipped
from tests.support.compare import get_physical_plan
from tests.support.records import make_connection, make_dataframe


def test_distinguishes_unseen_from_rare_categories_in_one_map_in_arrow(
    spark, monkeypatch
):
    monkeypatch.setattr(encoders, "_COMMON_VALUES", 2)
    known_services = ["http", "x" * 1000, "rare"]
    encoder = encoders.OneHotEncoder(
        {"protocol_type": ["tcp"], "service": known_services, "flag": ["SF"]}
    )
    records = [
        make_connection(service=service) for service in [*known_services, "HTTP", None]
    ] + [make_connection(service="new", hot=None)]
    scores_df = score_with_skipped(
        make_dataframe(spark, records),
        Detector([[0] * encoder.dims], 1, encoder),
        ["conn_id"],
    )
    actual = sorted(scores_df.collect())
    assert [row.sq_dist for row in actual] == [1, 1, 0, None, None, None]
    skip_reasons = [row.skipped and row.skipped.reason for row in actual]
    assert skip_reasons == [None] * 3 + ["unseen_value"] + ["faulty_feature"] * 2
    assert json.loads(actual[3].skipped.record)["service"] == "HTTP"
    assert get_physical_plan(scores_df).count(
        "MapInArrow"
    ) == 1 and "EvalPython" not in get_physical_plan(scores_df)
