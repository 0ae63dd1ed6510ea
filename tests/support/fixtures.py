"""Fixtures for the Spark session and test datasets.

``TEST_DATA_DIR`` holds the sample tables. ``TEST_SCALES`` selects its subdirectories, for example ``sf0.001,sf0.01``.
"""

import os
from pathlib import Path

import pytest

from strayflow.session import build_session
from tests.support.tables import Tables, write_edge_case_tables

SCALES = os.environ.get("TEST_SCALES", "sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose expressions that convert wall-clock timestamps through the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Small tables with edge-case rows, heavy duplication and skewed keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """A dataset with saved models and empty traffic tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), with_traffic=False)


def _tables(request) -> Tables:
    if request.param.endswith("_tables"):
        return request.getfixturevalue(request.param)
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session", params=[*SCALES, "odd_tables"])
def filled_tables(request):
    return _tables(request)


@pytest.fixture(scope="session", params=[*SCALES, "odd_tables", "empty_tables"])
def any_tables(request):
    return _tables(request)
