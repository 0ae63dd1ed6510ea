"""Synthetic connection records for tests. None represents real traffic."""

import numpy as np

from strayflow.operators.detector import Detector
from strayflow.operators.encoders import HashedEncoder
from strayflow.runtime import create_local_dataframe
from strayflow.schema import FEATURE_TYPES, FEATURES
from strayflow.sources.tables import TABLE_SCHEMAS

SRC_BYTES_INDEX = 33


def make_connection(**values) -> dict:
    """Build an idle HTTP connection record, overriding or adding the given columns."""
    defaults = {
        name: 0.0 if dtype == "double" else 0 for name, dtype in FEATURE_TYPES.items()
    }
    return {
        **defaults,
        "protocol_type": "tcp",
        "service": "http",
        "flag": "SF",
        **values,
    }


def get_column_names(table_name: str) -> list[str]:
    return [column.split()[0] for column in TABLE_SCHEMAS[table_name].split(", ")]


def make_dataframe(spark, records, table_name="labeled_connections"):
    """Create a DataFrame from records using a standard table's schema.

    ``conn_id`` defaults to the record index; other missing columns are null.
    """
    columns = get_column_names(table_name)
    rows = [
        [{"conn_id": i, **record}.get(column) for column in columns]
        for i, record in enumerate(records)
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[table_name])


def to_csv_line(record: dict) -> str:
    """Serialize the record as a CSV capture line, including the label if present."""
    return ",".join(
        str(record[name]) for name in [*FEATURES, "label"] if name in record
    )


def make_src_bytes_detector(*src_bytes: float, threshold: float = 100.0) -> Detector:
    """Build a detector whose centers are idle HTTP connections that differ only in ``src_bytes``.

    The score of an otherwise idle connection is then its squared ``src_bytes`` distance to the nearest center.
    """
    centers = np.zeros((len(src_bytes), HashedEncoder().dims))
    # Hashed feature indices of the tokens tcp, http and sf.
    centers[:, [1 + 2, 9 + 9, 25 + 7]] = 1
    centers[:, SRC_BYTES_INDEX] = src_bytes
    return Detector(centers, threshold)


def traffic(num_records: int, seed: int = 0) -> list[dict]:
    """Generate labeled records clustered around a few ``src_bytes`` values, with rare large outliers as attacks."""
    rng = np.random.default_rng(seed)
    records = []
    for _ in range(num_records):
        is_attack = rng.random() < 0.05
        src_bytes = (
            rng.integers(20_000, 90_000)
            if is_attack
            else rng.choice([0, 500, 3000]) + rng.integers(200)
        )
        records.append(
            make_connection(
                duration=int(rng.integers(30)),
                service=str(rng.choice(["http", "http", "dns", "smtp"])),
                src_bytes=int(src_bytes),
                dst_bytes=int(rng.integers(4000)),
                serror_rate=int(rng.integers(101)) / 100,
                label="drip_leak." if is_attack else "normal.",
            )
        )
    return records
