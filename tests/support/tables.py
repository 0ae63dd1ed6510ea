"""DuckDB views over a data directory, and a builder for a schema-conforming edge-case dataset."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from strayflow.queries.sql import prepend_shared_ctes
from strayflow.schema import FEATURES
from strayflow.sources.tables import TABLE_SCHEMAS
from tests.support.records import SRC_BYTES_INDEX, make_connection, to_csv_line, traffic

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


class Tables:
    """The standard tables in a directory, with feature vectors computed in SQL instead of by the library."""

    def __init__(self, data_dir: Path):
        self.folder = str(data_dir)
        self.database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self.database.read_parquet(str(data_dir / f"{name}.parquet")).create_view(
                name
            )

    def query(self, statement: str) -> pd.DataFrame:
        return self.database.sql(prepend_shared_ctes(statement)).df()

    def hashed(self, source: str) -> pd.DataFrame:
        """Return the scorable rows of ``labeled``, ``holdout`` or ``live`` with their hashed ``features``."""
        return self.query(
            f"SELECT * FROM hashed_vectors WHERE source = '{source}' ORDER BY conn_id"
        )

    def onehot(self, source: str) -> pd.DataFrame:
        """Return the rows of :meth:`hashed` in the same order, with one-hot ``features`` (null for unseen categories)."""
        return self.query(
            f"SELECT * FROM onehot_vectors WHERE source = '{source}' ORDER BY conn_id"
        )

    def model(self, name: str) -> tuple[np.ndarray, float]:
        row = self.query(
            f"SELECT centers, threshold FROM models WHERE model_name = '{name}'"
        ).iloc[0]
        return np.stack(row.centers), row.threshold


def write_parquet(path: Path, table_name: str, records: list[dict]) -> None:
    """Write records to Parquet using a standard table's schema."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(data_dir: Path, with_traffic: bool = True) -> Tables:
    """Write the edge-case dataset. All data is synthetic, including the corrupt text and models."""
    rng = np.random.default_rng(7)
    live_connections = _make_live_connections(rng)
    fact_tables = {
        "labeled_connections": _make_connections(seed=1),
        "holdout_connections": _make_connections(seed=2, novel=True),
        "live_connections": live_connections,
        "verdicts": _make_verdicts(rng, live_connections),
        "capture_lines": _make_capture_lines(),
        "embeddings": _make_embeddings(rng),
    }
    families = {
        "drip_leak": "leak",
        "echo_storm": "flood",
        "never_seen": "scan",
        "normal": "mislisted",
    }
    attack_types = [
        {"attack_name": name, "attack_family": family}
        for name, family in families.items()
    ]
    tables = {name: rows if with_traffic else [] for name, rows in fact_tables.items()}
    for name, rows in {
        **tables,
        **_make_model_tables(rng),
        "attack_types": attack_types,
    }.items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return Tables(data_dir)


def _make_connections(seed: int, novel: bool = False) -> list[dict]:
    services = [
        "",
        " ",
        "HTTP",
        "http ",
        " http",
        "a  b",
        "a\tb\nc\x0bd\x0ce\rf",
        "dns\xa0relay",
        "名前",
        "𝒳",
        "ﬁ",
    ]
    services += ["PRIVÉ", "it's ${env:HOME} \\", "x " * 700]
    invalid_values = [
        {"duration": None},
        {"flag": None},
        {"serror_rate": math.nan},
        {"rerror_rate": -math.inf},
    ]
    invalid_values += [
        dict.fromkeys(FEATURES),
        {"hot": None, "same_srv_rate": math.inf, "service": "only_on_faulty_rows"},
    ]
    overrides = (
        [{"service": service} for service in services]
        + invalid_values
        + [{"duration": -1}, {"serror_rate": -0.0}]
    )
    overrides += [
        {"label": label}
        for label in (None, "normal", "Normal.", "normal. ", "", "drip_leak")
    ]
    if novel:
        overrides += [
            {"protocol_type": "gre", "flag": "NEW"},
            {"service": "quic"},
            {"label": "brand_new."},
        ]
        overrides += [{"src_bytes": 2**33}]
    records = traffic(600, seed)
    records[: 2 * len(overrides)] = [
        record | override for record, override in zip(records, overrides * 2)
    ]
    records += [
        make_connection(
            protocol_type="icmp", service="ping", src_bytes=1032, label="echo_storm."
        )
    ] * 300
    return [record | {"conn_id": 3 * i - 100} for i, record in enumerate(records)]


def _make_live_connections(rng: np.random.Generator) -> list[dict]:
    """Generate three non-contiguous weeks of traffic with DST-gap times, sensor skew and one heavily duplicated ID."""
    rows = []
    for record in _make_connections(seed=3, novel=True):
        day_offset = int(rng.choice([0, 3, 6, 7, 8, 12, 13, 29]))
        started_at = datetime(2026, 3, 2, 1) + timedelta(
            days=day_offset, minutes=int(rng.integers(18)) * 10
        )
        delay = (
            timedelta(days=1) if rng.random() < 0.05 else timedelta(microseconds=1500)
        )
        timestamps = {
            "started_at": None if rng.random() < 0.02 else started_at,
            "received_at": started_at + delay,
        }
        rows.append(
            record | timestamps | {"sensor_id": int(rng.choice([1, 1, 1, 2, 3, 2**40]))}
        )
    rows[-1]["sensor_id"] = 99
    rows[-2]["src_bytes"] = 10**6
    rows += rows[:70] + [rows[-2]] * 450
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_verdicts(
    rng: np.random.Generator, live_connections: list[dict]
) -> list[dict]:
    conn_ids = [row["conn_id"] for row in live_connections[:500]] + [10**12] * 3
    labels = ["normal.", "normal.", "drip_leak.", None, "normal"]
    return [
        {
            "verdict_id": verdict_id,
            "conn_id": conn_ids[verdict_id % len(conn_ids)],
            "decided_at": datetime(2026, 4, int(rng.choice([2, 11, 15, 28]))),
            "label": labels[rng.integers(len(labels))],
        }
        for verdict_id in range(900)
    ]


def _make_capture_lines() -> list[dict]:
    labeled = [to_csv_line(record) for record in traffic(150, seed=4)]
    unlabeled = [
        line.rpartition(",")[0] for line in map(to_csv_line, traffic(300, seed=5))
    ]
    overrides = [
        {"duration": text} for text in ("", "1.5", "+1", " 1", "1" * 19, "١", "-0")
    ]
    overrides += [
        {"serror_rate": text} for text in ("NaN", "1e-3", ".5", "5.", "7", "-0.25")
    ]
    overrides += [
        {"service": "", "hot": "x"},
        {"service": '"a b" '},
        {"flag": "12"},
        {"dst_host_srv_rerror_rate": ""},
    ]
    edge_case_lines = [
        to_csv_line(make_connection(**override)) for override in overrides
    ]
    lines_by_file = {
        "unlabeled.csv": [
            *unlabeled,
            *edge_case_lines,
            "",
            labeled[0],
            unlabeled[0],
            unlabeled[1][:30],
            "," * 40,
        ],
        "dir/läbeled + 100%.csv": [
            "",
            *labeled,
            *(line + ",normal." for line in edge_case_lines),
            unlabeled[0] + ",",
            "",
        ],
        "_header.csv": [",".join([*FEATURES, "label"]), *labeled[:5]],
        "no labels given.csv": [line + "," for line in unlabeled[:3]],
        "marked.csv": ["\ufeff" + labeled[0], labeled[1]],
        "torn.csv": [labeled[0][40:], *labeled[:5]],
        "wide.csv": [line + ",x" for line in labeled[:5]],
        "": [line.replace(",", ";") for line in labeled[:5]],
        "blank.csv": ["", ""],
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no + 2 * (line_no > 9),
            "line_text": line,
        }
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def _make_embeddings(rng: np.random.Generator) -> list[dict]:
    vectors = (rng.normal(size=(200, 64)) + 5 * rng.integers(3, size=(200, 1))).tolist()
    vectors += [
        None,
        [],
        [1.0] * 63,
        [math.nan] * 64,
        [None] + [1.0] * 63,
        vectors[0],
        vectors[0],
    ]
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def _make_model_tables(rng: np.random.Generator) -> dict[str, list[dict]]:
    def make_centers(*src_bytes: float) -> list[list[float]]:
        centers = rng.random((len(src_bytes), 70))
        centers[:, SRC_BYTES_INDEX] += src_bytes
        return centers.tolist()

    def make_metadata(k) -> str:
        return json.dumps({"class": "kmeans_detector", "version": "1.0", "k": k})

    primary_centers = make_centers(0, 600, 3000, 40_000, -(10**7))
    single_center = make_centers(0)
    models = {
        "primary": (
            make_metadata(6),
            "9000000.5",
            [*primary_centers[:2], primary_centers[1], *primary_centers[2:]],
        ),
        "candidate": (
            make_metadata(6),
            " 1.2E7 \r\nraised by hand",
            make_centers(100, 900, 2000, 20_000, 50_000, 80_000),
        ),
        "single": (make_metadata(1), "+.5e8", single_center),
        "torn": (make_metadata(1)[:20], "1", single_center),
        "list": ('[{"k": 1}]', "1", single_center),
        **{
            f"k is {k!r}": (make_metadata(k), "1", single_center)
            for k in (0, -1, 1.5, "1", True, None)
        },
        "no centres": (make_metadata(2), "1", []),
        "extra centre": (make_metadata(1), "1", single_center * 2),
        "short": (make_metadata(1), "1", [single_center[0][:69]]),
        **{
            f"holds {value}": (make_metadata(1), "1", [[value, *single_center[0][1:]]])
            for value in (None, math.nan, math.inf)
        },
        **{
            f"threshold {text!r}": (make_metadata(1), text, single_center)
            for text in ("", "1,5", "NaN", "1e999", "\n1", "\t1", "1d")
        },
    }
    archived_centers = make_centers(0, 700, 3000, 30_000, 70_000, -(10**7))
    return {
        "legacy_models": [
            {
                "model_name": "archived",
                "metadata_json": make_metadata(6),
                "threshold_text": "4000000.5",
            }
        ],
        "legacy_centers": [
            {"model_name": "archived", "cluster_no": cluster_no, "center": center}
            for cluster_no, center in enumerate(archived_centers)
        ][::-1],
        "saved_models": [
            {
                "model_name": name,
                "metadata_json": metadata_json,
                "threshold_text": threshold,
            }
            for name, (metadata_json, threshold, _) in models.items()
        ],
        "model_centers": [
            {"model_name": name, "cluster_no": cluster_no, "center": center}
            for name, (_, _, centers) in {
                **models,
                "unlisted": (None, None, single_center),
            }.items()
            for cluster_no, center in enumerate(centers)
        ][::-1],
    }
