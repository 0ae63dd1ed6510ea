"""Tests that streaming jobs match single-batch results after restarts and micro-batch replays."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strayflow.queries.sql import load_sql
from strayflow.sources.model_catalog import ModelCatalog
from strayflow.sources.model_folder import load_detector, save_detector
from strayflow.sources.tables import read_table, stream_table
from strayflow.streaming import centers
from strayflow.streaming.alerts import AnomalyAlerts, AnomalyBursts
from strayflow.streaming.captures import CaptureScoring
from strayflow.streaming.centers import CenterUpdates, replay_backlog
from strayflow.streaming.sensors import HourlyAnomalyRates, SensorThresholds
from tests.support.brute_force import assert_within_rank_error
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.records import make_src_bytes_detector, make_connection, to_csv_line
from tests.support.tables import write_parquet

LIVE, VERDICTS = "live_connections", "verdicts"


class StreamingJobHarness:
    """Writes input batches to a source directory and runs a new job instance after each one."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data = base_dir / "data"
        self.job_folder = base_dir / "job"
        self.deliveries = 0
        for table in (LIVE, VERDICTS):
            (self.data / f"{table}.parquet").mkdir(parents=True)

    def stream(self, table=LIVE):
        return stream_table(self.spark, self.data, table)

    def run(self, build_job, *batches: dict):
        """Process each batch, deleting the second batch's commit to simulate a crash between write and commit."""
        for batch in batches:
            for table, records in batch.items():
                write_parquet(
                    self.data / f"{table}.parquet" / f"{self.deliveries}.parquet",
                    table,
                    records,
                )
            job = build_job()
            job.catch_up()
            if self.deliveries == 1:
                delete_checkpoint_commit(self.job_folder, 1)
            self.deliveries += 1
        return job


def delete_checkpoint_commit(job_dir, batch_id):
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / filename).unlink()


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def detector(spark, odd_tables):
    return ModelCatalog.open(spark, odd_tables.folder).detector("primary")


def read_records(tables, table_name):
    return pq.read_table(f"{tables.folder}/{table_name}.parquet").to_pylist()


def split_into_thirds(records):
    return [
        records[len(records) * i // 3 : len(records) * (i + 1) // 3] for i in range(3)
    ]


@pytest.fixture
def run_in_thirds(arrivals, odd_tables, detector):
    def run_job(job_class, order=None):
        records = read_records(odd_tables, LIVE)
        batches = [
            {LIVE: chunk}
            for chunk in split_into_thirds(
                sorted(records, key=order) if order else records
            )
        ]
        return arrivals.run(
            lambda: job_class(arrivals.stream(), detector, arrivals.job_folder),
            *batches,
        )

    return run_job


def test_alerts_are_emitted_exactly_once_and_skipped_rows_are_retained(
    run_in_thirds, odd_tables
):
    job = run_in_thirds(AnomalyAlerts)
    assert_matches_sql(job.result(), odd_tables, load_sql("stream_anomaly_alerts"))
    unscorable_ids = (
        odd_tables.database.sql(load_sql("find_unscorable_rows")).df().conn_id
    )
    assert sorted(row.conn_id for row in job.skipped().collect()) == sorted(
        unscorable_ids
    )


def test_late_data_updates_hourly_rates(run_in_thirds, odd_tables):
    assert_matches_sql(
        run_in_thirds(HourlyAnomalyRates).result(),
        odd_tables,
        load_sql("stream_hourly_anomaly_rates"),
    )


def test_bursts_do_not_depend_on_arrival_order(run_in_thirds, odd_tables):
    assert_matches_sql(
        run_in_thirds(AnomalyBursts).result(),
        odd_tables,
        load_sql("stream_anomaly_bursts"),
    )


def test_late_alert_merges_bursts_only_within_session_gap(arrivals):
    start = datetime(1969, 12, 31, 23, 55)
    session_gap = timedelta(minutes=10)

    def build_job():
        return AnomalyBursts(
            arrivals.stream(), make_src_bytes_detector(0), arrivals.job_folder
        )

    def process_batch(**event_times):
        records = [
            make_connection(
                conn_id=ord(key), sensor_id=1, started_at=event_time, src_bytes=20
            )
            for key, event_time in event_times.items()
        ]
        return [
            row.anomaly_count
            for row in sorted(
                arrivals.run(build_job, {LIVE: records}).result().collect()
            )
        ]

    assert process_batch(
        a=start,
        c=start + 2 * session_gap,
        d=start + 3 * session_gap + timedelta(microseconds=1),
    ) == [1, 1, 1]
    assert process_batch(b=start + session_gap) == [3, 1]


def test_sensor_thresholds_stay_within_rank_error(run_in_thirds, odd_tables):
    scores_by_sensor = odd_tables.query(
        "SELECT sensor_id, sq_dist FROM scores WHERE source = 'live'"
    ).groupby("sensor_id")
    for row, (sensor_id, sensor_scores) in zip(
        sorted(run_in_thirds(SensorThresholds).result().collect()),
        scores_by_sensor,
        strict=True,
    ):
        assert row[:2] == (sensor_id, len(sensor_scores))
        assert_within_rank_error(row.threshold, sensor_scores.sq_dist, 0.95, error=0.02)


def test_centers_do_not_depend_on_batch_boundaries(
    spark, run_in_thirds, odd_tables, detector, tmp_path
):
    single_batch_df = CenterUpdates(
        stream_table(spark, odd_tables.folder, LIVE), detector, tmp_path / "at once"
    ).catch_up()
    job = run_in_thirds(CenterUpdates, order=lambda record: record["received_at"])
    rows = sorted(job.result().collect())
    assert_same_rows(rows, single_batch_df.collect())
    saved_detector = load_detector(spark, job.model_path)
    assert (saved_detector.centers.tolist(), saved_detector.threshold) == (
        [row.center for row in rows],
        detector.threshold,
    )


def test_backlog_replay_batches_by_date_and_resumes_after_failure(
    spark, odd_tables, detector, tmp_path, monkeypatch
):
    def save_then_fail_once(*args):
        save_detector(*args)
        saved_detectors.append(args[1])
        if len(saved_detectors) == 6:
            raise InterruptedError

    def replay():
        backlog_df = read_table(spark, odd_tables.folder, LIVE)
        return replay_backlog(
            backlog_df, detector, tmp_path / "job", 10**9, batch_days=4
        )

    saved_detectors = []
    single_batch_df = CenterUpdates(
        stream_table(spark, odd_tables.folder, LIVE), detector, tmp_path / "at once"
    ).catch_up()
    monkeypatch.setattr(centers, "save_detector", save_then_fail_once)
    with pytest.raises(StreamingQueryException):
        replay()
    assert (
        load_detector(spark, tmp_path / "job" / "model")
        == saved_detectors[-1]
        != saved_detectors[0]
    )
    assert_same_rows(replay().result().collect(), single_batch_df.collect())
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]*"))) > 2


def test_capture_files_are_counted_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    # The truncated line and the semicolon-delimited file are synthetic test data.
    captures = {
        "a.csv": [
            to_csv_line(make_connection(src_bytes=50)),
            "0,tcp",
            "",
            to_csv_line(make_connection()),
        ],
        "b.csv": ["1;2;3", "4;5;6"],
        "c.csv": [to_csv_line(make_connection(src_bytes=50, label="x."))] * 2,
    }
    for batch_id, (filename, lines) in enumerate(captures.items()):
        (input_dir / filename).write_text("\n".join(lines))
        job = CaptureScoring(spark, input_dir, make_src_bytes_detector(0), job_dir)
        totals = job.catch_up().first()
        assert (
            job_dir / "results.txt"
        ).read_text() == f"anomaly_count={totals.anomaly_count}\n"
        if batch_id == 1:
            delete_checkpoint_commit(job_dir, batch_id)
    assert totals == (3, 1, 4, 3, 3)
    assert sorted(row[:2] for row in job.quarantine.read().collect()) == [
        ("a.csv", 2),
        ("b.csv", 1),
        ("b.csv", 2),
    ]


def test_job_uses_rocksdb_state_store_and_preserves_session_conf(spark, arrivals):
    original_conf = spark.conf.getAll
    job = SensorThresholds(
        arrivals.stream(), make_src_bytes_detector(0), arrivals.job_folder
    )
    query = job.start("100 milliseconds")
    try:
        write_parquet(
            arrivals.data / "staged.parquet",
            LIVE,
            [make_connection(sensor_id=4, src_bytes=3)],
        )
        (arrivals.data / "staged.parquet").rename(
            arrivals.data / f"{LIVE}.parquet" / "0.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().collect() == [(4, 1, 9)]
    assert list((arrivals.job_folder / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
