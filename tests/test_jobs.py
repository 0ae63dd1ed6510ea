"""Test batch job outputs, rerun behavior and the CLI."""

from datetime import datetime

import pytest

from strayflow.cli import main
from strayflow.errors import StrayflowError, UnscorableRowsError
from strayflow.operators.capture_checks import rejected_lines
from strayflow.operators.evaluation import evaluate
from strayflow.operators.kmeans import KMeansSettings
from strayflow.plans import captures, onehot, scoring, training, tuning
from strayflow.plans.upkeep import AlertTable, LabeledTraffic, ScoreTable
from strayflow.sources.model_folder import load_detector, save_detector
from strayflow.sources.screening import Screening
from strayflow.sources.stored_table import StoredTable
from strayflow.sources.tables import read_table
from tests.support.compare import track_rows_read
from tests.support.records import (
    make_src_bytes_detector,
    make_connection,
    to_csv_line,
    make_dataframe,
    traffic,
)

FAST_KMEANS_SETTINGS = KMeansSettings(k=2, max_iter=2, init_steps=1)
FAST_CLI_OPTIONS = ["--k", "3", "--max-iter", "2", "--init-steps", "1"]


def write_csv(path, records):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(to_csv_line(record) + "\n" for record in records))
    return str(path)


def make_live_connections_df(spark, src_bytes_by_id: dict[int, int | None]):
    metadata = {"sensor_id": 1, "received_at": datetime(2026, 6, 1)}
    records = [
        make_connection(conn_id=conn_id, src_bytes=src_bytes, **metadata)
        for conn_id, src_bytes in src_bytes_by_id.items()
    ]
    return make_dataframe(spark, records, "live_connections")


def test_detector_trained_on_benign_csv_detects_attacks_in_new_traffic(spark, tmp_path):
    benign_records = [
        record for record in traffic(1500, seed=1) if record.pop("label") == "normal."
    ]
    test_records = traffic(600, seed=2)
    model_path, report_path, result_path = (
        str(tmp_path / name) for name in ("model", "report.txt", "results.txt")
    )
    test_path = write_csv(tmp_path / "test.csv", test_records)

    assert (
        main(
            [
                "train",
                write_csv(tmp_path / "benign.csv", benign_records),
                model_path,
                "--strict",
            ]
        )
        == 0
    )
    assert main(["evaluate", test_path, model_path, report_path]) == 0
    assert main(["score", test_path, model_path, result_path]) == 0

    metrics = dict(
        line.split("=") for line in (tmp_path / "report.txt").read_text().splitlines()
    )
    assert (
        len(metrics) == 10
        and metrics["Recall"] == "1.0"
        and float(metrics["False Positive Rate"]) < 0.15
    )
    assert metrics["TP"] == str(
        sum(record["label"] != "normal." for record in test_records)
    )
    assert (
        tmp_path / "results.txt"
    ).read_text() == f"anomaly_count={metrics['Anomaly']}\n"


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["split-train", "{csv}", "{out}", *FAST_CLI_OPTIONS], "f1_score"),
        (["train", "{csv}", "{out}", "--test", "{csv}", *FAST_CLI_OPTIONS], "f1_score"),
        (["onehot", "{csv}", "{csv}", *FAST_CLI_OPTIONS], "example_ids"),
        (["sweep", "{csv}", "k", "1", "2"], "wssse"),
        (["load-captures", "{csv}", "{out}/table", "{out}/quarantine"], "200"),
        (["watch", "{csv}", "{model}", "{out}"], "scored_rows    | 200"),
    ],
)
def test_commands(spark, tmp_path, capsys, arguments, shown):
    write_csv(tmp_path / "csv" / "day.csv", traffic(200))
    save_detector(spark, make_src_bytes_detector(0), tmp_path / "model")
    paths = {name: tmp_path / name for name in ("csv", "out", "model")}
    assert main([argument.format(**paths) for argument in arguments]) == 0
    assert shown in capsys.readouterr().out


def test_invalid_input_exits_with_status_1_and_saves_no_model(spark, tmp_path, capsys):
    unlabeled_path = write_csv(tmp_path / "unlabeled.csv", [make_connection()])
    assert (
        main(
            ["train", unlabeled_path, str(tmp_path / "model"), "--test", unlabeled_path]
        )
        == 1
    )
    assert (
        "has 41 columns" in capsys.readouterr().err
        and not (tmp_path / "model").exists()
    )


def test_saved_detector_matches_reported_threshold(spark, tmp_path):
    df = make_dataframe(spark, traffic(400))
    for job in (
        lambda: training.split_train_evaluate(
            spark, df, tmp_path, kmeans=FAST_KMEANS_SETTINGS
        ),
        lambda: training.recalibrate_evaluate(
            df, make_src_bytes_detector(0, 900), tmp_path
        ),
        lambda: training.refine_detector(
            df, make_src_bytes_detector(0, 900), tmp_path, iterations=1
        ),
        lambda: tuning.choose_cluster_count(
            df, tmp_path, [1, 2, 3], FAST_KMEANS_SETTINGS
        ).filter("chosen"),
    ):
        assert job().first().threshold == load_detector(spark, tmp_path).threshold


def test_scoring_overwrites_result_and_quarantines_in_one_pass(spark, tmp_path):
    result_path = tmp_path / "results.txt"
    result_path.write_text("anomaly_count=123456\nleft over\n")
    df = make_live_connections_df(spark, {1: 10, 2: 11, 3: None})
    summary_df = scoring.count_anomalies(
        spark, df, make_src_bytes_detector(0), result_path, Screening(tmp_path)
    )
    assert (
        summary_df.collect() == [(2, 1, 100, 1)]
        and result_path.read_text() == "anomaly_count=1\n"
    )
    assert StoredTable(spark, tmp_path / "traffic").read().count() == 1
    assert scoring.evaluate_pretrained(
        spark, df, make_src_bytes_detector(20), result_path
    ).collect() == [("anomaly_count", 0)]
    assert result_path.read_text() == "anomaly_count=0\n"


def test_strict_onehot_job_fails_on_unseen_categories(spark):
    train_df = make_dataframe(spark, traffic(200))
    unseen_df = make_dataframe(spark, [make_connection(service="quic")])
    with pytest.raises(UnscorableRowsError, match="unseen_value"):
        onehot.train_and_score(
            spark, train_df, unseen_df, Screening(strict=True), FAST_KMEANS_SETTINGS
        )


def test_export_anomalies_overwrites_previous_run(spark, tmp_path):
    df = make_live_connections_df(spark, {1: 0, 2: 500})
    (tmp_path / "_notes.txt").write_text("not part of the table")
    for center, anomaly_id in ((0, 2), (500, 1)):
        exported_df = scoring.export_anomalies(
            df, make_src_bytes_detector(center), tmp_path
        )
        assert [row.conn_id for row in exported_df.collect()] == [anomaly_id]
        assert [row.conn_id for row in spark.read.parquet(str(tmp_path)).collect()] == [
            anomaly_id
        ]
    assert (tmp_path / "_notes.txt").exists()


def test_reloading_captures_appends_only_new_lines(spark, tmp_path):
    input_path, table_path, quarantine_path = (
        tmp_path / name for name in ("inbox", "table", "quarantine")
    )
    initial_records = [make_connection(), make_connection(duration="x")]
    write_csv(input_path / "a.csv", initial_records)
    assert (
        captures.load_captures(spark, input_path, table_path, quarantine_path).count()
        == 1
    )
    write_csv(input_path / "a.csv", [*initial_records, make_connection()])
    write_csv(input_path / "b.csv", initial_records[::-1])
    loaded_df = captures.load_captures(spark, input_path, table_path, quarantine_path)
    assert sorted(row[:2] for row in loaded_df.collect()) == [
        ("a.csv", 1),
        ("a.csv", 3),
        ("b.csv", 2),
    ]
    assert sorted(
        row[:2] for row in StoredTable(spark, quarantine_path).read().collect()
    ) == [("a.csv", 2), ("b.csv", 1)]


def test_corrected_line_moves_from_quarantine_to_table(spark, tmp_path):
    def write_and_load(*records):
        write_csv(tmp_path / "inbox" / "a.csv", records)
        loaded_df = captures.load_captures(
            spark, tmp_path / "inbox", tmp_path / "table", tmp_path / "quarantine"
        )
        output_dfs = loaded_df, StoredTable(spark, tmp_path / "quarantine").read()
        return [sorted(row.line_no for row in df.collect()) for df in output_dfs]

    valid = make_connection()
    malformed = make_connection(duration="x")
    assert write_and_load(valid, malformed, valid, malformed) == [[1, 3], [2, 4]]
    assert (
        write_and_load(valid, valid, valid, malformed)
        == write_and_load(valid, valid, valid, malformed)
        == [[1, 2, 3], [4]]
    )


def test_capture_name_collision_raises_error(spark, tmp_path):
    input_path = tmp_path / "inbox"
    output_paths = (tmp_path / "table", tmp_path / "quarantine")
    input_path.mkdir()
    write_csv(input_path / "mon" / "a.csv", traffic(3, seed=1))
    write_csv(input_path / "tue" / "a.csv", traffic(4, seed=2))
    captures.load_captures(spark, input_path / "mon", *output_paths)
    with pytest.raises(StrayflowError, match="another capture called 'a.csv'"):
        captures.load_captures(spark, input_path / "tue", *output_paths)
    assert StoredTable(spark, output_paths[0]).read().count() == 3


def test_quarantine_accepts_out_of_order_lines(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables.folder, "capture_lines")
    captures.quarantine_lines(lines_df.filter("line_no % 2 = 0"), tmp_path)
    assert sorted(captures.quarantine_lines(lines_df, tmp_path).collect()) == sorted(
        rejected_lines(lines_df).collect()
    )


def test_training_on_captures_saves_detector_and_quarantines_malformed_lines(
    spark, tmp_path
):
    input_path, model_path, quarantine_path = (
        tmp_path / name for name in ("inbox", "model", "quarantine")
    )
    write_csv(
        input_path / "unlabeled.csv",
        [record for record in traffic(300) if record.pop("label")],
    )
    write_csv(
        input_path / "labeled.csv",
        [*traffic(20, seed=1), make_connection(hot="x", label="x.")],
    )
    report = captures.train_evaluate_captures(
        spark, input_path, model_path, quarantine_path, FAST_KMEANS_SETTINGS
    ).first()
    saved_detector = load_detector(spark, model_path)
    assert (saved_detector.centers.tolist(), saved_detector.threshold) == (
        report.centers,
        report.threshold,
    )
    assert [
        row[:2] for row in StoredTable(spark, quarantine_path).read().collect()
    ] == [("labeled.csv", 21)]


def test_recalibrated_threshold_is_written_with_full_precision(spark, tmp_path):
    report_df = scoring.recalibrate_threshold(
        make_dataframe(spark, traffic(300)),
        make_src_bytes_detector(0.1),
        tmp_path / "threshold.txt",
    )
    assert (
        float((tmp_path / "threshold.txt").read_text()) == report_df.first().threshold
    )


def test_hashed_training_reads_each_input_once(spark, tmp_path):
    records = [*traffic(300), make_connection(flag=None)]
    (full_df, full_reads), (train_df, train_reads), (test_df, test_reads) = (
        track_rows_read(make_dataframe(spark, records)) for _ in range(3)
    )
    assert (
        training.split_train_evaluate(
            spark, full_df, tmp_path, kmeans=FAST_KMEANS_SETTINGS
        )
        .first()
        .skipped_rows
        == 1
    )
    training.train_then_evaluate(
        spark, train_df, test_df, tmp_path, kmeans=FAST_KMEANS_SETTINGS
    )
    assert full_reads.value == train_reads.value == test_reads.value == len(records)


def test_score_captures_writes_one_result_line_per_accepted_file(spark, tmp_path):
    input_path, results_path, quarantine_path = (
        tmp_path / name for name in ("inbox", "results", "quarantine")
    )
    write_csv(
        input_path / "a.csv",
        [make_connection(src_bytes=50), make_connection(), make_connection(flag="")],
    )
    (input_path / "refused.csv").write_text("1;2;3\n")
    for center in (500, 0):
        captures.score_captures(
            spark,
            input_path,
            make_src_bytes_detector(center),
            results_path,
            quarantine_path,
        )
    assert spark.read.text(str(results_path)).select("value").collect() == [
        ("a.csv\tanomaly_count=1",)
    ]
    reasons_df = StoredTable(spark, quarantine_path).read().select("reason", "feature")
    assert dict(reasons_df.collect()) == {"empty_field": "flag", "file_width": None}


def test_score_table_scores_only_new_connections_and_skips_completed_loads(
    spark, tmp_path
):
    ScoreTable(spark, tmp_path).add_load(
        "monday",
        make_live_connections_df(spark, {1: 1, 2: 2, 3: None}),
        make_src_bytes_detector(0),
    )
    reopened_table = ScoreTable(spark, tmp_path)
    reopened_table.add_load(
        "monday", make_live_connections_df(spark, {9: 9}), make_src_bytes_detector(0)
    )
    reopened_table.add_load(
        "tuesday",
        make_live_connections_df(spark, {2: 2, 4: 4}),
        make_src_bytes_detector(10),
    )
    assert dict(reopened_table.read().select("conn_id", "sq_dist").collect()) == {
        1: 1,
        2: 4,
        4: 36,
    }
    assert reopened_table.read().count() == 3


def test_model_changes_update_alerts_idempotently(spark, tmp_path):
    history_df = make_live_connections_df(spark, {1: 0, 2: 50, 3: 100})
    alerts = AlertTable(spark, tmp_path)
    for change_id, center in (("first", 0), ("second", 50), ("second", 50)):
        alerts.apply_model(change_id, history_df, make_src_bytes_detector(center))
    expected = [
        (1, 1, "new", None, 2500),
        (2, 1, "cleared", 2500, 0),
        (3, 1, "kept", 10_000, 2500),
    ]
    assert sorted(alerts.read().collect()) == expected
    alerts.apply_model("roll back", history_df, make_src_bytes_detector(0))
    assert [row.status for row in sorted(alerts.read().collect())] == [
        "cleared",
        "new",
        "kept",
    ]


def test_older_verdict_does_not_overwrite_newer_verdict(spark, tmp_path):
    def make_verdicts_df(*rows):
        columns = ("verdict_id", "conn_id", "decided_at", "label")
        return make_dataframe(
            spark, [dict(zip(columns, row)) for row in rows], "verdicts"
        )

    early = datetime(2026, 6, 2)
    late = datetime(2026, 6, 3)
    connections_df, rows_read = track_rows_read(
        make_live_connections_df(spark, {1: 50, 2: 0})
    )
    labeled = LabeledTraffic(spark, tmp_path / "labeled", tmp_path / "unmatched")
    labeled.add_verdicts(
        "a",
        make_verdicts_df(
            (1, 1, late, None), (5, 2, early, "normal."), (6, 7, early, "x.")
        ),
        connections_df,
    )
    labeled.add_verdicts(
        "b",
        make_verdicts_df((9, 1, early, "normal."), (4, 2, early, "x.")),
        connections_df,
    )
    assert (
        dict(labeled.read().select("conn_id", "verdict_id").collect()) == {1: 1, 2: 5}
        and rows_read.value == 2 * 2
    )
    assert labeled.unmatched().collect() == [(6, 7, early, "x.")]
    assert evaluate(labeled.read(), make_src_bytes_detector(0)) == (1, 1, 0, 0)

    labeled.add_verdicts(
        "retry", labeled.unmatched(), make_live_connections_df(spark, {7: 0})
    )
    assert labeled.read().count() == 3
