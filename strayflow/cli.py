"""Train k-means anomaly detectors on network-connection records and score traffic with them.

Input paths are read as headerless CSV, or as Parquet if they end in .parquet.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strayflow.errors import StrayflowError
from strayflow.operators.detector import Detector
from strayflow.operators.kmeans import KMeansSettings
from strayflow.operators.training import Calibration
from strayflow.plans import captures, migration, onehot, scoring, training, tuning
from strayflow.runtime import create_local_dataframe
from strayflow.session import build_session
from strayflow.sources.connections import load_connections
from strayflow.sources.legacy_models import load_legacy_detector
from strayflow.sources.model_folder import load_detector
from strayflow.sources.screening import Screening
from strayflow.streaming.captures import CaptureScoring

_SHOWN_ROWS = 100


def _screening_from_args(args: Namespace) -> Screening:
    return Screening(args.quarantine, args.strict)


def _training_settings(
    args: Namespace,
) -> tuple[Screening, KMeansSettings, Calibration]:
    kmeans = KMeansSettings(args.k, args.max_iter, args.init_steps, args.seed)
    return (
        _screening_from_args(args),
        kmeans,
        Calibration(args.quantile, args.fraction, args.seed),
    )


def _load_saved_detector(spark: SparkSession, args: Namespace) -> Detector:
    if args.mllib_version:
        return load_legacy_detector(
            spark, args.model, args.threshold, args.mllib_version
        )
    return load_detector(spark, args.model, args.threshold)


def _split_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate on a 60/40 train/test split of labelled records, and save the detector."""
    return training.split_train_evaluate(
        spark, args.labeled, args.model, *_training_settings(args)
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on all records and save the detector; with --test, also evaluate it."""
    if args.test:
        return training.train_then_evaluate(
            spark, args.training, args.test, args.model, *_training_settings(args)
        )
    trained = training.train_and_save(
        spark, args.training, args.model, *_training_settings(args)
    )
    return create_local_dataframe(
        spark,
        [(trained.train_rows, trained.detector.threshold)],
        "train_rows bigint, threshold double",
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the anomalies in traffic with a saved detector and write the count."""
    return scoring.count_anomalies(
        spark,
        args.traffic,
        _load_saved_detector(spark, args),
        args.result,
        _screening_from_args(args),
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a saved detector on labelled records and write the report."""
    return scoring.evaluate_pretrained(
        spark, args.records, _load_saved_detector(spark, args), args.report
    )


def _onehot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on one-hot features, count the anomalies in separate traffic and show the first ten."""
    return onehot.train_and_score(
        spark, args.training, args.traffic, *_training_settings(args)
    )


def _sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the clustering cost for several values of one hyperparameter."""
    connections_df = load_connections(spark, args.training)
    if args.setting == "runs":
        return tuning.sweep_restarts(connections_df, args.values)
    return tuning.sweep_setting(connections_df, args.setting, args.values)


def _load_captures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a directory of raw captures into a typed table, writing invalid lines to a quarantine table."""
    return (
        captures.load_captures(spark, args.folder, args.table, args.quarantine)
        .groupBy("labeled")
        .count()
    )


def _migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a legacy MLlib model to the current feature hashing, and count the predictions that change."""
    paths = args.legacy_model, args.training, args.traffic, args.model
    return migration.migrate_detector(spark, *paths, args.mllib_version).drop("center")


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new capture files in a directory; with --interval, keep watching it."""
    job = CaptureScoring(
        spark, args.inbox, _load_saved_detector(spark, args), args.folder
    )
    job.start(args.interval).awaitTermination()
    return job.result()


def _parser() -> ArgumentParser:
    screening_opts, training_opts, model_opts = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    screening_opts.add_argument(
        "--strict", action="store_true", help="fail on a row that cannot be scored"
    )
    screening_opts.add_argument(
        "--quarantine", help="folder for the rows that cannot be scored"
    )
    training_opts.add_argument(
        "--k", type=int, default=KMeansSettings.k, help="number of clusters"
    )
    training_opts.add_argument(
        "--max-iter",
        type=int,
        default=KMeansSettings.max_iter,
        help="most k-means iterations",
    )
    training_opts.add_argument(
        "--init-steps",
        type=int,
        default=KMeansSettings.init_steps,
        help="k-means|| seeding steps",
    )
    training_opts.add_argument(
        "--seed",
        type=int,
        default=KMeansSettings.seed,
        help="seed of the split, fit and sample",
    )
    training_opts.add_argument(
        "--quantile",
        type=float,
        default=Calibration.quantile,
        help="quantile that is the threshold",
    )
    training_opts.add_argument(
        "--fraction",
        type=float,
        default=Calibration.fraction,
        help="share of rows to calibrate on",
    )
    model_opts.add_argument(
        "--threshold", help="threshold file to use instead of the model's own"
    )
    model_opts.add_argument(
        "--mllib-version",
        type=int,
        help="the model is an MLlib folder of this major Spark version",
    )

    parser = ArgumentParser(prog="strayflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        path_args: Sequence[str],
        *parent_parsers: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command(
        "split-train", _split_train, ["labeled", "model"], screening_opts, training_opts
    )
    train_parser = add_command(
        "train", _train, ["training", "model"], screening_opts, training_opts
    )
    train_parser.add_argument(
        "--test", help="labelled records to measure the detector on"
    )
    add_command(
        "score", _score, ["traffic", "model", "result"], screening_opts, model_opts
    )
    add_command("evaluate", _evaluate, ["records", "model", "report"], model_opts)
    add_command(
        "onehot", _onehot, ["training", "traffic"], screening_opts, training_opts
    )
    sweep_parser = add_command("sweep", _sweep, ["training"])
    sweep_parser.add_argument(
        "setting", choices=["k", "init_steps", "max_iter", "runs"]
    )
    sweep_parser.add_argument("values", type=int, nargs="+")
    add_command("load-captures", _load_captures, ["folder", "table", "quarantine"])
    migrate_parser = add_command(
        "migrate", _migrate, ["legacy_model", "training", "traffic", "model"]
    )
    migrate_parser.add_argument(
        "--mllib-version",
        type=int,
        default=1,
        help="major Spark version that saved the folder",
    )
    watch_parser = add_command(
        "watch", _watch, ["inbox", "model", "folder"], model_opts
    )
    watch_parser.add_argument(
        "--interval", help='time between batches, such as "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result. Return exit code 1 if the input is invalid."""
    args = _parser().parse_args(argv)
    try:
        result_df = args.run(
            SparkSession.getActiveSession() or build_session(), args
        ).drop("centers")
    except StrayflowError as error:
        print(f"strayflow: {error}", file=sys.stderr)
        return 1
    result_df.show(_SHOWN_ROWS, truncate=False, vertical=len(result_df.columns) > 2)
    return 0
