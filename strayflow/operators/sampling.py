"""Train/test splits and Bernoulli sampling. All are narrow transformations, with no shuffle or sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.functions.draws import DEFAULT_SEED, portable_draw, uniform_draw

TRAIN_FRACTION = 0.6
SAMPLE_FRACTION = 0.10


def _assign_split(draw: Column, train_fraction: float) -> Column:
    return F.when(draw < train_fraction, "train").otherwise("test")


def random_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``side`` column: ``'train'`` with probability ``train_fraction``, otherwise ``'test'``.

    A single column holds the assignment, so the splits are disjoint. Rows with the same ``key`` get the same split.
    """
    return df.withColumn(
        "side", _assign_split(uniform_draw("split", seed, key), train_fraction)
    )


def is_test_row(
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> Column:
    """Return a predicate for the rows that :func:`random_split` assigns to the test split."""
    return uniform_draw("split", seed, key) >= train_fraction


def bernoulli_sample(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample each row, or each ``key``, with probability ``fraction``, without replacement."""
    return df.filter(uniform_draw("sample", seed, key) < fraction)


def portable_sample(
    df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample deterministically by ``key``, keeping rows whose portable ``sample`` draw is below ``fraction``."""
    return df.filter(portable_draw("sample", seed, key) < fraction)


def portable_split(
    df: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side`` and ``in_sample`` (the training split's calibration sample), deterministically by ``key``."""
    split = _assign_split(portable_draw("split", seed, key), train_fraction)
    in_sample = (F.col("side") == "train") & (
        portable_draw("sample", seed, key) < fraction
    )
    return df.withColumn("side", split).withColumn("in_sample", in_sample)
