"""Encoders that convert rows to feature vectors.

An encoder is a value object that is saved with its detector. It declares the columns Spark must read and converts each
Arrow batch of them to *cells*, a matrix of shape (width, rows). For most encoders the cells are the feature vectors.
A row that cannot be encoded produces a NaN or infinite cell.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.functions.columns import as_double_array
from strayflow.functions.hashing import TOKEN_HASHES, token_buckets
from strayflow.functions.indicators import IndicatorVectors, Vectors, dense
from strayflow.schema import FEATURES, HASH_BUCKETS

# Limits on the number and length of a feature's most frequent values that may be inlined in a query plan.
_COMMON_VALUES = 256
_COMMON_VALUE_CHARS = 64


class Encoder(ABC):
    """Encodes rows as vectors of ``dims`` slots. ``slots`` maps each feature to its slice of the vector."""

    dims: int
    slots: dict[str, slice]
    # Lookup table for a vocabulary too large to serialize with the encoder, and each feature's joined rank column.
    table: DataFrame | None = None
    rank_columns: Sequence[tuple[str, str]] = ()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "table"}

    @abstractmethod
    def inputs(self) -> list[Column]:
        """Return the columns required by :meth:`encode`."""

    @abstractmethod
    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Encode one batch of :meth:`inputs` as a cell matrix."""

    @property
    def width(self) -> int:
        """The number of cells per row."""
        return self.dims

    def vectors(self, cells: np.ndarray) -> Vectors:
        """Convert finite cells to feature vectors."""
        return cells

    @abstractmethod
    def describe(self) -> dict:
        """Return the JSON-serializable settings that :func:`restore_encoder` uses to rebuild this encoder."""

    def has_unseen_value(self) -> Column:
        """Return a predicate that matches rows with an out-of-vocabulary text value."""
        return F.lit(False)

    def may_have_unseen_value(self) -> Column:
        """Return a prefilter for :meth:`has_unseen_value` that needs no Python worker but may give false positives."""
        return self.has_unseen_value()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Encoder) and self.describe() == other.describe()


def _lists_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """View equal-length lists of doubles as a (width, rows) matrix; nulls become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
        .T
    )


def _dictionary_encode(column: pa.Array) -> tuple[list[str | None], np.ndarray]:
    """Return the distinct values and each row's index into them, so each value is processed only once."""
    encoded = column.dictionary_encode(null_encoding="encode")
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


class RecordEncoder(Encoder):
    """Assigns slots in feature order: one unscaled slot per numeric feature and a block of slots per text feature."""

    def __init__(self, features: Sequence[str], text_widths: Mapping[str, int]):
        self.features = list(features)
        self.text_features = [name for name in features if name in text_widths]
        self.numeric_features = [name for name in features if name not in text_widths]
        self.slots = {}
        self.dims = 0
        for name in features:
            self.slots[name] = slice(self.dims, self.dims + text_widths.get(name, 1))
            self.dims = self.slots[name].stop
        self.numeric_slots = [self.slots[name].start for name in self.numeric_features]

    def inputs(self) -> list[Column]:
        # A single array column converts to Arrow much faster than dozens of separate columns.
        return [as_double_array(self.numeric_features), *map(F.col, self.text_features)]

    def slot_names(self) -> list[tuple[str, int | None]]:
        """Return each slot's feature name and its offset in the feature's block (``None`` for numeric features)."""
        return [
            (name, offset if name in self.text_features else None)
            for name, slots in self.slots.items()
            for offset in range(slots.stop - slots.start)
        ]


class HashedEncoder(RecordEncoder):
    """Applies feature hashing, counting each text feature's tokens in a fixed number of buckets.

    It requires no fitting and accepts any value. The defaults encode connection records as 70-dimensional vectors.
    """

    def __init__(
        self,
        features: Sequence[str] = FEATURES,
        buckets: Mapping[str, int] = HASH_BUCKETS,
        hash_name: str = "murmur3",
    ):
        if hash_name not in TOKEN_HASHES:
            raise ValueError(
                f"unknown token hash {hash_name!r}; choose one of {sorted(TOKEN_HASHES)}"
            )
        super().__init__(features, buckets)
        self.buckets = dict(buckets)
        self.hash_name = hash_name

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        numeric_array, *text_arrays = inputs
        vectors = np.empty((self.dims, len(numeric_array)))
        vectors[self.numeric_slots] = _lists_to_matrix(
            numeric_array, len(self.numeric_slots)
        )
        for feature, column in zip(self.text_features, text_arrays):
            values, codes = _dictionary_encode(column)
            bucket_counts = np.column_stack(
                [self._bucket_counts(value, self.buckets[feature]) for value in values]
            )
            np.take(
                bucket_counts,
                codes,
                axis=1,
                out=vectors[self.slots[feature]],
                mode="clip",
            )
        return vectors

    def _bucket_counts(self, value: str | None, buckets: int) -> np.ndarray:
        if value is None:
            return np.full(buckets, np.nan)
        bucket_indices = np.array(token_buckets(value, buckets, self.hash_name), int)
        return np.bincount(bucket_indices, minlength=buckets).astype(float)

    def describe(self) -> dict:
        return {
            "kind": "hashed",
            "features": self.features,
            "buckets": self.buckets,
            "hash_name": self.hash_name,
        }


class RankEncoder(RecordEncoder):
    """One-hot encodes text features by vocabulary rank; each feature's last value is encoded as all zeros.

    Values must match exactly, and a row with an out-of-vocabulary value cannot be encoded. A row's cells are its
    numeric values plus one rank per text feature, so the cost per row is independent of vocabulary size.
    """

    @property
    def width(self) -> int:
        return len(self.features)

    def vectors(self, cells: np.ndarray) -> IndicatorVectors:
        numeric_values, ranks = np.split(cells, [len(self.numeric_slots)])
        text_slices = [self.slots[name] for name in self.text_features]
        return IndicatorVectors(
            self.dims,
            self.numeric_slots,
            text_slices,
            numeric_values,
            ranks.astype(np.intp),
        )

    @abstractmethod
    def _unseen_marks(self) -> Column:
        """Return a bitmask with a bit set for each text feature whose value is non-null and out of vocabulary."""

    def has_unseen_value(self) -> Column:
        return self._unseen_marks() != 0

    def unseen_features(self) -> Column:
        """Return the names of each row's text features with out-of-vocabulary values, in feature order."""
        bitmask = self._unseen_marks()
        names = (
            F.when(F.bit_get(bitmask, F.lit(bit)) == 1, name)
            for bit, name in enumerate(self.text_features)
        )
        return F.array_compact(F.array(*names))


class OneHotEncoder(RankEncoder):
    """Looks up ranks within the scan task, using an in-memory vocabulary of each feature's values in rank order."""

    def __init__(
        self,
        vocabulary: Mapping[str, Sequence[str]],
        features: Sequence[str] = FEATURES,
    ):
        super().__init__(
            features,
            {name: max(len(values) - 1, 0) for name, values in vocabulary.items()},
        )
        self.vocabulary = {name: list(values) for name, values in vocabulary.items()}
        self._ranks = {
            name: {value: rank for rank, value in enumerate(values)}
            for name, values in vocabulary.items()
        }

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        numeric_array, *text_arrays = inputs
        cells = np.empty((self.width, len(numeric_array)))
        cells[: len(self.numeric_slots)] = _lists_to_matrix(
            numeric_array, len(self.numeric_slots)
        )
        for ranks, feature, column in zip(
            cells[len(self.numeric_slots) :], self.text_features, text_arrays
        ):
            ranks[:] = self._look_up(feature, column)
        return cells

    def _look_up(self, feature: str, column: pa.Array) -> np.ndarray:
        values, codes = _dictionary_encode(column)
        return np.array(
            [self._ranks[feature].get(value, np.nan) for value in values], float
        )[codes]

    def may_have_unseen_value(self) -> Column:
        has_uncommon_value = F.lit(False)
        for name in self.text_features:
            common = [
                value
                for value in self.vocabulary[name][:_COMMON_VALUES]
                if len(value) <= _COMMON_VALUE_CHARS
            ]
            has_uncommon_value |= ~F.col(name).isin(common)
        return has_uncommon_value

    def _unseen_marks(self) -> Column:
        @F.arrow_udf("bigint")
        def compute_unseen_bitmask(text_struct: pa.Array) -> pa.Array:
            columns = zip(self.text_features, text_struct.flatten())
            unseen_flags = (
                np.isnan(self._look_up(name, col)) & np.asarray(col.is_valid())
                for name, col in columns
            )
            return pa.array(
                sum(
                    is_unseen.astype(np.int64) << bit
                    for bit, is_unseen in enumerate(unseen_flags)
                )
            )

        return compute_unseen_bitmask(F.struct(*self.text_features))

    def describe(self) -> dict:
        return {
            "kind": "onehot",
            "features": self.features,
            "vocabulary": self.vocabulary,
        }


class JoinedOneHotEncoder(RankEncoder):
    """Looks up ranks by joining to a ``table`` of ``feature``, ``value`` and ``value_index``.

    Only the block ``widths`` are sent to tasks. ``digest`` identifies the table in equality checks.
    """

    def __init__(
        self,
        table: DataFrame,
        widths: Mapping[str, int],
        digest: int,
        features: Sequence[str] = FEATURES,
    ):
        super().__init__(features, widths)
        self.table = table
        self.widths = dict(widths)
        self.digest = digest
        self.rank_columns = [(name, f"_{name}_rank") for name in self.text_features]

    def inputs(self) -> list[Column]:
        return [
            as_double_array(
                [
                    *self.numeric_features,
                    *(rank_col for _, rank_col in self.rank_columns),
                ]
            )
        ]

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        return _lists_to_matrix(inputs[0], self.width).copy()

    def _unseen_marks(self) -> Column:
        unseen_flags = (
            F.isnotnull(name) & F.isnull(rank_col)
            for name, rank_col in self.rank_columns
        )
        return sum(
            F.shiftleft(is_unseen.cast("bigint"), bit)
            for bit, is_unseen in enumerate(unseen_flags)
        )

    def describe(self) -> dict:
        return {
            "kind": "joined_onehot",
            "features": self.features,
            "widths": self.widths,
            "digest": self.digest,
        }


class PassthroughEncoder(Encoder):
    """Reads precomputed vectors from an array column. Null arrays and arrays of the wrong length cannot be encoded."""

    def __init__(self, column: str, dims: int):
        self.column = column
        self.dims = dims
        self.slots = {
            f"{column}[{slot}]": slice(slot, slot + 1) for slot in range(dims)
        }

    def inputs(self) -> list[Column]:
        vector = F.col(self.column).cast("array<double>")
        return [
            F.when(F.size(vector) == self.dims, vector).otherwise(
                F.array_repeat(F.lit(np.nan), self.dims)
            )
        ]

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        return _lists_to_matrix(inputs[0], self.dims).copy()

    def describe(self) -> dict:
        return {"kind": "ready_made", "column": self.column, "dims": self.dims}


class StandardizedEncoder(Encoder):
    """Centres and scales every slot of a base encoder. Slots with zero standard deviation are set to 0."""

    def __init__(
        self, base: Encoder, means: Sequence[float], deviations: Sequence[float]
    ):
        self.base = base
        self.dims = base.dims
        self.slots = base.slots
        self.table = base.table
        self.rank_columns = base.rank_columns
        self.means = np.asarray(means, dtype=np.float64)
        self.deviations = np.asarray(deviations, dtype=np.float64)

    def inputs(self) -> list[Column]:
        return self.base.inputs()

    def encode(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        cells = self.base.encode(inputs)
        scorable = np.isfinite(cells).all(axis=0)
        return np.where(
            scorable,
            self.standardize(self.base.vectors(np.where(scorable, cells, 0))),
            np.nan,
        )

    def has_unseen_value(self) -> Column:
        return self.base.has_unseen_value()

    def may_have_unseen_value(self) -> Column:
        return self.base.may_have_unseen_value()

    def standardize(self, vectors: Vectors) -> np.ndarray:
        """Convert the base encoder's vectors to z-scores."""
        divisors = np.where(self.deviations > 0, self.deviations, np.inf)
        with np.errstate(invalid="ignore"):
            return (dense(vectors) - self.means[:, None]) / divisors[:, None]

    def describe(self) -> dict:
        scaling = {"means": self.means.tolist(), "deviations": self.deviations.tolist()}
        return {"kind": "standardized", "base": self.base.describe(), **scaling}


_ENCODER_REGISTRY = {
    "hashed": HashedEncoder,
    "onehot": OneHotEncoder,
    "joined_onehot": JoinedOneHotEncoder,
    "ready_made": PassthroughEncoder,
    "standardized": StandardizedEncoder,
}


def restore_encoder(description: Mapping, table: DataFrame | None = None) -> Encoder:
    """Rebuild an encoder from its ``describe()`` output and its vocabulary ``table``, if any."""
    settings = dict(description)
    if "base" in settings:
        settings["base"] = restore_encoder(settings["base"], table)
    elif table is not None:
        settings["table"] = table
    return _ENCODER_REGISTRY[settings.pop("kind")](**settings)
