"""Vectors that store one-hot blocks as category codes, so the cost per row is independent of vocabulary size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class IndicatorVectors:
    """Sparse representation of a matrix of shape (``dims``, rows).

    ``numbers`` holds the values of the dimensions in ``numeric_slots``. ``ranks`` holds an array of category codes for
    each one-hot block in ``blocks``. A code is the index of the row's 1 within the block; a code equal to the block
    width means all zeros.
    """

    dims: int
    numeric_slots: Sequence[int]
    blocks: Sequence[slice]
    numbers: np.ndarray
    ranks: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        return self.dims, self.numbers.shape[1]

    def take(self, indices: np.ndarray, axis: int) -> IndicatorVectors:
        """Select the rows at ``indices``, like ``ndarray.take`` along axis 1."""
        return replace(
            self,
            numbers=self.numbers.take(indices, axis),
            ranks=self.ranks.take(indices, axis),
        )

    def dense(self) -> np.ndarray:
        """Convert to a dense matrix."""
        matrix = np.zeros(self.shape)
        matrix[self.numeric_slots] = self.numbers
        for block, codes in zip(self.blocks, self.ranks):
            row_indices = np.flatnonzero(codes < block.stop - block.start)
            matrix[block.start + codes[row_indices], row_indices] = 1
        return matrix

    def products(self, centers: np.ndarray) -> np.ndarray:
        """Compute ``centers @ matrix`` without building the dense matrix."""
        dot_products = centers[:, self.numeric_slots] @ self.numbers
        for center_coords, codes in self._by_rank(centers):
            dot_products += center_coords.take(codes, axis=1)
        return dot_products

    def block_distances(
        self, centers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block, yield a lookup table of squared-distance terms by (center, code), and the rows' codes."""
        for center_coords, codes in self._by_rank(centers):
            # Sum the other dimensions instead of subtracting one from the total, to avoid catastrophic cancellation.
            squares = np.square(center_coords)
            lookup = np.square(center_coords - 1)
            lookup[:, -1] = 0
            lookup[:, 1:] += np.cumsum(squares[:, :-1], axis=1)
            lookup[:, :-1] += np.cumsum(squares[:, :0:-1], axis=1)[:, ::-1]
            yield lookup, codes

    def sums(self, cluster_ids: np.ndarray, numeric_sums: np.ndarray) -> np.ndarray:
        """Sum the vectors by cluster, given their numeric sums. Rows with a negative cluster id are ignored."""
        num_clusters = len(numeric_sums)
        cluster_sums = np.empty((num_clusters, self.dims))
        cluster_sums[:, self.numeric_slots] = numeric_sums
        for block, codes in zip(self.blocks, self.ranks):
            width = block.stop - block.start + 1
            counts = np.bincount(
                (cluster_ids + 1) * width + codes, minlength=(num_clusters + 1) * width
            )
            cluster_sums[:, block] = counts.reshape(-1, width)[1:, :-1]
        return cluster_sums

    def _by_rank(self, centers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block, codes in zip(self.blocks, self.ranks):
            yield np.column_stack([centers[:, block], np.zeros(len(centers))]), codes


Vectors = np.ndarray | IndicatorVectors


def dense(vectors: Vectors, indices: np.ndarray | None = None) -> np.ndarray:
    """Return the rows at ``indices`` (all rows by default) as a dense matrix of shape (dims, rows)."""
    selected = vectors if indices is None else vectors.take(indices, axis=1)
    return selected.dense() if isinstance(selected, IndicatorVectors) else selected
