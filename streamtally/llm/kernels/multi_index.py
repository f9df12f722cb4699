"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook, and each codeword pair is a cell of the product grid.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Self

import numpy as np
from numpy.random import Generator

_KMEANS_ITERATIONS = 8
_NUM_TRIALS = 1 << 16
_ROWS_PER_BATCH = 1 << 9


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite rows in double precision without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad rows to `dimensions`. Neither increases the distance between rows."""
    return np.pad(
        vectors[:, :dimensions], [(0, 0), (0, max(dimensions - vectors.shape[1], 0))]
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with a distance-based probe limit.

    Attributes:
        codebooks: The centroids for each half of a vector.
        slack: How far to probe beyond a vector's nearest cell, in squared distance.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, min_cosine: float, recall: float
    ) -> Self:
        """Train a codebook on each half of the sample, then calibrate the slack to a target recall.

        Recall is measured on synthetic neighbours exactly at `min_cosine`, the hardest to find.
        """
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        index = cls(
            tuple(_fit_kmeans(half, num_codewords, rng) for half in halves), np.inf
        )
        if recall >= 1:
            return index
        slacks = [
            index._trial_slacks(sample, min_cosine, rng)
            for _ in range(_NUM_TRIALS // _ROWS_PER_BATCH)
        ]
        return replace(index, slack=float(np.quantile(slacks, recall)) + 1e-9)

    def cells(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """Yield the cells to probe for each vector, nearest first, starting with its own cell."""
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            batch = vectors[start : start + _ROWS_PER_BATCH]
            yield from map(self._within_slack, *self._distances(batch))

    def _within_slack(self, row_dists: np.ndarray, col_dists: np.ndarray) -> list[int]:
        max_distance = row_dists.min() + col_dists.min() + self.slack
        nearby_cells = takewhile(
            lambda cell: cell[0] <= max_distance, multi_sequence(row_dists, col_dists)
        )
        return [row * len(col_dists) + column for _, row, column in nearby_cells]

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        dimensions = sum(codebook.shape[1] for codebook in self.codebooks)
        halves = np.array_split(resize_vectors(vectors, dimensions), 2, axis=1)
        return [
            _relative_distances(*pair)
            for pair in zip(halves, self.codebooks, strict=True)
        ]

    def _trial_slacks(
        self, sample: np.ndarray, cosine: float, rng: Generator
    ) -> np.ndarray:
        """Return the slack each sampled vector needs to reach the cell of a synthetic neighbour."""
        vectors, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, _ROWS_PER_BATCH))
        ]
        # Perturb along directions in which the data vary, since those cross the most cell boundaries.
        direction = sample_a - sample_b + rng.normal(0, 1e-6, vectors.shape)
        direction = normalize_rows(
            direction - (direction * vectors).sum(axis=1, keepdims=True) * vectors
        )
        neighbours = cosine * vectors + np.sqrt(1 - cosine**2) * direction
        rows = np.arange(len(vectors))
        halves = zip(self._distances(vectors), self._distances(neighbours), strict=True)
        return sum(
            dists[rows, neighbour_dists.argmin(axis=1)] - dists.min(axis=1)
            for dists, neighbour_dists in halves
        )


def multi_sequence(
    row_dists: np.ndarray, col_dists: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Lazily yield (sum, row, column) for all index pairs of two arrays, by ascending sum."""
    row_order = row_dists.argsort()
    col_order = col_dists.argsort()
    row_dists = row_dists[row_order]
    col_dists = col_dists[col_order]
    frontier = [(row_dists[0] + col_dists[0], 0, 0)]
    while frontier:
        distance, i, j = heapq.heappop(frontier)
        yield distance, int(row_order[i]), int(col_order[j])
        if j == 0 and i + 1 < len(row_dists):
            heapq.heappush(frontier, (row_dists[i + 1] + col_dists[0], i + 1, 0))
        if j + 1 < len(col_dists):
            heapq.heappush(frontier, (row_dists[i] + col_dists[j + 1], i, j + 1))


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, k: int, rng: Generator) -> np.ndarray:
    """Fit up to `k` centroids. k-means++ seeding keeps a cluster of near duplicates under one."""
    seed_indices = []
    min_sq_dists = np.full(len(points), 4.0)
    while len(seed_indices) < k and min_sq_dists.any():
        seed_indices.append(
            rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
        )
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    centroids = points[seed_indices]
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_relative_distances(batch, centroids).argmin(1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
