"""An inverted file (IVF) index for cosine similarity search. Vectors are assigned to their nearest centroids' cells.

The centroids are fitted with spherical k-means. A query scans only the inverted lists of its few nearest cells,
so its cost grows with the square root of the number of vectors.
"""

import math
from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets, find_equal_runs

_KMEANS_ITERATIONS = 4
_SAMPLES_PER_CELL = 32
_ROWS_PER_BATCH = 512


class IvfIndex:
    """An IVF index that assigns each unit vector to ``n_replicas`` cells and probes ``n_probes`` cells per query.

    Up to ``max_flat_size`` vectors are kept in a single cell, since brute-force search is cheaper at that size.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        n_replicas: int,
        n_probes: int,
        max_flat_size: int,
        seed: int,
    ):
        self.probes, self.centres = n_probes, None
        self.members = np.arange(len(vectors))
        self.bounds = np.array([0, len(vectors)])
        # This cell count balances the cost of the centroid search against that of scanning the probed lists.
        n_cells = min(
            math.isqrt(n_probes * n_replicas * len(vectors)), len(vectors) // 4
        )
        if len(vectors) <= max_flat_size or n_cells <= max(n_probes, n_replicas):
            return
        self.centres = _fit_centroids(vectors, n_cells, np.random.default_rng(seed))
        cells = _nearest_centroids(vectors, self.centres, n_replicas).ravel()
        self.members = np.argsort(cells, kind="stable") // n_replicas
        self.bounds = sizes_to_offsets(np.bincount(cells, minlength=n_cells))

    def meetings(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, candidate vector indices) for each batch of queries that probe the same cell."""
        if self.centres is None:
            probed = np.zeros((len(queries), 1), np.int32)
        else:
            probed = _nearest_centroids(queries, self.centres, self.probes)
        order = np.argsort(probed, axis=None, kind="stable")
        cells = probed.ravel()[order]
        query_indices = order // probed.shape[1]
        for run_start, run_length in zip(*find_equal_runs(cells), strict=True):
            candidates = self.members[
                self.bounds[cells[run_start]] : self.bounds[cells[run_start] + 1]
            ]
            for start in range(run_start, run_start + run_length, _ROWS_PER_BATCH):
                yield query_indices[
                    start : min(start + _ROWS_PER_BATCH, run_start + run_length)
                ], candidates


def _fit_centroids(
    vectors: np.ndarray, n_cells: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means on a sample, first projecting out the mean direction to avoid skewed cell sizes."""
    sample = vectors[rng.permutation(len(vectors))[: _SAMPLES_PER_CELL * n_cells]]
    (mean_direction,) = _l2_normalize(sample.mean(axis=0, keepdims=True))
    sample = _l2_normalize(sample - np.outer(sample @ mean_direction, mean_direction))
    centroids = sample[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(sums, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = _l2_normalize(sums)
    return centroids


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), k), np.int32)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        similarities = vectors[start : start + _ROWS_PER_BATCH] @ centroids.T
        nearest[start : start + _ROWS_PER_BATCH] = np.argpartition(
            similarities, -k, axis=1
        )[:, -k:]
    return nearest


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
