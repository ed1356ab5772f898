"""Vectorised exact nearest-neighbour search over a small codebook, using Orchard's algorithm (Orchard 1991).

Each entry stores the other entries sorted by distance. For each point, the search scans the neighbour list of the
current best entry, and restarts on a closer entry's list as soon as it finds one. By the triangle inequality, an
entry more than twice as far from the best entry as the point is cannot be nearer, so the rest of the list is pruned.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NearestMatches:
    """Per-point search results: the nearest entry, its squared distance, and the number of distances computed."""

    entries: np.ndarray
    errors: np.ndarray
    n_distances: np.ndarray


class Codebook:
    """Integer ``entries``, one per row, with precomputed neighbour lists. All arithmetic is exact."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        pairwise_distances = np.array(
            [_squared_norms(entries - entry) for entry in entries]
        )
        self.neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        sorted_distances = np.take_along_axis(
            pairwise_distances, self.neighbours, axis=1
        )
        # Append a sentinel distance so that every scan stops at the end of its list.
        self.gaps = np.pad(
            sorted_distances, ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max
        )
        self.central = int(pairwise_distances.sum(axis=1, dtype=float).argmin())

    def nearest(self, points: np.ndarray) -> NearestMatches:
        """Find each point's nearest entry, starting from the medoid. Ties are broken by lowest index."""
        best = np.full(len(points), self.central)
        best_distances = _squared_norms(points - self.entries[self.central])
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, self.central] = True
        active = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        while True:
            # The factor is 4 because distances are squared. An entry at exactly twice the distance may still tie.
            active = active[
                self.gaps[best[active], cursors[active]] <= 4 * best_distances[active]
            ]
            if not len(active):
                return NearestMatches(best, best_distances, visited.sum(axis=1))
            candidates = self.neighbours[best[active], cursors[active]]
            cursors[active] += 1
            is_unvisited = ~visited[active, candidates]
            point_ids = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[point_ids, candidates] = True
            distances = _squared_norms(points[point_ids] - self.entries[candidates])
            is_better = (distances < best_distances[point_ids]) | (
                distances == best_distances[point_ids]
            ) & (candidates < best[point_ids])
            improved = point_ids[is_better]
            best[improved], best_distances[improved], cursors[improved] = (
                candidates[is_better],
                distances[is_better],
                0,
            )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
