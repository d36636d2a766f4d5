"""Multi-probe LSH tables and probe sequences for Euclidean distance.

Hashing uses the p-stable scheme of Datar et al. (2004): a Gaussian projection, shifted and quantized into cells.
Probing follows Lv et al., "Multi-Probe LSH" (2007): a neighbour most likely lies across the cell boundaries closest
to the query, so buckets are probed in order of the sum of squared distances to the boundaries crossed.
"""

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np

from tieout.llm.arrays import odd_multipliers

PROBES_PER_TABLE = 128


@dataclass(frozen=True)
class HashTables:
    """LSH tables, each keyed by ``hashes`` projections quantized to ``width``. A query probes ``probes`` buckets."""

    width: float
    hashes: int
    tables: int
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys are disjoint across tables."""
        return self._keys(np.floor(self._project(vectors)))

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, most promising first."""
        projection = self._project(query[None])[0]
        cells = np.floor(projection)
        distances = np.concatenate([projection - cells, 1 - projection + cells], axis=1)
        key_deltas = np.concatenate([-self._weights(), self._weights()], axis=1)
        boundary_order = np.argsort(distances, axis=1)
        perturbation_masks = perturbations(self.hashes)
        scores = (
            np.take_along_axis(distances, boundary_order, axis=1) ** 2
            @ perturbation_masks.T
        )
        keys = (
            self._keys(cells)[:, None]
            + np.take_along_axis(key_deltas, boundary_order, axis=1)
            @ perturbation_masks.T
        )
        return keys.ravel()[np.argsort(scores.ravel(), kind="stable")[: self.probes]]

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets = _generate_projections(
            vectors.shape[1], self.tables * self.hashes, self.seed
        )
        projections = np.nan_to_num(vectors @ directions / self.width + offsets).clip(
            -(2.0**62), 2.0**62
        )
        return projections.reshape(len(vectors), self.tables, self.hashes)

    def _weights(self) -> np.ndarray:
        return odd_multipliers(self.tables * self.hashes).reshape(
            self.tables, self.hashes
        )

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        weighted = cells.astype(np.int64).view(np.uint64) * self._weights()
        return weighted.sum(axis=-1) + np.arange(self.tables, dtype=np.uint64)


@cache
def perturbations(hashes: int) -> np.ndarray:
    """Return the best perturbation sets, each as a mask over a query's cell boundaries sorted nearest first.

    Sets are enumerated by expected score using the shift and expand operations. Boundaries of rank ``r`` and
    ``2 * hashes - 1 - r`` are opposite sides of one cell, so a valid set can't contain both.
    """
    n_boundaries = 2 * hashes
    expected_scores = ((np.arange(n_boundaries) + 1) / (n_boundaries + 1)) ** 2
    perturbation_sets = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(perturbation_sets) < PROBES_PER_TABLE:
        _, ranks = heapq.heappop(heap)
        if not any(n_boundaries - 1 - rank in ranks for rank in ranks):
            perturbation_sets.append(ranks)
        if ranks[-1] + 1 < n_boundaries:
            for successor in (*ranks[:-1], ranks[-1] + 1), (*ranks, ranks[-1] + 1):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [
            [rank in ranks for rank in range(n_boundaries)]
            for ranks in perturbation_sets
        ],
        np.uint64,
    )


@cache
def _generate_projections(
    dimensions: int, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, dimensions])
    return rng.standard_normal((dimensions, count)), rng.random(count)
