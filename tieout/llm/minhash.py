"""Compute MinHash signatures with a single hash per shingle.

Uses one-permutation hashing with the densification of Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017). The signatures of two sets match at each position with probability equal to the sets'
Jaccard similarity.
"""

from functools import cache

import numpy as np

from tieout.llm.arrays import GOLDEN_GAMMA, Lists, odd_multipliers, mix64

_EMPTY = np.uint64(2**64 - 1)


def compute_signatures(shingle_sets: Lists, size: int) -> np.ndarray:
    """Return one row of ``size`` sampled shingle hashes per set. Rows for empty sets are identical and meaningless."""
    n_sets = len(shingle_sets.counts)
    bin_indices = shingle_sets.values >> 32
    bin_indices *= size
    bin_indices >>= 32
    bin_indices += np.repeat(
        np.arange(n_sets, dtype=np.uint64) * size, shingle_sets.counts
    )
    bins = np.full((n_sets, size), _EMPTY)
    np.minimum.at(bins.ravel(), bin_indices.view(np.int64), shingle_sets.values)

    # Densify: fill each empty bin from its first non-empty donor. The search only needs a mask with one row per bin.
    is_empty = np.ascontiguousarray((bins == _EMPTY).T) & (shingle_sets.counts > 0)
    needs_donor = is_empty.copy()
    attempts = np.zeros(is_empty.shape, np.min_scalar_type(size))
    for donor_bins in _densification_order(size)[1:]:
        if not needs_donor.any():
            break
        attempts += needs_donor.view(np.uint8)
        needs_donor &= is_empty.take(donor_bins, axis=0)
    source_indices = _densification_order(size).T.take(
        np.ascontiguousarray(attempts.T) + np.arange(size) * (size + 1)
    )
    source_indices += np.arange(n_sets)[:, None] * size
    return bins.take(source_indices)


def compute_band_keys(
    shingle_sets: Lists, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH key per set and band.

    Sets with similarity s share at least one key with probability 1 - (1 - s^rows_per_band)^n_bands.
    """
    by_band = compute_signatures(shingle_sets, n_bands * rows_per_band).reshape(
        -1, n_bands, rows_per_band
    )
    return mix64(
        np.einsum(
            "sbr,br->sb",
            by_band,
            odd_multipliers(n_bands * rows_per_band).reshape(n_bands, rows_per_band),
        )
    )


@cache
def _densification_order(size: int) -> np.ndarray:
    """Return the donor for each attempt and bin: the bin itself first, then all bins in a fixed random order."""
    sort_keys = mix64(
        np.arange(1, size * size + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(size, size)
    return np.vstack([np.arange(size), np.argsort(sort_keys, axis=0)])
