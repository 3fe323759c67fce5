"""Weighted min-hash signatures using the DartMinHash algorithm (Christiani, 2020).

Each element seeds pseudorandom points, called darts, in the (weight, rank) plane. A dart hits a
weighted set if its weight is below the element's weight in that set. Every dart is assigned to one
signature coordinate, which stores the minimum rank among its hits. Two sets agree in a coordinate
with probability equal to their weighted Jaccard similarity. A signature of size k costs about
k log k darts plus one per element, rather than k hashes per element.
"""

import numpy as np

from shelfpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    mix64,
    offsets_to_row_indices,
)

# Ranks are fixed-point numbers, so that their sums do not depend on how darts are batched.
_RANK_UNIT = 2.0**40
_NO_DART = np.iinfo(np.int64).max
_DART_BATCH_SIZE = 1 << 13

# (shift, bits) of each field in a dart's hash: rank gap from the previous dart, weight, coordinate.
_HASH_BIT_FIELDS = ((36, 28), (16, 20), (0, 16))


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a row of `size` ranks per set of distinct hashed `elements` with `weights` > 0."""
    signatures = np.full((len(offsets) - 1, size), _NO_DART)
    # Split each element's weight axis into the regions 0-1, 1-2, 2-4, 4-8 and so on.
    element_idx, level = expand_ranges(
        0, 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    )
    lower = (1 << level) // 2
    width = np.maximum(lower, 1)
    seed = mix64(elements[element_idx] + level.view(np.uint64) * GOLDEN_RATIO_64)
    row = offsets_to_row_indices(offsets)[element_idx]
    coverage = (weights[element_idx] - lower) / width
    mean_gap = _RANK_UNIT / width
    last_rank = np.zeros(len(seed), np.int64)
    n_generated = 0

    while len(seed):
        batch_size = min(max(_DART_BATCH_SIZE // len(seed), 1), size)
        darts = mix64(
            seed
            + np.arange(n_generated, n_generated + batch_size, dtype=np.uint64)[:, None]
        )
        gap, dart_weight, coordinate = (
            _hash_to_uniform(darts, *field) for field in _HASH_BIT_FIELDS
        )
        ranks = (np.log(gap) * -mean_gap).astype(np.int64)
        ranks = last_rank + (ranks if batch_size == 1 else np.cumsum(ranks, axis=0))
        flat_indices = row * size + (coordinate * size).astype(np.int64)
        hit_ranks = np.where(dart_weight < coverage, ranks, _NO_DART)
        np.minimum.at(signatures.ravel(), flat_indices.ravel(), hit_ranks.ravel())

        # Ranks never decrease within a region, so drop it once it cannot improve any coordinate.
        active = np.flatnonzero(ranks[-1] < signatures.max(axis=1)[row])
        seed = seed[active]
        row = row[active]
        coverage = coverage[active]
        mean_gap = mean_gap[active]
        last_rank = ranks[-1, active]
        n_generated = n_generated + batch_size
    return signatures


def _hash_to_uniform(hashes: np.ndarray, shift: int, bits: int) -> np.ndarray:
    """Map a bit field of each hash to a uniform value in the open interval (0, 1)."""
    return ((hashes >> shift & (1 << bits) - 1).view(np.int64) + 0.5) * 0.5**bits
