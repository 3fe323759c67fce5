"""Numpy idioms for hashes, ragged rows and intervals, used inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(hashes: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """An order-sensitive hash of every `size` items that lie `stride` apart."""
    count = max(len(hashes) - (size - 1) * stride, 0)
    grams = hashes[:count].copy()
    for start in range(stride, size * stride, stride):
        grams *= GOLDEN_RATIO_64
        grams += hashes[start : start + count]
    return grams


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spell out ranges: for each member, which range it is of, and its value."""
    offsets = lengths_to_offsets(lengths)
    rows = offsets_to_row_indices(offsets)
    return rows, np.arange(offsets[-1]) + (starts - offsets[:-1])[rows]


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each item is the first, or differs in any column from the one before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal items."""
    starts = np.flatnonzero(flag_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to less than `limit` plus their last one."""
    starts, _ = runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def find_true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """For each position below `length`, the number of intervals that it lies in."""
    opened, closed = (
        np.bincount(points, minlength=length + 1) for points in (starts, ends)
    )
    return np.cumsum(opened - closed)[:length]


def find_covered_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, start and end of the maximal spans that lie in `times` intervals of one group."""
    groups = np.tile(groups, 2)
    points = np.concatenate([starts, ends])
    order = np.lexsort((points, groups))
    opened, closed = find_true_spans(
        np.cumsum(np.where(order < len(starts), 1, -1)) >= times
    )
    opened, closed = order[opened], order[closed]
    wide = points[opened] < points[closed]
    return groups[opened[wide]], points[opened[wide]], points[closed[wide]]
