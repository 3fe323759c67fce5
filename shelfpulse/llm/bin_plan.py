"""Bin packing on a histogram of item sizes, at a cost that does not grow with the item count.

The Martello and Toth (1990) reduction first fixes bins of up to three items that are guaranteed to
appear in some optimal packing. Best-fit decreasing then packs the remaining items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of identical bins: `bins` is their count, `contents` holds (size, count) pairs."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack `counts[size]` items of each size from 1 to `capacity`."""
    fixed, remaining = fix_dominant_bins(counts, capacity)
    return fixed + pack_best_fit(remaining, capacity)


def fix_dominant_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return the bins that can be fixed without losing optimality, and the remaining item counts.

    Removing items only removes alternatives, so a dominant set stays dominant and is fixed as many
    times as the remaining items allow.
    """
    remaining = +Counter(counts)
    fixed = []
    changed = True
    while changed:
        changed = False
        items = _expand_size_counts(remaining)
        for size in sorted(remaining, reverse=True):
            while remaining[size] and (
                members := _find_dominant_set(size, items, capacity)
            ):
                contents = Counter(members)
                n_bins = min(
                    remaining[member] // copies for member, copies in contents.items()
                )
                remaining.subtract(
                    {member: n_bins * copies for member, copies in contents.items()}
                )
                fixed.append(BinPattern(n_bins, tuple(contents.items())))
                items = _expand_size_counts(remaining)
                changed = True
    return fixed, +remaining


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack items with best-fit decreasing, processing identical bins as a group."""
    groups = [(capacity, BinPattern(sum(counts.values()), ()))]
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            slack, (n_bins, contents) = groups.pop(bisect_left(groups, (size,)))
            copies = min(slack // size, remaining)
            filled = min(n_bins, remaining // copies)
            insort(
                groups,
                (
                    slack - copies * size,
                    BinPattern(filled, (*contents, (size, copies))),
                ),
            )
            if n_bins > filled:
                insort(groups, (slack, BinPattern(n_bins - filled, contents)))
            remaining -= filled * copies
    return [pattern for _, pattern in groups if pattern.contents]


def _expand_size_counts(counts: Counter) -> list[int]:
    """List sizes in ascending order, up to four copies each; no dominance check needs more."""
    return [
        size for size, count in sorted(counts.items()) for _ in range(min(count, 4))
    ]


def _find_dominant_set(size: int, items: list[int], capacity: int) -> tuple[int, ...]:
    """Return a dominant feasible set containing an item of `size`, or `()` if none is proven."""
    slack = capacity - size
    candidates = items[: bisect_right(items, slack)]
    if size <= slack:
        candidates.remove(size)
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if largest == slack:
        return size, largest
    if len(candidates) > 2 and sum(candidates[:3]) <= slack:
        return ()
    if _find_max_pair_sum(candidates, slack) <= largest:
        return size, largest
    third_idx = bisect_right(candidates, slack - largest, hi=len(candidates) - 1) - 1
    next_larger = candidates[third_idx + 1 : third_idx + 3]
    if third_idx >= 0 and (len(next_larger) < 2 or sum(next_larger) > slack):
        return size, largest, candidates[third_idx]
    return ()


def _find_max_pair_sum(items: list[int], limit: int) -> int:
    low, high, best = 0, len(items) - 1, 0
    while low < high:
        if items[low] + items[high] > limit:
            high -= 1
        else:
            best = max(best, items[low] + items[high])
            low += 1
    return best
