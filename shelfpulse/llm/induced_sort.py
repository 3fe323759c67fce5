"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A position is LMS (leftmost S-type) if its symbol is smaller than both the previous symbol and the
next different one. Once the LMS suffixes are sorted, an ascending scan of a priority queue induces
the order of the L-type suffixes by pushing the predecessor of each suffix it pops. A descending
scan does the same for the S-type suffixes. The LMS suffixes are sorted by ranking the LMS
substrings with the same two scans and recursively sorting the reduced text of ranks.

Each tuple stores its LCP with its neighbour in the queue, which is one more than the LCP of the two
suffixes that induced them. The text is compared directly only when those were not adjacent.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from shelfpulse.llm.arrays import flag_run_starts
from shelfpulse.llm.spill import RadixQueue, SpillArea, Spool

_UNKNOWN = -1

# Bytes needed per symbol to sort the reduced text in memory.
_BYTES_PER_NAME = 48


class PaddedText:
    """Symbols in [0, `alphabet`) plus `depth + 1` padding symbols, for sorting up to `depth`."""

    def __init__(self, padded: np.ndarray, alphabet: int, depth: int):
        self.symbols = padded
        self.alphabet = alphabet
        self.depth = depth
        self.length = len(padded) - depth - 1
        self.index_type = np.int32 if len(padded) < 1 << 30 else np.int64
        prefix_dtype = f"V{padded.itemsize * (depth + 1)}"
        self._prefixes = np.ndarray(
            self.length + 1, prefix_dtype, padded, strides=padded.strides
        )

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_symbols, right_symbols = (
            self._prefixes[side].view(self.symbols.dtype) for side in (left, right)
        )
        mismatches = (left_symbols != right_symbols).reshape(-1, self.depth + 1)
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), self.length - np.maximum(left, right)
        )


def sorted_suffixes(text: PaddedText, area: SpillArea) -> Iterator[np.ndarray]:
    """Yield two-row blocks of suffix positions and LCPs, in descending suffix order.

    Each LCP is with the previous suffix. Order and LCPs use only the first `text.depth` symbols.
    """
    if not text.length:
        return
    lms_positions = area.spool(_iter_lms_positions(text, area)).gather(
        text.index_type, padding=1
    )
    lms_positions[-1] = text.length
    seeds = _reverse_suffix_order(
        area.spool(_sort_lms_suffixes(text, lms_positions, area))
    )
    for tuples in _induce(text, seeds, _UNKNOWN, area, with_prefixes=True):
        yield tuples[1:]


def _iter_lms_positions(text: PaddedText, area: SpillArea) -> Iterator[np.ndarray]:
    run_starts = np.empty(0, np.int64)
    for start in range(1, text.length, area.block_items):
        block = text.symbols[start - 1 : min(start + area.block_items, text.length)]
        run_starts = np.concatenate(
            [run_starts[-1:], start + np.flatnonzero(block[1:] != block[:-1])]
        )
        is_descent = text.symbols[run_starts] < text.symbols[run_starts - 1]
        yield run_starts.compress(is_descent[:-1] & ~is_descent[1:]).astype(
            text.index_type
        )


def _sort_lms_suffixes(
    text: PaddedText, lms_positions: np.ndarray, area: SpillArea
) -> Iterator[np.ndarray]:
    reduced_text = _build_reduced_text(text, lms_positions, area)
    fits_in_memory = reduced_text.length * _BYTES_PER_NAME <= area.memory_bytes
    for lms_indices, lcp in (_sort_by_doubling if fits_in_memory else sorted_suffixes)(
        reduced_text, area
    ):
        positions = lms_positions[lms_indices]
        is_full_depth = lms_positions[lms_indices + lcp] - positions >= text.depth
        yield np.stack(
            [positions, np.where(is_full_depth, text.depth, _UNKNOWN)],
            dtype=text.index_type,
        )


def _build_reduced_text(
    text: PaddedText, lms_positions: np.ndarray, area: SpillArea
) -> PaddedText:
    """Build the reduced text by replacing each LMS substring with its rank.

    In this pass, a tuple's value is the index of the LMS position it was induced from. LMS
    positions are at least two symbols apart, so the reduced text needs only half the depth.
    """
    lms_count = len(lms_positions) - 1
    depth = (text.depth + 1) // 2
    ranks = area.zeros(lms_count + depth + 1, text.index_type)
    index_blocks = (
        np.arange(
            start, min(start + area.block_items, lms_count), dtype=text.index_type
        )
        for start in range(0, lms_count, area.block_items)
    )
    seeds = (np.stack([lms_positions[indices], indices]) for indices in index_blocks)
    rank = lms_count
    prev_substring = np.array([[text.length], [0]])
    for positions, end_indices in area.spool(
        _iter_lms_substrings(text, seeds, lms_count, area)
    ).drain():
        substrings = np.hstack(
            [prev_substring, [positions, lms_positions[end_indices] - positions + 1]]
        )
        (prev_positions, prev_lengths), lengths = substrings[:, :-1], substrings[1, 1:]
        is_new = (lengths != prev_lengths) | (
            text.common_prefixes(positions, prev_positions) < lengths
        )
        ranks[end_indices - 1] = rank - np.cumsum(is_new)
        rank = rank - is_new.sum()
        prev_substring = substrings[:, -1:]
    ranks[:lms_count] -= rank
    return PaddedText(ranks, int(lms_count - rank), depth)


def _iter_lms_substrings(
    text: PaddedText, seeds: Iterable[np.ndarray], lms_count: int, area: SpillArea
):
    for tuples in _induce(text, seeds, lms_count, area, with_prefixes=False):
        s_suffixes = tuples[1:].compress((tuples[0] & 1 == 0) & (tuples[1] > 0), axis=1)
        is_lms = text.symbols.take(s_suffixes[0] - 1) > text.symbols.take(s_suffixes[0])
        yield s_suffixes.compress(is_lms, axis=1)


def _sort_by_doubling(text: PaddedText, area: SpillArea) -> Iterator[np.ndarray]:
    """Sort in memory by prefix doubling (the base case). LCPs below full depth are set to 0."""
    ranks = text.symbols[: text.length].astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, text.depth - prefix_length)
        keys = ranks * (text.length + 1)
        keys[: max(text.length - step, 0)] += ranks[step:]
        order = keys.argsort()
        prefix_length = prefix_length + step
        if prefix_length == text.depth:
            break
        ranks[order] = np.cumsum(flag_run_starts(keys[order]))
    order = order[::-1]
    result = np.stack([order, np.where(flag_run_starts(keys[order]), 0, text.depth)])
    for start in range(0, text.length, area.block_items):
        yield result[:, start : start + area.block_items]


def _induce(
    text: PaddedText,
    seeds: Iterable[np.ndarray],
    last_value: int,
    area: SpillArea,
    with_prefixes: bool,
) -> Iterator[np.ndarray]:
    """Induce all (key, position, value) tuples in descending order from ascending LMS seeds."""
    ascending_scan = _InductionScan(text, area, with_prefixes, falling=False)
    ascending_scan.push(
        np.array([[text.length - 1], [last_value]], text.index_type), is_seed=False
    )
    l_suffixes = area.spool(
        tuples[1:].compress(tuples[0] & 1 == 0, axis=1)
        for tuples in ascending_scan(seeds)
    )
    seeds = (
        _reverse_suffix_order(l_suffixes)
        if with_prefixes
        else l_suffixes.drain(backwards=True)
    )
    return _InductionScan(text, area, with_prefixes, falling=True)(seeds)


def _reverse_suffix_order(suffixes: Spool) -> Iterator[np.ndarray]:
    """Reverse the suffixes, shifting the LCPs so that each still refers to the previous suffix."""
    for positions, lcp in suffixes.drain(backwards=True):
        yield np.stack([positions, np.insert(lcp[:-1], 0, _UNKNOWN)])


class _InductionScan:
    """One induction pass. A key is twice the symbol's rank in scan order, plus one for a seed."""

    def __init__(
        self, text: PaddedText, area: SpillArea, with_prefixes: bool, falling: bool
    ):
        self._text, self._area = text, area
        self._with_prefixes = with_prefixes
        self._falling = falling
        self._queue = RadixQueue(area, 2 * text.alphabet)
        self._last = np.array([[-1], [text.length], [0]], text.index_type)

    def push(self, suffixes: np.ndarray, is_seed: bool) -> None:
        self._queue.push(np.vstack([self._keys(suffixes[0]) + is_seed, suffixes]))

    def __call__(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        for suffixes in seeds:
            self.push(suffixes, is_seed=True)
        while (front := self._queue.peek()).size:
            if self._is_in_run(front):
                yield from self._skip_run(front[:, : self._last.shape[1]])
            yield self._step(front)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._text.symbols.take(positions).astype(self._text.index_type)
        return 2 * (self._text.alphabet - 1 - symbols if self._falling else symbols)

    def _step(self, front: np.ndarray) -> np.ndarray:
        """Pop the tuples that no newly induced tuple can precede, and push their predecessors."""
        if has_multiple_keys := front[0, 0] != front[0, -1]:
            front = front[:, : 4 * self._last.shape[1] + 256]
        induced = np.stack([self._keys(front[1] - 1), front[1] - 1, front[2]])
        can_induce = (induced[0] >= front[0]) & (induced[1] >= 0)
        if has_multiple_keys:
            min_keys = np.minimum.accumulate(
                np.where(can_induce, induced[0], front[0, -1])
            )
            pop_count = 1 + np.count_nonzero(front[0, 1:] <= min_keys[:-1])
            front = front[:, :pop_count]
            induced = induced[:, :pop_count]
            can_induce = can_induce[:pop_count]
        self._queue.drop(front.shape[1])
        self._settle(front)
        if self._with_prefixes:
            is_adjacent = can_induce[:-1] & (induced[0, 1:] == induced[0, :-1])
            extended_lcp = np.minimum(front[2, 1:] + 1, self._text.depth)
            induced[2, 0], induced[2, 1:] = _UNKNOWN, np.where(
                is_adjacent, extended_lcp, _UNKNOWN
            )
        self._queue.push(induced.compress(can_induce, axis=1))
        return front

    def _settle(self, tuples: np.ndarray) -> None:
        """Record `tuples` as the next output block and fill in its missing LCPs in place."""
        if self._with_prefixes:
            keys, positions = np.hstack([self._last[:2, -1:], tuples[:2]])
            missing = np.flatnonzero((tuples[2] == _UNKNOWN) | (keys[1:] != keys[:-1]))
            pairs = positions[missing], positions[missing + 1]
            tuples[2, missing] = self._text.common_prefixes(*pairs)
        self._last = tuples

    def _is_in_run(self, front: np.ndarray) -> bool:
        """Check whether `front` starts with the last block's predecessors and all share one key."""
        keys, positions, _ = self._last
        return (
            front[1, 0] == positions[0] - 1
            and np.array_equal(front[1, : len(positions)], positions - 1)
            and keys[0] == front[0, len(positions) - 1]
        )

    def _skip_run(self, queued: np.ndarray) -> Iterator[np.ndarray]:
        """Move the `queued` tuples backwards through runs of a repeated symbol, in batches."""
        width, stride = queued.shape[1], 4
        while True:
            positions = queued[1] - np.arange(stride + 1)[:, None]
            in_run = (positions >= 0) & (
                self._keys(np.maximum(positions, 0)) == queued[0, 0]
            )
            if not (steps := int(np.cumprod(in_run.all(axis=1)).sum()) - 1):
                return
            block = np.tile(queued, steps)
            block[1], queued[1] = positions[:steps].ravel(), positions[steps]
            if self._with_prefixes:
                block[2, width:] = queued[2] = _UNKNOWN
            self._settle(block)
            yield block
            stride = max(min(2 * steps, self._area.block_items // width), 1)
