"""Near-duplicate span detection using an interval join on compact windows.

Tokens are hashed and arranged in a Cartesian tree: the minimum hash is the root, and the tokens to
its left and right form its subtrees. All spans that lie within a node's subtree and contain the
node share the same min-hash, so one compact window represents them all (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale", 2023). For spans of `width` tokens, only about
2 / (width + 1) of the nodes are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfpulse.llm.arrays import (
    iter_batch_slices,
    count_interval_coverage,
    find_covered_spans,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    runs,
    sliding_min,
)
from shelfpulse.llm.sharding import Anchors, find_window_runs

_POSITION_MASK = np.uint64((1 << 32) - 1)
_PAIR_BATCH_SIZE = 1 << 14
_PARITY_WORDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two spans of `width` tokens as near duplicates.

    They are candidates if at least `min_agreeing` of their `n_hashes` min-hashes are equal, and
    near duplicates if the multiset Jaccard similarity of their tokens is at least `threshold`.
    """

    width: int
    threshold: float
    n_hashes: int
    min_agreeing: int

    @property
    def min_overlap(self) -> int:
        return ceil(2 * self.width * self.threshold / (1 + self.threshold) - 1e-9)

    @property
    def join_hashes(self) -> int:
        """Length of the signature prefix in which candidates must share at least one hash."""
        return self.n_hashes - self.min_agreeing + 1


class Matches(NamedTuple):
    """Per span, the start of a near duplicate in an earlier document (or -1) and its similarity."""

    source: np.ndarray
    similarity: np.ndarray


class _SourceIndex(NamedTuple):
    """Each token's document start and first occurrence, plus the starts of the distinct spans."""

    doc_begins: np.ndarray
    first_seen: np.ndarray
    partners: np.ndarray


def iter_lowest_ancestors(
    tokens: np.ndarray, likeness: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield, per hash function, each span's lowest common ancestor in the Cartesian tree.

    That node is the span's leftmost minimum, so the tree is never built explicitly.
    """
    positions = np.arange(len(tokens), dtype=np.uint64)
    for multiplier in mix64(np.arange(likeness.n_hashes)) | 1:
        priorities = tokens * multiplier & ~_POSITION_MASK | positions
        yield (sliding_min(priorities, likeness.width) & _POSITION_MASK).view(np.int64)


def build_compact_windows(
    ancestors: np.ndarray, offsets: np.ndarray, likeness: SimilarityConfig
) -> Anchors:
    """Return the intervals of span starts that share an ancestor, with that node as the value."""
    return find_window_runs(ancestors, offsets, likeness.width)


def get_span_starts(offsets: np.ndarray, likeness: SimilarityConfig) -> np.ndarray:
    """Return the start of every span that fits within a single passage."""
    return expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - likeness.width + 1, 0)
    )[1]


def deduplicate_spans(
    tokens: np.ndarray, starts: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Keep the first start for each token multiset, as duplicates are equivalent for matching."""
    first_seen = _find_first_occurrences(_fingerprint_spans(tokens, starts, likeness))
    return starts[first_seen == np.arange(len(starts))]


def filter_by_known_tokens(
    is_known: np.ndarray, starts: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Keep the starts whose span contains at least `min_overlap` known tokens."""
    prefix_sums = lengths_to_offsets(is_known)
    return starts[
        prefix_sums[starts + likeness.width] - prefix_sums[starts]
        >= likeness.min_overlap
    ]


def find_rarest_tokens(
    counts: np.ndarray, starts: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Return the positions of each span's rarest tokens, enough that any match must contain one."""
    n_rarest = likeness.width - likeness.min_overlap + 1
    spans = _get_span_view(counts, likeness)
    rarest = [
        spans[batch].argsort(kind="stable")[:, :n_rarest].copy()
        for batch in _split_into_batches(starts)
    ]
    return starts[:, None] + np.vstack(rarest)


def match_earlier_spans(
    tokens: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    query_starts: np.ndarray,
    likeness: SimilarityConfig,
) -> Matches:
    """Match the spans at `query_starts` against spans in earlier documents.

    Passages must be concatenated in doc_id order. The interval join aligns windows on their nodes,
    which resolves nearly all spans. The rest are checked at every other alignment, so a span stays
    unmatched only if none of its candidates is a near duplicate.
    """
    first_passage, passages_per_doc = runs(doc_ids)
    doc_begins = np.repeat(offsets[first_passage], passages_per_doc)[
        offsets_to_row_indices(offsets)
    ]
    source_starts = deduplicate_spans(
        tokens, get_span_starts(offsets, likeness), likeness
    )
    index = _SourceIndex(doc_begins, _find_first_occurrences(tokens), source_starts)
    query_starts = filter_by_known_tokens(
        index.first_seen < doc_begins, query_starts, likeness
    )
    canonical_starts = query_starts[
        _find_first_occurrences(
            _fingerprint_spans(tokens, query_starts, likeness)
            + mix64(doc_begins[query_starts])
        )
    ]
    pending = query_starts[canonical_starts == query_starts]

    matches = Matches(np.full(len(tokens), -1), np.zeros(len(tokens)))
    signatures, windows = _build_minhash_index(tokens, offsets, likeness)
    verify = partial(
        _verify_candidates,
        tokens,
        signatures,
        _compute_parity_bitmaps(tokens, likeness),
        likeness,
        matches,
    )
    for pairs in _iter_minhash_candidates(windows, index, pending, likeness, matches):
        verify(*pairs)
    for pairs in _iter_rare_token_candidates(
        index, pending[matches.source[pending] < 0], likeness
    ):
        verify(*pairs)
    for field in matches:
        field[query_starts] = field[canonical_starts]
    return matches


def _iter_minhash_candidates(
    windows: np.ndarray,
    index: _SourceIndex,
    pending: np.ndarray,
    likeness: SimilarityConfig,
    matches: Matches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join each window to earlier windows with the same min-hash, in batches of doubling size.

    A span is pruned once it is matched, or when too few of its windows have sources left to form a
    candidate. This avoids an all-pairs comparison for highly duplicated passages or common tokens.
    """
    first, end, node, min_hash = windows
    group_base = np.repeat(*runs(min_hash)) * len(index.doc_begins)
    sources_before = lengths_to_offsets(
        np.bincount(index.partners, minlength=len(index.doc_begins))
    )
    source_windows = np.flatnonzero(sources_before[first] < sources_before[end])
    sorted_keys = (group_base + node)[source_windows]
    cursor, stop = np.searchsorted(
        sorted_keys, [group_base, group_base + index.doc_begins[node]]
    )
    active, batch_size = first.argsort(), 1
    while True:
        pending = pending[matches.source[pending] < 0]
        active = active[cursor[active] < stop[active]]
        bounds = np.searchsorted(pending, [first[active], end[active]])
        can_match = (
            count_interval_coverage(*bounds, len(pending)) >= likeness.min_agreeing
        )
        pending = pending[can_match]
        bounds = lengths_to_offsets(can_match)[bounds]
        active = active[bounds[0] < bounds[1]]
        bounds = bounds[:, bounds[0] < bounds[1]]
        if not len(active):
            return
        if batch_size > 1:
            earliest = np.append(
                _find_earliest_match_bounds(index.first_seen, pending, likeness), 0
            )
            earliest = np.minimum.reduceat(earliest, bounds.T.ravel())[::2]
            first_feasible = np.searchsorted(sorted_keys, group_base[active] + earliest)
            cursor[active] = first_feasible.clip(cursor[active], stop[active])
        counts = np.minimum(stop[active] - cursor[active], batch_size)
        for batch in iter_batch_slices(counts, _PAIR_BATCH_SIZE):
            query_idx, source_idx = expand_ranges(cursor[active[batch]], counts[batch])
            yield _join_intervals(
                first,
                end,
                node,
                active[batch][query_idx],
                source_windows[source_idx],
                pending,
            )
        cursor[active] += counts
        batch_size *= 2


def _iter_rare_token_candidates(
    index: _SourceIndex, starts: np.ndarray, likeness: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each span with all earlier spans that contain one of its rarest tokens."""
    if not len(starts):
        return
    n_tokens = len(index.doc_begins)
    source_pos, query_pos = (
        np.flatnonzero(
            count_interval_coverage(span_starts, span_starts + likeness.width, n_tokens)
        )
        for span_starts in (index.partners, starts)
    )
    postings = np.sort(index.first_seen[source_pos] * n_tokens + source_pos)
    token_keys, (low, high) = index.first_seen[query_pos] * n_tokens, np.zeros(
        (2, n_tokens), np.int64
    )
    low[query_pos], high[query_pos] = np.searchsorted(
        postings, [token_keys, token_keys + index.doc_begins[query_pos]]
    )
    counts = high - low
    rarest = find_rarest_tokens(counts, starts, likeness)
    for batch in iter_batch_slices(counts[rarest].sum(axis=1), _PAIR_BATCH_SIZE):
        token_idx, posting_idx = expand_ranges(
            low[rarest[batch]].ravel(), counts[rarest[batch]].ravel()
        )
        start = starts[batch][token_idx // rarest.shape[1]]
        position = postings[posting_idx] % n_tokens
        start, *bounds = find_covered_spans(
            start, position - likeness.width + 1, position + 1
        )
        first, end = np.searchsorted(index.partners, bounds)
        range_idx, source_idx = expand_ranges(first, end - first)
        yield start[range_idx], index.partners[source_idx]


def _fingerprint_spans(
    tokens: np.ndarray, starts: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Compute a fingerprint of each span's token multiset."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
    return prefix_sums[starts + likeness.width] - prefix_sums[starts]


def _get_span_view(token_values: np.ndarray, likeness: SimilarityConfig) -> np.ndarray:
    return sliding_window_view(token_values, likeness.width)


def _split_into_batches(starts: np.ndarray) -> list[np.ndarray]:
    return np.array_split(starts, len(starts) // _PAIR_BATCH_SIZE + 1)


def _find_first_occurrences(tokens: np.ndarray) -> np.ndarray:
    order = tokens.argsort()
    starts, counts = runs(tokens[order])
    first_seen = np.empty_like(order)
    first_seen[order] = np.repeat(np.minimum.reduceat(order, starts), counts)
    return first_seen


def _find_earliest_match_bounds(
    first_seen: np.ndarray, starts: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Return a lower bound on the start of any match for each span.

    A match cannot end before `min_overlap` of the span's tokens have appeared.
    """
    spans = _get_span_view(first_seen, likeness)
    batches = _split_into_batches(starts)
    min_ends = [
        np.sort(spans[batch]).take(likeness.min_overlap - 1, axis=1)
        for batch in batches
    ]
    return np.maximum(np.concatenate(min_ends) - likeness.width, 0)


def _join_intervals(
    first: np.ndarray,
    end: np.ndarray,
    node: np.ndarray,
    query_windows: np.ndarray,
    source_windows: np.ndarray,
    pending: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Align window pairs on their nodes and return the query and source starts in the overlap."""
    shift = node[source_windows] - node[query_windows]
    low = np.maximum(first[query_windows], first[source_windows] - shift)
    high = np.minimum(end[query_windows], end[source_windows] - shift)
    shift, *bounds = find_covered_spans(*np.stack([shift, low, high])[:, low < high])
    low, high = np.searchsorted(pending, bounds)
    range_idx, pending_idx = expand_ranges(low, high - low)
    return pending[pending_idx], pending[pending_idx] + shift[range_idx]


def _build_minhash_index(
    tokens: np.ndarray, offsets: np.ndarray, likeness: SimilarityConfig
):
    """Return each span's min-hash signature, and all windows sorted by min-hash, then position."""
    signatures, windows = [], []
    for hash_idx, ancestors in enumerate(iter_lowest_ancestors(tokens, likeness)):
        signatures.append(tokens.astype(np.uint32)[ancestors])
        row, first, end, node = build_compact_windows(ancestors, offsets, likeness)
        min_hash = tokens[node].view(np.int64) + hash_idx
        windows.append(
            np.stack([offsets[row] + first, offsets[row] + end, node, min_hash])
        )
    windows = np.hstack(windows)
    return np.column_stack(signatures), windows.take(np.lexsort(windows[2:]), axis=1)


def _compute_parity_bitmaps(
    tokens: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Return one bitmap column per span, in which each of the span's tokens flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens and
    is much cheaper to compute.
    """
    flips = np.zeros((_PARITY_WORDS, len(tokens) + 1), np.uint64)
    word_idx = ((tokens >> 6) % _PARITY_WORDS).view(np.int64)
    flips[word_idx, np.arange(1, len(tokens) + 1)] = np.uint64(1) << (tokens & 63)
    np.bitwise_xor.accumulate(flips, axis=1, out=flips)
    return flips[:, likeness.width :] ^ flips[:, : -likeness.width]


def _verify_candidates(
    tokens: np.ndarray,
    signatures: np.ndarray,
    parities: np.ndarray,
    likeness: SimilarityConfig,
    matches: Matches,
    starts: np.ndarray,
    sources: np.ndarray,
) -> None:
    hamming_distances = [
        np.bitwise_count(word[starts] ^ word[sources]) for word in parities
    ]
    can_match = np.sum(hamming_distances, axis=0) <= 2 * (
        likeness.width - likeness.min_overlap
    )
    starts, sources = starts[can_match], sources[can_match]
    spans = _get_span_view(tokens, likeness)
    for offset in range(0, len(starts), _PAIR_BATCH_SIZE // 4):
        pairs = np.stack(
            [
                side[offset : offset + _PAIR_BATCH_SIZE // 4]
                for side in (starts, sources)
            ]
        )
        pairs = pairs[:, matches.source[pairs[0]] < 0]
        n_agreeing = np.count_nonzero(
            signatures[pairs[0]] == signatures[pairs[1]], axis=1
        )
        start, source = pairs[:, n_agreeing >= likeness.min_agreeing]
        overlap = _count_multiset_overlaps(spans[start], spans[source])
        hits = np.flatnonzero(overlap >= likeness.min_overlap)
        hits = hits[np.unique(start[hits], return_index=True)[1]]
        matches.source[start[hits]] = source[hits]
        matches.similarity[start[hits]] = overlap[hits] / (
            2 * likeness.width - overlap[hits]
        )


def _count_multiset_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the size of the multiset intersection for each pair of rows."""
    overlap = np.full(len(left), left.shape[1])
    rows = np.flatnonzero((left != right).any(axis=1))
    # Tag the side in the lowest bit so that a single sort reveals both shared and repeated tokens.
    merged = np.sort(np.hstack([left[rows] << 1, right[rows] << 1 | 1]))
    differences = merged[:, 1:] ^ merged[:, :-1]
    overlap[rows] = np.count_nonzero(differences == 1, axis=1)

    rows = rows[~differences.all(axis=1)]
    merged = np.sort(
        np.hstack(
            [
                _number_token_occurrences(left[rows]),
                _number_token_occurrences(right[rows]),
            ]
        )
    )
    overlap[rows] = np.count_nonzero(merged[:, 1:] == merged[:, :-1], axis=1)
    return overlap


def _number_token_occurrences(rows: np.ndarray) -> np.ndarray:
    """Make repeated tokens in each row distinct by adding their zero-based occurrence index."""
    rows, columns = np.sort(rows), np.arange(rows.shape[1], dtype=np.uint64)
    is_run_start = np.ones(rows.shape, bool)
    is_run_start[:, 1:] = rows[:, 1:] != rows[:, :-1]
    return rows + columns - np.maximum.accumulate(is_run_start * columns, axis=1)
