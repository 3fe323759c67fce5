"""Compute 64-bit hashes of words and word shingles.

A word is a run of non-whitespace characters, lowercased before comparison.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
)
from shelfpulse.llm.tasks import flatten_bytes

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """The flattened words of a batch of texts; `offsets` marks where each text starts."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words. Leading or trailing whitespace yields an empty string."""
    return pc.utf8_split_whitespace(pc.utf8_lower(texts))


def hash_words(texts: pa.Array) -> Words:
    word_lists = split_words(texts)
    content, byte_offsets = flatten_bytes(word_lists.values)
    non_empty = np.flatnonzero(np.diff(byte_offsets))
    starts = byte_offsets[non_empty]
    lengths = np.diff(byte_offsets)[non_empty]
    windows = sliding_uint64(content)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = expand_ranges(1, (lengths[long_words] - 1) // 8)
    word_idx = long_words[word_idx]
    tails = (
        windows[starts[word_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(tails + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return Words(
        hashes, lengths, np.searchsorted(non_empty, word_lists.offsets.to_numpy())
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of all `size`-word shingles. Shorter texts are padded to one."""
    word_counts = np.diff(offsets)
    padding = np.maximum(size - word_counts, 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingle_counts = word_counts + padding - size + 1
    _, starts = expand_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return hash_ngrams(padded, size)[starts], lengths_to_offsets(shingle_counts)


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))
