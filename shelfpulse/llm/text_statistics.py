"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from shelfpulse.llm.arrays import flag_run_starts, offsets_to_row_indices, runs
from shelfpulse.llm.tasks import flatten_bytes
from shelfpulse.llm.words import hash_words, hash_shingles

_CHARACTER_CLASSES = {
    "symbols": bytes(range(128)),
    "small_letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
}

STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_word_length_spread",
    "short_words",
    "distinct_words",
    "word_concentration",
    "stuttered_words",
    "distinct_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All but the log features are ratios in [0, 1]."""
    words = hash_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    word_counts = np.diff(words.offsets)

    def mean_per_word(
        values: np.ndarray | None, rows: np.ndarray = row_indices
    ) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(word_counts, 1)

    mean_length = mean_per_word(words.byte_lengths)
    std_length = np.sqrt(
        np.maximum(mean_per_word(words.byte_lengths**2) - mean_length**2, 0)
    )
    term_rows, term_counts = _count_distinct_hashes(words.hashes, row_indices)
    trigrams, trigram_offsets = hash_shingles(words.hashes, words.offsets, 3)
    trigram_rows, _ = _count_distinct_hashes(
        trigrams, offsets_to_row_indices(trigram_offsets)
    )
    return np.column_stack(
        [
            _character_class_ratios(texts),
            np.log1p(word_counts),
            np.log1p(mean_length),
            np.log1p(std_length),
            mean_per_word(words.byte_lengths <= 3),
            mean_per_word(None, term_rows),
            mean_per_word(
                term_counts * (term_counts - 1) / word_counts[term_rows], term_rows
            ),
            mean_per_word(~flag_run_starts(words.hashes, row_indices)),
            np.bincount(trigram_rows, minlength=len(texts)) / np.diff(trigram_offsets),
        ]
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's characters in each character class.

    Characters are classified by their first byte, so all non-ASCII ones count as lowercase letters.
    """
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    content, offsets = flatten_bytes(texts)
    bins = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bins += np.frombuffer(
        content.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, :-1]
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_distinct_hashes(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    row_bits = int(row_indices.max(initial=1)).bit_length()
    keys = np.sort(row_indices.view(np.uint64) << 64 - row_bits | hashes >> row_bits)
    starts, counts = runs(keys)
    return row_indices[starts], counts
