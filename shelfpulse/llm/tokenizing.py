"""Shared byte-level tokenizer utilities: the split pattern, vocabulary loading and a word cache."""

import os
import string
from array import array
from collections.abc import Callable, Sequence
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfpulse.llm.tasks import unflatten_bytes, flatten_bytes, ship_package
from shelfpulse.llm.workers import get_or_load

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct word of a slice is looked up once, so large slices save work.
ENCODING_SLICE_BYTES = 4 << 20

_REMEMBERED_WORDS = 440_000
_MAX_CACHED_WORD_LENGTH = 40

# The non-space tables flag bytes that guarantee a character is not whitespace. Non-ASCII whitespace
# starts with one of these four bytes, and only a character's lead byte can rule it out.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_ENDS_NON_SPACE = bytes(0x21 <= byte <= 0x7E for byte in range(256))
_STARTS_NON_SPACE = bytes(
    _ENDS_NON_SPACE[byte] or byte >= 0xC2 and byte not in _UNICODE_SPACE_LEAD_BYTES
    for byte in range(256)
)
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def make_cached_loader(path: str | Path, load: Callable[[bytes], object]) -> Callable:
    """Return a function that tasks call to get the result of `load` on the file's contents.

    The file is read on the driver and broadcast. Each Python worker reuses the tokenizer,
    including its word cache, across tasks.
    """
    spark = SparkSession.active()
    ship_package(spark)
    content = Path(path).read_bytes()
    cache_key = (load, sha256(content).digest())
    broadcast = spark.sparkContext.broadcast(content)
    return lambda: get_or_load(cache_key, lambda: load(broadcast.value))


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of the most frequent words.

    Texts are split only where `SPLIT_PATTERN` is guaranteed to end a match regardless of context,
    so the ids are identical to calling `encode` on whole texts.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]]):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        content, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(content, offsets)
        cache_indices = self._enter(unflatten_bytes(content, split_points))
        id_bytes, id_offsets = flatten_bytes(self._ids.take(cache_indices))
        self._forget_rare_words()
        list_offsets = id_offsets[np.searchsorted(split_points, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), id_bytes.view(np.int32)
        )

    def _enter(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding new words and appending them to the cache."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, cache_indices = (
            dict_array.dictionary,
            dict_array.indices[num_cached:].to_numpy(),
        )
        new_words = (
            self._words[num_cached:]
            .view(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        new_ids = [array("i", self._encode(word)).tobytes() for word in new_words]
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.large_binary())])
        counts = np.bincount(cache_indices, minlength=len(self._words))
        self._uses = counts + np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _forget_rare_words(self) -> None:
        retained = np.flatnonzero(
            np.diff(flatten_bytes(self._words)[1]) <= _MAX_CACHED_WORD_LENGTH
        )
        eviction_order = (
            self._uses[retained].clip(max=255).astype(np.uint8).argsort(kind="stable")
        )
        retained = np.delete(retained, eviction_order[:-_REMEMBERED_WORDS])
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained]


def _find_safe_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a `SPLIT_PATTERN` match is guaranteed to end.

    These fall before a space adjacent to a non-whitespace character, around a newline between two
    non-whitespace characters, and between a letter and punctuation.
    """
    raw = content.tobytes()
    prev_is_non_space = np.frombuffer(raw.translate(_ENDS_NON_SPACE), bool)[:-2]
    next_is_non_space = np.frombuffer(raw.translate(_STARTS_NON_SPACE), bool)[2:]
    is_line_end = (content[1:-1] == ord("\n")) & prev_is_non_space
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-2] = (content[1:-1] == ord(" ")) & (
        prev_is_non_space | next_is_non_space
    ) | is_line_end
    is_split[2:-1] |= is_line_end & next_is_non_space
    is_letter = np.frombuffer(raw.translate(_IS_LETTER), bool)
    is_split[1:-1] |= (
        is_letter[:-1] & np.frombuffer(raw.translate(_IS_PUNCTUATION), bool)[1:]
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
