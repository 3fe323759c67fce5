"""Byte-level BPE using longest-match search with backtracking.

A token sequence equals the output of rank-ordered merging if and only if every adjacent pair is
compatible: merging their concatenated bytes reproduces the same two tokens. The encoder therefore
picks the longest token compatible with the previous one and backtracks when there is none. Each
prefix has only one such sequence, so no position is entered twice and encoding takes linear time.
"""

from base64 import b64decode
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfpulse.functions.columns import ColumnOrName
from shelfpulse.llm.arrays import iter_batch_slices, lengths_to_offsets
from shelfpulse.llm.tasks import SLICE_BYTES, unflatten_bytes, flatten_bytes, map_texts
from shelfpulse.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    SPLIT_PATTERN,
    CachedWordEncoder,
    make_cached_loader,
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_PAIR_CACHE_SIZE = 1 << 17

# Letters and numbers added after Unicode 16, which tiktoken treats as symbols.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINT_REGEX = regex.compile(
    "[%s]"
    % regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
)


def bpe_encode(text: ColumnOrName, ranks_file: str | Path) -> Column:
    """Encode text as token ids, using a vocabulary file of `<base64 token> <rank>` lines.

    Null and empty strings produce no ids. Special tokens are not supported. Letters and numbers
    follow Unicode 16, as in tiktoken.
    """
    return apply_with_codec(text, ranks_file, BytePairCodec.encode, "array<int>")


def apply_with_codec(
    text: ColumnOrName,
    ranks_file: str | Path,
    func: Callable[["BytePairCodec", pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to the codec and each batch of texts, so token ids can stay inside the task."""
    get_codec = make_cached_loader(ranks_file, BytePairCodec.parse)
    return map_texts(
        text, lambda texts: func(get_codec(), texts), return_type, ENCODING_SLICE_BYTES
    )


def bpe_decode(ids: ColumnOrName, ranks_file: str | Path) -> Column:
    """Decode an array of token ids to bytes. Nulls are skipped; an unknown id raises an error."""
    get_codec = make_cached_loader(ranks_file, BytePairCodec.parse)

    def decode(sequences: pa.Array) -> pa.Array:
        sizes = sequences.value_lengths().fill_null(0).to_numpy()
        parts = [
            get_codec().decode(sequences[rows])
            for rows in iter_batch_slices(sizes, SLICE_BYTES)
        ]
        return pa.concat_arrays(parts)

    return arrow_udf(decode, "binary")(ids)


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or not _NEWER_CODE_POINT_REGEX.search(text):
        return _SPLIT_REGEX.findall(text)
    return [
        text[slice(*match.span())]
        for match in _SPLIT_REGEX.finditer(_NEWER_CODE_POINT_REGEX.sub("#", text))
    ]


class BytePairCodec:
    """BPE codec for one vocabulary. Stores bytes as Latin-1 strings for Aho-Corasick matching."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._words = CachedWordEncoder(self.encode_text)

    @classmethod
    def parse(cls, content: bytes) -> "BytePairCodec":
        lines = (line.split() for line in content.splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._words(texts)

    def encode_text(self, text: str) -> list[int]:
        pieces = (piece.encode().decode("latin-1") for piece in _pretokenize(text))
        return [
            self._ranks[token] for piece in pieces for token in self._segment(piece)
        ]

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten()
        tokens = self._tokens.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("An id is not in the vocabulary")
        content, byte_offsets = flatten_bytes(tokens.fill_null(b""))
        row_offsets = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        return unflatten_bytes(content, np.take(byte_offsets, row_offsets)).cast(
            pa.binary()
        )

    def _segment(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        # Matches are ordered by end position, so the longest candidate at each start comes last.
        candidates: list[list[str]] = [[] for _ in piece]
        for end, token in self._automaton.iter(piece):
            candidates[end + 1 - len(token)].append(token)
        tokens, position = [""], 0
        while position < len(piece):
            if not candidates[position]:
                position -= len(tokens.pop())
                continue
            token = candidates[position].pop()
            if self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether merging the pair's bytes, lowest rank first, reproduces the same tokens."""
        parts = list(left + right)
        while merges := [
            (self._ranks[first + second], idx)
            for idx, (first, second) in enumerate(pairwise(parts))
            if first + second in self._ranks
        ]:
            _, idx = min(merges)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])
