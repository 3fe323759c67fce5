"""Tests for backtracking BPE encoding against tiktoken, and for decoding back to bytes."""

import sys
from base64 import b64decode
from functools import cache
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.bpe import BytePairCodec, bpe_decode, bpe_encode
from shelfpulse.llm.queries import MULTILINGUAL_RANKS
from shelfpulse.llm.tokenizing import SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    collect_sorted_tuples,
)

FRAGMENTS = [
    *" \n\t\r\xa0 \u3000\x85\x1c'.é7東🙂\u0301",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    return build_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in lines}
    )


@cache
def codec() -> BytePairCodec:
    return BytePairCodec.parse(resolve_tokenizer_path(MULTILINGUAL_RANKS).read_bytes())


@settings(deadline=None, max_examples=300, database=None)
@given(TRICKY_TEXTS | st.lists(st.text(st.characters(max_codepoint=0x7FF)), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = codec().encode(pa.array(texts))
    assert ids.to_pylist() == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_letters_and_numbers():
    """Use a vocabulary that reveals whether a character shares a pre-token with the next `a` or `1`."""
    tokens = [
        bytes([byte]) + suffix for suffix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = "".join(
        char + ("1\n" if regex.match(r"\p{N}", char) else "a\n") for char in characters
    )
    assert BytePairCodec(ranks).encode_text(text) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(5))
def test_handles_unreachable_tokens_and_arbitrary_rank_order(seed):
    rng = Random(seed)
    merged = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = BytePairCodec(ranks)
    reference = build_tiktoken_encoding(ranks)
    for size in range(1, 80):
        text = "".join(rng.choices("ab", k=size))
        assert encoder.encode_text(text) == reference.encode_ordinary(text)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("shelfpulse.llm.tokenizing._REMEMBERED_WORDS", 50)
    for seed in range(4):
        text = TextGenerator(seed).text(400)
        assert codec().encode(pa.array([text]))[0].as_py() == library_encoding().encode(
            text
        )


def test_column_functions_round_trip_edge_case_and_long_texts(small):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "a" * 20_000,
        " " * 3000,
        "".join(TextGenerator(1).words(3000)),
    ]
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    for rows in ([(None, text) for text in texts], []):
        encoded_df = documents(small, rows).select(
            bpe_encode("text", ranks_path).alias("ids")
        )
        assert collect_sorted_tuples(
            encoded_df.select("ids", bpe_decode("ids", ranks_path))
        ) == sort_rows(
            (library_encoding().encode_ordinary(text or ""), (text or "").encode())
            for _, text in rows
        )


def test_decode_skips_null_ids_and_rejects_unknown_ids():
    (token_id,) = codec().encode_text("x")
    assert codec().decode(
        pa.array([None, [], [token_id, None, token_id]])
    ).to_pylist() == [b"", b"", b"xx"]
    with pytest.raises(IndexError):
        codec().decode(pa.array([[10**6]]))
