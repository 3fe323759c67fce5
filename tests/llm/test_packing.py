"""Tests for bin packing against exhaustive search, and chunking against full-text tokenization."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfpulse.llm.bin_plan import pack_best_fit, fix_dominant_bins, plan_bins
from shelfpulse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from shelfpulse.llm.queries import TRAINING_TOKENIZER
from shelfpulse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, sort_rows
from tests.llm.test_bpe import FRAGMENTS
from tests.support import records


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(rooms)
    item = items[-1]
    placements = [(*rooms, capacity - item)]
    placements += [
        (*rooms[:i], residual - item, *rooms[i + 1 :])
        for i, residual in enumerate(rooms)
    ]
    return min(
        fewest_bins(items[:-1], capacity, tuple(sorted(p)))
        for p in placements
        if min(p) >= 0
    )


def expected_pieces(
    rows: list[tuple], capacity: int, tokenizer_name: str = TRAINING_TOKENIZER
) -> list:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    chunks = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return sort_rows(chunks)


def assert_packed(
    packed_rows: list[dict], expected_chunks: list[tuple], capacity: int
) -> None:
    assert sort_rows(tuple(row.values())[:5] for row in packed_rows) == expected_chunks
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / capacity + 1


def test_fixing_dominant_bins_preserves_optimal_bin_count():
    rng, fixed_item_counts = Random(1), set()
    for _ in range(1500):
        min_size = rng.randint(1, 9)
        items = sorted(
            rng.choices(range(min_size, rng.randint(12, 31)), k=rng.randint(1, 9))
        )
        fixed_bins, remaining_items = fix_dominant_bins(Counter(items), 30)
        n_remaining_bins = fewest_bins(tuple(sorted(remaining_items.elements())), 30)
        assert sum(
            n_bins for n_bins, _ in fixed_bins
        ) + n_remaining_bins == fewest_bins(tuple(items), 30)
        fixed_item_counts |= {
            sum(dict(contents).values()) for _, contents in fixed_bins
        }
    assert fixed_item_counts == {1, 2, 3}


def test_grouped_best_fit_matches_per_item_best_fit():
    items = Random(2).choices(range(5, 70), k=800)
    residuals = []
    for item in sorted(items, reverse=True):
        feasible = [residual for residual in residuals if residual >= item]
        residuals.append(
            (residuals.pop(residuals.index(min(feasible))) if feasible else 100) - item
        )
    planned_residuals = Counter()
    for n_bins, contents in pack_best_fit(Counter(items), 100):
        planned_residuals[
            100 - sum(size * copies for size, copies in contents)
        ] += n_bins
    assert planned_residuals == Counter(residuals)


def test_plan_for_trillions_of_chunks_is_compact_and_complete():
    rng, placed_counts = Random(3), Counter()
    counts = {size: rng.randrange(1, 10**11) for size in range(1, 257)}
    plan = plan_bins(counts, 256)
    for n_bins, contents in plan:
        assert sum(size * copies for size, copies in contents) <= 256
        for size, copies in contents:
            placed_counts[size] += n_bins * copies
    assert placed_counts == counts and len(plan) <= 3 * 256


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_are_chunked_packed_and_assembled(small, name):
    generator = TextGenerator(4)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, generator.text(9000)]
    texts += [
        "".join(generator.random.choices(FRAGMENTS, k=size)) for size in range(150)
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    chunks_df = tokenize_and_chunk(
        documents(small, rows), resolve_tokenizer_path(name), capacity=64, end_id=2
    )
    packed_df = pack_chunks(chunks_df, 64)
    assert_packed(records(packed_df), expected_pieces(rows, 64, name), 64)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    for row in records(packed_df):
        assert (
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
            == row["ids"]
        )
