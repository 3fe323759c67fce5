"""Tests for near-duplicate passage detection against a brute-force search of spans sharing a shingle."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from shelfpulse.llm.arrays import mix64
from shelfpulse.llm.compact_windows import (
    SimilarityConfig,
    build_compact_windows,
    iter_lowest_ancestors,
    match_earlier_spans,
    get_span_starts,
)
from shelfpulse.llm.passage_dedup import find_repeated_passages
from shelfpulse.llm.passage_matching import Matcher
from shelfpulse.llm.sharding import ShardingConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_sorted_tuples,
)


@cache
def corpus() -> tuple[tuple, ...]:
    generator = TextGenerator(5)
    boilerplate, base_text, short_text, repeated_text = (
        generator.text(count) for count in (60, 260, 40, 70)
    )
    texts = [
        *(
            f"{generator.text(20)} {boilerplate} {generator.text(15)}"
            for _ in range(14)
        ),
        *(
            f"{generator.text(30)} {generator.edited(base_text, edits)}"
            for edits in (0, 0, 2, 4, 6, 60)
        ),
        *(f"{generator.text(25)} {short_text} {generator.text(25)}" for _ in range(3)),
        *(
            f"{repeated_text} {repeated_text}",
            generator.text(20_000),
            "la " * 80,
            "so " * 30 + "la " * 55,
        ),
        *EDGE_CASE_TEXTS,
    ]
    same_id_text = generator.text(80)
    rows = zip(generator.random.sample(range(-99, 99), len(texts)), texts)
    return (*rows, (500, same_id_text), (500, same_id_text), (None, base_text))


@cache
def brute_force(min_overlap: int) -> set[tuple[int, int]]:
    """Return the (doc_id, word index) pairs covered by a near-duplicate 50-word span.

    A span is a near-duplicate if it shares at least `min_overlap` shingles with a 50-word span
    from a document with a lower doc_id.
    """
    spans = []
    inverted_index = defaultdict(list)
    covered = set()
    for doc_id, text in sorted(
        (row for row in corpus() if row[0] is not None), key=lambda r: r[0]
    ):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        for start in range(len(words) - 49):
            counts = Counter(shingles[start : start + 46])
            candidate_ids = {
                span_id
                for shingle in shingles[start : start + 6]
                for span_id in inverted_index[shingle]
            }
            candidates = (spans[span_id] for span_id in candidate_ids)
            if any(
                other_id < doc_id and (counts & other_counts).total() >= min_overlap
                for other_id, other_counts in candidates
            ):
                covered.update(
                    (doc_id, word_index) for word_index in range(start, start + 50)
                )
            for shingle in counts:
                inverted_index[shingle].append(len(spans))
            spans.append((doc_id, counts))
    return covered


def collect_duplicate_spans(
    spark, rows, sharding: ShardingConfig = ShardingConfig()
) -> list[tuple]:
    passages_df = find_repeated_passages(documents(spark, rows), sizes=sharding)
    return collect_sorted_tuples(passages_df.select("doc_id", "start_word", "end_word"))


def test_finds_all_exact_and_most_near_duplicates_without_false_positives(small):
    passages = find_repeated_passages(documents(small, corpus())).collect()
    covered = [
        (p.doc_id, word_index)
        for p in passages
        for word_index in range(p.start_word, p.end_word)
    ]
    assert len(covered) == len(set(covered))
    assert brute_force(46) <= set(covered) <= brute_force(41)
    assert len(covered) >= 0.99 * len(brute_force(41))
    assert all(
        p.source_doc_id < p.doc_id and 0.8 <= p.similarity <= 1 for p in passages
    )


def test_sharding_hot_keys_preserves_results(small, monkeypatch):
    monkeypatch.setattr("shelfpulse.llm.passage_matching._VISITORS_AT_ONCE", 100)
    generator = TextGenerator(8)
    variants = [generator.text(150)]
    for _ in range(30):
        variants.append(generator.edited(generator.random.choice(variants), 2))
    rows = [
        *corpus(),
        *zip(generator.random.sample(range(1000, 2000), len(variants)), variants),
    ]
    assert collect_duplicate_spans(
        small, rows, ShardingConfig(lane_holders=2)
    ) == collect_duplicate_spans(small, rows)


def make_near_duplicates(count: int) -> list[tuple]:
    """Return `count` rows of the same synthetic text, each with four random words removed."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(80)]
    texts = (np.delete(words, rng.choice(80, 4, replace=False)) for _ in range(count))
    return list(enumerate(map(" ".join, texts)))


def test_spans_are_not_rematched_for_every_hot_key_shard(small, monkeypatch):
    token_counter = small.sparkContext.accumulator(0)

    class CountingMatcher(Matcher):
        def _match(self, batch, requested):
            token_counter.add(len(batch.tokens))
            return super()._match(batch, requested)

    monkeypatch.setattr("shelfpulse.llm.passage_dedup.Matcher", CountingMatcher)
    rows = make_near_duplicates(300)
    baseline_spans = collect_duplicate_spans(
        small, rows, ShardingConfig(lane_holders=150)
    )
    baseline_token_count, token_counter.value = token_counter.value, 0
    assert (
        collect_duplicate_spans(small, rows, ShardingConfig(lane_holders=4))
        == baseline_spans
    )
    assert token_counter.value < 2 * baseline_token_count


def test_tiling_comparisons_preserves_results(small, monkeypatch):
    monkeypatch.setattr("shelfpulse.llm.passage_matching._VISITORS_AT_ONCE", 60)
    monkeypatch.setattr("shelfpulse.llm.passage_matching._HOSTS_AT_ONCE", 60)
    rows = make_near_duplicates(60)
    assert collect_duplicate_spans(
        small, rows, ShardingConfig(lane_holders=1)
    ) == collect_duplicate_spans(small, rows)


@pytest.mark.parametrize("distinct_tokens", [2, 5, 12, 1000])
@pytest.mark.parametrize("seed", range(5))
def test_span_matches_similar_candidate_at_any_offset(seed, distinct_tokens):
    rng = np.random.default_rng(seed)
    config = SimilarityConfig(width=12, threshold=0.7, n_hashes=6, min_agreeing=3)
    passages = [rng.integers(distinct_tokens, size=40)]
    for _ in range(9):
        shortened = np.delete(
            passages[rng.integers(len(passages))], rng.choice(40, 4, False)
        )
        insertions = rng.integers(distinct_tokens, size=4)
        passages.append(np.insert(shortened, rng.integers(36, size=4), insertions))
    tokens = mix64(np.concatenate(passages))
    offsets = 40 * np.arange(11)
    doc_ids = np.arange(10) // 2
    starts = get_span_starts(offsets, config)
    signatures = tokens[np.column_stack(list(iter_lowest_ancestors(tokens, config)))]
    token_counts = {
        start: Counter(tokens[start : start + 12].tolist()) for start in starts
    }

    def is_similar(start: int, other: int) -> bool:
        overlap = (token_counts[start] & token_counts[other]).total()
        return (
            overlap / (24 - overlap) >= 0.7
            and sum(signatures[start] == signatures[other]) >= 3
        )

    sources = match_earlier_spans(tokens, offsets, doc_ids, starts, config).source
    for start in starts:
        matches = [
            other
            for other in starts[starts < start // 80 * 80]
            if is_similar(start, other)
        ]
        assert sources[start] in (matches or [-1])


def test_passage_match_extends_across_an_edit(small):
    words = [f"w{i}" for i in range(120)]
    edited = [*words[:40], "changed", *words[41:]]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(edited).upper()),
        (3, " ".join(words[:49])),
    ]
    assert collect_sorted_tuples(find_repeated_passages(documents(small, rows))) == [
        (2, 0, 120, 1, 41 / 51)
    ]


def test_empty_input_returns_no_passages(small):
    assert not find_repeated_passages(documents(small, [])).collect()


@pytest.mark.parametrize("distinct_tokens", [3, 10_000])
def test_compact_windows_match_wide_cartesian_tree_nodes(distinct_tokens):
    tokens = mix64(np.random.default_rng(0).integers(distinct_tokens, size=400))
    config = SimilarityConfig(width=9, threshold=0.8, n_hashes=1, min_agreeing=1)
    priorities = tokens * (mix64(np.arange(1)) | 1) >> 32

    def iter_wide_nodes(left: int, right: int):
        if right - left >= 9:
            node = left + int(priorities[left:right].argmin())
            yield from iter_wide_nodes(left, node)
            yield max(left, node - 8), min(node, right - 9) + 1, node
            yield from iter_wide_nodes(node + 1, right)

    (ancestors,) = iter_lowest_ancestors(tokens, config)
    _, *windows = build_compact_windows(ancestors, np.array([0, 150, 155, 400]), config)
    third_doc_windows = [
        (start - 155, end - 155, node) for start, end, node in iter_wide_nodes(155, 400)
    ]
    assert list(zip(*windows)) == [*iter_wide_nodes(0, 150), *third_doc_windows]
