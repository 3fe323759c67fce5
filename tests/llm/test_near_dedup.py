"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfpulse.llm import near_dedup
from shelfpulse.llm.arrays import mix64, lengths_to_offsets
from shelfpulse.llm.dart_minhash import compute_dart_signatures
from shelfpulse.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str | None) -> Counter:
        words = (text or "").lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    doc_shingles = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    cluster_ids = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        doc_shingles, 2
    ):
        if (
            5 * (left_shingles & right_shingles).total()
            >= 4 * (left_shingles | right_shingles).total()
        ):
            min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                key: min_id if value == max_id else value
                for key, value in cluster_ids.items()
            }
    return sort_rows(
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    )


def test_clusters_match_brute_force(small):
    generator = TextGenerator(3)
    frequent_text = generator.text(150)
    template = generator.text(100)
    long_text = generator.text(20_000)
    edit_chain = [generator.text(200)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    texts = [
        *[frequent_text] * 20,
        *(generator.edited(frequent_text, edits % 7) for edits in range(50)),
        *(f"{template} {generator.text(10 + extra)}" for extra in range(25)),
        *edit_chain,
        *(
            long_text,
            generator.edited(long_text, 50),
            frequent_text.upper().replace(" ", "\n "),
        ),
        *(
            "spam " * 100,
            "spam " * 90,
            "spam " * 30,
            "two words",
            "Two  words",
            "two birds",
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(generator.random.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (900, template),
        (900, template),
        (901, "x"),
        (901, "two birds"),
        (None, frequent_text),
    ]
    clusters_df = cluster_near_duplicates(
        documents(small, rows), NearDedupConfig(tile_shingles=3000)
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_near_dedup(rows)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(small, monkeypatch):
    generator = TextGenerator(6)
    original_verify = near_dedup._verified_links
    compared_ids = []

    def verify_spy(members_df, *args):
        compared_ids.append({row.doc_id for row in members_df.collect()})
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", verify_spy)
    boilerplate = generator.text(120)
    rows = [(doc_id, f"{boilerplate} {generator.text(40)}") for doc_id in range(200)]
    rows.append((200, f"{rows[-1][1]} and more"))
    clusters_df = cluster_near_duplicates(
        documents(small, rows), NearDedupConfig(tile_shingles=1000)
    )
    assert collect_sorted_tuples(clusters_df.where("is_duplicate")) == [
        (200, 199, True)
    ]
    assert len(compared_ids[-1]) <= 10


def test_keeps_one_row_per_cluster_and_preserves_columns(small):
    generator = TextGenerator(4)
    text = generator.text(200)
    other_text = generator.text(200)
    rows = [
        (5, generator.edited(text, 2)),
        (2, text),
        (2, text),
        (9, other_text),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(documents(small, rows))
    assert collect_sorted_tuples(deduplicated_df) == [
        (2, text, *CONFLICTING_COLUMNS),
        (9, other_text, *CONFLICTING_COLUMNS),
    ]


def test_empty_input_returns_no_clusters(small):
    assert not cluster_near_duplicates(documents(small, [])).collect()


@pytest.mark.parametrize("elements, heaviest", [(1, 9), (40, 1), (40, 30), (3000, 4)])
def test_signature_collision_rate_approximates_weighted_jaccard(elements, heaviest):
    weights = np.random.default_rng(elements).uniform(0.1, heaviest, (2, elements))
    hashes = mix64(np.arange(elements))
    signature_size = 4000
    batched = compute_dart_signatures(
        np.tile(hashes, 2),
        weights.ravel(),
        lengths_to_offsets([elements] * 2),
        signature_size,
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(batched[0] == batched[1]) == pytest.approx(jaccard, abs=0.03)
    unbatched = compute_dart_signatures(
        hashes, weights[1], lengths_to_offsets([elements]), signature_size
    )
    assert (unbatched[0] == batched[1]).all()
