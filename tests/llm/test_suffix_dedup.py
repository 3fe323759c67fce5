"""Tests for exact substring deduplication against a brute-force index of all byte windows."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, year

from shelfpulse.llm.parcels import PARCEL_SCHEMA, Network, deserialize_parcels
from shelfpulse.llm.sharding import ShardingConfig
from shelfpulse.llm.suffix_dedup import deduplicate_substrings, annotate_duplicate_spans
from shelfpulse.llm.tasks import map_groups
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def brute_force_suffix_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    encoded_rows = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, _, content in encoded_rows:
        for start in range(len(content) - min_bytes + 1 if doc_id is not None else 0):
            window = content[start : start + min_bytes]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    results = []
    for doc_id, text, content in encoded_rows:
        removed_mask = [False] * len(content)
        for start in range(len(content) - min_bytes + 1 if doc_id is not None else 0):
            if min_id_by_window[content[start : start + min_bytes]] < doc_id:
                removed_mask[start : start + min_bytes] = [True] * min_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                text,
                [{"start": r[0], "end": r[-1] + 1} for r in runs],
                retained_bytes,
            )
        )
    return sort_rows(results)


def make_edge_case_corpus() -> list[tuple]:
    generator = TextGenerator(1)
    footer = generator.text(14)
    base_text = generator.text(400)
    repeated_text = generator.text(30)
    ascii_text = TextGenerator(2, "ab cd ef gh ij kl").text(60)
    texts = [
        *(f"{generator.text(12)} {footer} {generator.text(5)}" for _ in range(40)),
        *(generator.edited(base_text, edits) for edits in (0, 0, 3, 3, 20, 80)),
        *(f"<{ascii_text[:size]}>" for size in (49, 50, 51)),
        *(f"[{ascii_text[:size]}]" for size in (49, 50, 51)),
        f"{repeated_text} {repeated_text}",
        *("a" * 70_000, "b" + "a" * 60, "ab" * 900, "ba" * 901),
        *(f"{letter}{footer}" for letter in "éĩ"),
        *EDGE_CASE_TEXTS,
    ]
    ids = generator.random.sample(range(-(1 << 62), 1 << 62, 1 << 40), len(texts))
    same_id_text = generator.text(40)
    return [
        *zip(ids, texts),
        (7, same_id_text),
        (7, same_id_text),
        (7, base_text),
        (None, base_text),
        (None, None),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "sizes": ShardingConfig(9000, lane_holders=3),
            "min_bytes": 21,
            "memory_bytes": 1 << 19,
        },
    ],
    ids=["defaults", "crowded and spilling"],
)
def test_substring_removal_matches_brute_force(small, options):
    rows = make_edge_case_corpus()
    docs_df = documents(small, rows).withColumns(
        {"kept": lit(1), "at": expr("timestamp '2026'")}
    )
    annotated_df = annotate_duplicate_spans(docs_df, **options)
    columns_preserved = expr(
        " AND ".join(f"`{name}` = '{name}'" for name in CONFLICTING_COLUMNS)
    )
    actual_df = annotated_df.where(columns_preserved & (year("at") == 2026))
    expected = brute_force_suffix_dedup(rows, options.get("min_bytes", 50))
    assert (
        collect_sorted_tuples(actual_df.select("doc_id", "text", "removed", "kept"))
        == expected
    )


def test_returns_valid_utf8_and_drops_fully_duplicated_documents(small):
    shared = "0123456789" * 5
    rows = [(1, f"é{shared}"), (2, f"so ĩ{shared}!"), (3, shared), (4, None), (5, "")]
    deduplicated_df = deduplicate_substrings(documents(small, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, "so !"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(small):
    assert not annotate_duplicate_spans(documents(small, [])).collect()


def test_multi_hop_shuffle_routes_records_to_target_bucket(small):
    network = Network(fan_out=3, hops=2)

    def send(group):
        source = group["bucket"][0].as_py()
        return network.send(source, np.array([range(9), [-source] * 9]))

    def receive(group):
        records = deserialize_parcels(group)
        yield np.full(records.shape[1], group["bucket"][0].as_py()), *records

    sent_df = map_groups(small.range(9).toDF("bucket"), "bucket", send, PARCEL_SCHEMA)
    received_df = map_groups(
        network.deliver(sent_df), "bucket", receive, "at long, target long, value long"
    )
    assert collect_sorted_tuples(received_df) == sort_rows(
        (target, target, -source) for target in range(9) for source in range(9)
    )
    assert Network.of_at_least(10**7).buckets >= 10**7
