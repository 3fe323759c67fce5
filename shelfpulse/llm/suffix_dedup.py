"""Exact substring deduplication: remove long substrings that occur in an earlier document.

Candidate passages are sharded so that identical substrings are colocated. Each task concatenates
its passages and builds a suffix array with an external sort, making identical substrings adjacent.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shelfpulse.llm.arrays import (
    find_covered_spans,
    hash_ngrams,
    mix64,
    sliding_min,
    find_true_spans,
)
from shelfpulse.llm.induced_sort import PaddedText, sorted_suffixes
from shelfpulse.llm.sharding import (
    Anchors,
    DocumentBuckets,
    ShardingConfig,
    truncate_hashes,
    find_anchors_by_slice,
    merge_adjacent_windows,
    resolve_cross_salt_duplicates,
    lookup_shards,
    find_window_runs,
)
from shelfpulse.llm.spill import SpillArea, Spool
from shelfpulse.llm.tasks import unflatten_bytes, iter_rows, flatten_bytes, map_batches
from shelfpulse.llm.words import sliding_uint64
from shelfpulse.sources.files import ScratchDirectory
from shelfpulse.sources.scratch import get_checkpoint_dir

# Small enough that a slice's hashes fit in the CPU cache.
_SLICE_BYTES = 1 << 15
_SEGMENT_BYTES = 2048
_NO_DOCUMENT = np.iinfo(np.int64).max

_POSITION_COLUMNS = ["doc_id", "row_key", "start"]
_PASSAGES_SCHEMA = (
    "doc_id long, row_key long, start long, crowded boolean, shard long, content binary"
)
_DUPLICATES_SCHEMA = "doc_id long, row_key long, start long, end long, window binary"


def annotate_duplicate_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    whole_characters: bool = False,
    memory_bytes: int = 128 << 20,
    sizes: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add `removed` (duplicate UTF-8 byte spans) and `kept` (remaining bytes) columns to `docs`.

    `docs` must have doc_id and text columns. A byte is removed if it lies in a substring of
    `min_bytes` bytes that also occurs in the original text of a document with a smaller doc_id.
    `removed` lists the maximal spans as (start, end), end exclusive; `whole_characters` expands
    them to character boundaries.

    Null text is treated as empty. Every row is returned: rows with the same doc_id are not
    deduplicated against each other, and rows with a null doc_id are excluded from matching. Other
    columns pass through, except that existing `removed` and `kept` columns are replaced. Each task
    spills data beyond `memory_bytes` to disk.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark, docs = docs.sparkSession, docs.drop("removed", "kept")
    other_cols = struct(
        *(f"`{name}`" for name in docs.columns if name != "text")
    ).alias("others")
    input_df = docs.select(col("doc_id").cast("long"), "text", other_cols)
    buckets = DocumentBuckets(input_df, sizes)
    find_anchors = partial(_compute_minimizers, min_bytes)
    routes = buckets.routes(find_anchors, _SEGMENT_BYTES)
    passages = buckets.meet(
        routes, partial(_extract_passages, min_bytes), _PASSAGES_SCHEMA
    )

    spill_uri = ScratchDirectory(spark, get_checkpoint_dir(spark)).uri()
    shards = passages.repartition(buckets.count, "shard").sortWithinPartitions(
        "content", *_POSITION_COLUMNS
    )
    find_duplicates = partial(_find_duplicate_spans, min_bytes, spill_uri, memory_bytes)
    duplicates = resolve_cross_salt_duplicates(
        map_batches(shards, find_duplicates, _DUPLICATES_SCHEMA)
    ).select(*_POSITION_COLUMNS, "end")

    remove_spans = partial(_remove_spans, whole_characters)
    added_schema = "removed array<struct<start: long, end: long>>, kept binary"
    result = buckets.meet(
        duplicates,
        remove_spans,
        f"{input_df.drop('doc_id').schema.toDDL()}, {added_schema}",
    )
    original_cols = [
        "text" if name == "text" else f"others.`{name}`" for name in docs.columns
    ]
    return result.select(*original_cols, "removed", "kept")


def deduplicate_substrings(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `annotate_duplicate_spans` and drop fully duplicated documents.

    A character is removed entirely if any of its bytes is in a duplicate span.
    """
    other_cols = struct(
        *(f"`{name}`" for name in docs.columns if name != "text")
    ).alias("columns")
    input_df = docs.select("doc_id", "text", other_cols)
    annotated_df = annotate_duplicate_spans(input_df, whole_characters=True, **options)
    text = when(col("text").isNotNull(), col("kept").cast("string")).alias("text")
    result = annotated_df.where("size(removed) = 0 OR length(kept) > 0")
    return result.select(
        *(text if name == "text" else f"columns.`{name}`" for name in docs.columns)
    )


def _compute_minimizers(min_bytes: int, docs: pa.Table) -> Anchors:
    """Anchor each window by its minimizer, the smallest hash of n-grams about half its length."""
    uint64s_per_ngram = max(min_bytes // 16, 1)

    def find_slice_anchors(texts: pa.Array) -> list[Anchors]:
        content, offsets = flatten_bytes(texts)
        ngram_hashes = hash_ngrams(
            mix64(sliding_uint64(content)), uint64s_per_ngram, stride=8
        )
        anchors = find_window_runs(
            sliding_min(ngram_hashes, min_bytes - 8 * uint64s_per_ngram + 1),
            offsets,
            min_bytes,
        )
        return [anchors._replace(value=truncate_hashes(anchors.value))]

    return find_anchors_by_slice(docs, find_slice_anchors, _SLICE_BYTES)


def _extract_passages(min_bytes: int, docs: pa.Table, routes: pa.Table):
    if not routes.num_rows:
        return
    anchors = _compute_minimizers(min_bytes, docs)
    shared, shards = lookup_shards(docs, anchors, routes)
    row_indices, starts, ends, shard_ids, is_salted = merge_adjacent_windows(
        anchors.where(shared), shards
    )
    content, offsets = flatten_bytes(docs["text"].fill_null(""))
    spans = zip(
        offsets[row_indices] + starts, offsets[row_indices] + ends + min_bytes - 1
    )
    key_cols = [
        docs[name].take(row_indices).combine_chunks() for name in ("doc_id", "row_key")
    ]
    yield *key_cols, starts, is_salted, shard_ids, [
        content[start:end].tobytes() for start, end in spans
    ]


def _find_duplicate_spans(
    min_bytes: int,
    spill_uri: str,
    memory_bytes: int,
    incoming: Iterator[pa.RecordBatch],
):
    with SpillArea(spill_uri, memory_bytes) as spill_area:
        content = spill_area.spool()
        index = spill_area.spool()
        yield from _collect_passages(incoming, content, index)
        if not content.size:
            return
        text = PaddedText(
            content.gather(np.uint8, padding=min_bytes + 1), 256, min_bytes
        )
        passages = index.gather(np.int64, 6)
        is_duplicate = _mark_duplicate_windows(
            text, _get_window_owners(text, passages, spill_area), spill_area
        )
        yield from _emit_duplicate_spans(text, passages, is_duplicate, spill_area)


def _collect_passages(incoming: Iterator[pa.RecordBatch], content: Spool, index: Spool):
    """Concatenate and index passages. Yield exact duplicates directly, skipping the suffix sort."""
    prev_passage, first_doc_id = None, None
    for batch in incoming:
        is_duplicate = np.zeros(batch.num_rows, bool)
        for i, (passage, doc_id) in enumerate(
            iter_rows([batch.select(["content", "doc_id"])])
        ):
            if passage != prev_passage:
                prev_passage, first_doc_id = passage, doc_id
            is_duplicate[i] = doc_id > first_doc_id
        duplicates, originals = batch.filter(is_duplicate), batch.filter(~is_duplicate)
        ends = duplicates["start"].to_numpy() + np.diff(
            flatten_bytes(duplicates["content"])[1]
        )
        yield *duplicates.select(_POSITION_COLUMNS).columns, ends, pa.nulls(len(ends))

        original_content, offsets = flatten_bytes(originals["content"])
        offsets = offsets + content.size
        columns = [
            np.asarray(originals[name]) for name in (*_POSITION_COLUMNS, "crowded")
        ]
        index.append(np.stack([offsets[:-1], offsets[1:], *columns]))
        content.append(original_content)


def _iter_window_blocks(text: PaddedText, passages: np.ndarray, spill_area: SpillArea):
    """Yield each block of positions, its passage indices and a mask of where a full window fits."""
    start_offsets, end_offsets = passages[:2]
    for start in range(0, text.length, spill_area.block_items):
        block = slice(start, min(start + spill_area.block_items, text.length))
        positions = np.arange(block.start, block.stop)
        passage_indices = np.searchsorted(start_offsets, positions, "right") - 1
        yield block, passage_indices, positions + text.depth <= end_offsets[
            passage_indices
        ]


def _get_window_owners(
    text: PaddedText, passages: np.ndarray, spill_area: SpillArea
) -> np.ndarray:
    owner_ids = spill_area.zeros(text.length, np.int64)
    doc_ids = passages[2]
    for block, passage_indices, is_full_window in _iter_window_blocks(
        text, passages, spill_area
    ):
        owner_ids[block] = np.where(
            is_full_window, doc_ids[passage_indices], _NO_DOCUMENT
        )
    return owner_ids


def _mark_duplicate_windows(
    text: PaddedText, owner_ids: np.ndarray, spill_area: SpillArea
) -> np.ndarray:
    """In each group of suffixes sharing a full window, flag all but those with the lowest doc_id.

    A group can span many blocks, so the positions with its lowest doc_id so far are buffered in
    a spool.
    """
    is_duplicate = spill_area.zeros(text.length, bool)
    pending = spill_area.spool()
    pending_doc_id = _NO_DOCUMENT
    for positions, lcp in spill_area.spool(sorted_suffixes(text, spill_area)).drain():
        doc_ids = owner_ids.take(positions)
        group_ids = np.cumsum(lcp < text.depth)
        min_doc_ids = np.full(group_ids[-1] + 1, _NO_DOCUMENT)
        min_doc_ids[0] = pending_doc_id
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        if (has_earlier_doc := min_doc_ids[0] < pending_doc_id) or group_ids[-1]:
            for pending_positions in pending.drain():
                is_duplicate[pending_positions] = has_earlier_doc
        is_later_doc = doc_ids > min_doc_ids[group_ids]
        is_duplicate[positions.compress(is_later_doc)] = True
        pending.append(positions[(group_ids == group_ids[-1]) & ~is_later_doc])
        pending_doc_id = min_doc_ids[-1]
    return is_duplicate


def _emit_duplicate_spans(
    text: PaddedText,
    passages: np.ndarray,
    is_duplicate: np.ndarray,
    spill_area: SpillArea,
):
    """Yield duplicate spans, plus windows of salted passages that still need a cross-salt check."""
    start_offsets, _, doc_ids, row_keys, doc_offsets, is_salted = passages

    def to_doc_spans(
        passage_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        shift = doc_offsets[passage_indices] - start_offsets[passage_indices]
        return [
            doc_ids[passage_indices],
            row_keys[passage_indices],
            starts + shift,
            ends + shift + text.depth - 1,
        ]

    for block, passage_indices, is_full_window in _iter_window_blocks(
        text, passages, spill_area
    ):
        starts, ends = find_true_spans(is_full_window & is_duplicate[block])
        yield *to_doc_spans(
            passage_indices[starts], block.start + starts, block.start + ends
        ), pa.nulls(len(starts))
        unresolved = np.flatnonzero(
            is_full_window & ~is_duplicate[block] & (is_salted[passage_indices] > 0)
        )
        if len(unresolved):
            starts = block.start + unresolved
            content = text.symbols[starts[:, None] + np.arange(text.depth)].ravel()
            windows = unflatten_bytes(content, text.depth * np.arange(len(starts) + 1))
            yield *to_doc_spans(
                passage_indices[unresolved], starts, starts + 1
            ), windows


def _remove_spans(whole_characters: bool, docs: pa.Table, repeats: pa.Table):
    join_keys = ["doc_id", "row_key"]
    indexed_docs = docs.select(join_keys).append_column(
        "row", pa.array(np.arange(docs.num_rows))
    )
    repeats = repeats.join(
        indexed_docs, join_keys, join_type="inner", use_threads=False
    )
    content, offsets = flatten_bytes(docs["text"].fill_null(""))
    row_indices, starts, ends = map(np.asarray, repeats.select(["row", "start", "end"]))
    if whole_characters:
        is_continuation_byte = np.append(content >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[offsets[row_indices] + starts]
            ends = ends + is_continuation_byte[offsets[row_indices] + ends]
    row_indices, starts, ends = find_covered_spans(row_indices, starts, ends)
    span_offsets = np.searchsorted(row_indices, np.arange(docs.num_rows + 1))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    boundaries = np.column_stack(
        [offsets[row_indices] + starts, offsets[row_indices] + ends]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(content))
    retained_content = content[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    cumulative_removed_bytes = np.concatenate([[0], np.cumsum(ends - starts)])[
        span_offsets
    ]
    yield (
        docs["text"].combine_chunks(),
        docs["others"].combine_chunks(),
        pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        unflatten_bytes(retained_content, offsets - cumulative_removed_bytes),
    )
