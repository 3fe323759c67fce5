"""Find passages that are near-duplicates of a passage in an earlier document.

Tokens are word shingles, and the MinHash values of their compact windows are used as anchors. Spans
that share enough anchors are shuffled to the same shard, where they are joined and verified.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shelfpulse.functions.columns import named_exprs
from shelfpulse.llm.arrays import count_interval_coverage, lengths_to_offsets, runs
from shelfpulse.llm.compact_windows import (
    SimilarityConfig,
    build_compact_windows,
    iter_lowest_ancestors,
)
from shelfpulse.llm.passage_matching import PASSAGE_SCHEMA, Matcher
from shelfpulse.llm.sharding import (
    Anchors,
    DocumentBuckets,
    ShardingConfig,
    truncate_hashes,
    find_anchors_by_slice,
    merge_adjacent_windows,
    lookup_shards,
)
from shelfpulse.llm.words import hash_words

# Small enough for the hashes of one text slice to fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_SPAN_WORDS = 256


def find_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 10,
    min_agreeing: int = 5,
    sizes: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Find the maximal passages in `docs` (doc_id, text) that duplicate text from a lower doc_id.

    A span of `min_words` words duplicates another if the Jaccard similarity of their shingles is at
    least `threshold`. Overlapping and adjacent spans are merged. Returns doc_id, start_word,
    end_word (exclusive), source_doc_id (lowest matched) and similarity (lowest verified).

    Exact duplicates are always found. Near-duplicates must match on `min_agreeing` of `n_hashes`
    MinHash values, which by default gives 99.4% recall for spans exactly at the threshold. `sizes`
    does not affect the passages, only which of several matching sources is reported. Rows with a
    null id or text and texts shorter than `min_words` produce no output. Rows with the same doc_id
    are reported together and never match each other. Other columns are ignored.
    """
    if not 1 <= shingle_words <= min_words or not 1 <= min_agreeing <= n_hashes:
        raise ValueError(
            "Need 1 <= shingle_words <= min_words and 1 <= min_agreeing <= n_hashes"
        )
    config = SimilarityConfig(
        min_words - shingle_words + 1, threshold, n_hashes, min_agreeing
    )
    matcher = Matcher(shingle_words, config)
    buckets = DocumentBuckets(docs.select(col("doc_id").cast("long"), "text"), sizes)
    routes = buckets.routes(
        lambda bucket: _sketch_documents(matcher, bucket)[0], _SPAN_WORDS
    )
    passages = buckets.meet(
        routes, partial(_extract_candidate_passages, matcher), PASSAGE_SCHEMA
    )
    return _merge_overlapping_spans(matcher.matched_spans(passages, buckets.count))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("passage", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            *named_exprs(
                start_word="min(start)",
                end_word="max(end)",
                source_doc_id="min(source_doc_id)",
                similarity="min(similarity)",
            )
        )
        .drop("passage")
    )


def _sketch_documents(matcher: Matcher, docs: pa.Table):
    """Return the MinHash anchors of `docs` and each document's words as 32-bit hashes.

    An anchor's value modulo `n_hashes` is the index of the hash function that produced it.
    """
    config, words_by_row = matcher.likeness, []

    def find_slice_anchors(texts: pa.Array) -> Iterator[Anchors]:
        hashes, _, word_offsets = hash_words(texts)
        words = hashes.astype("<u4")
        words_by_row.extend(np.split(words, word_offsets[1:-1]))
        tokens, offsets = matcher.tokens(words, word_offsets)
        has_shingles = np.diff(word_offsets) >= matcher.shingle_words
        for hash_idx, ancestors in enumerate(iter_lowest_ancestors(tokens, config)):
            windows = build_compact_windows(ancestors, offsets, config)
            row, first, end, node = windows.where(has_shingles[windows.row])
            starts, lengths = runs(row, tokens[node])
            value = (
                truncate_hashes(tokens[node[starts]])
                // config.n_hashes
                * config.n_hashes
            )
            yield Anchors(
                row[starts], first[starts], end[starts + lengths - 1], value + hash_idx
            )

    return find_anchors_by_slice(docs, find_slice_anchors, _SLICE_BYTES), words_by_row


def _extract_candidate_passages(matcher: Matcher, docs: pa.Table, routes: pa.Table):
    """Yield the spans covered by enough windows whose MinHash also occurs in other documents."""
    if not routes.num_rows:
        return
    config = matcher.likeness
    anchors, words = _sketch_documents(matcher, docs)
    shared, shards = lookup_shards(docs, anchors, routes)
    anchors = anchors.where(shared)
    offsets = lengths_to_offsets([len(row_words) for row_words in words])
    bases = offsets[anchors.row]
    coverage = count_interval_coverage(
        bases + anchors.first, bases + anchors.end, offsets[-1]
    )
    candidates = np.flatnonzero(coverage >= config.min_agreeing)

    low, high = np.searchsorted(
        candidates, bases + np.stack([anchors.first, anchors.end])
    )
    mask = (low < high) & (anchors.value % config.n_hashes < config.join_hashes)
    first = candidates[low[mask]] - bases[mask]
    end = candidates[high[mask] - 1] + 1 - bases[mask]
    row, first, end, shard, is_skewed = merge_adjacent_windows(
        anchors.where(mask)._replace(first=first, end=end), shards[mask]
    )
    spans = zip(row, first, end + matcher.stretch_words - 1)
    contents = [words[row_idx][start:stop].tobytes() for row_idx, start, stop in spans]
    yield shard, docs["doc_id"].take(row).combine_chunks(), first, is_skewed, contents
