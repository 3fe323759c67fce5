"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Documents that share a band form a bucket, and every edge within a bucket is verified on the texts.
Candidate pairs are never materialized. Each member is first compared with its bucket's leader (the
smallest id), which merges most duplicate groups regardless of size. Then only the members outside
the bucket's largest cluster (the probes) are compared with the rest, in tiles of bounded size. When
shared boilerplate produces many probes, documents with too much unique text to reach the similarity
threshold are pruned first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex

from shelfpulse.functions.columns import named_exprs
from shelfpulse.llm.arrays import (
    expand_ranges,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    runs,
)
from shelfpulse.llm.dart_minhash import compute_dart_signatures
from shelfpulse.llm.tasks import iter_rows, map_batches, map_texts, iter_text_slices
from shelfpulse.llm.words import hash_words, hash_shingles
from shelfpulse.operators.graphs import connected_components
from shelfpulse.operators.joins import prefilter_by_keys, salted_join
from shelfpulse.operators.picks import top_rows_per_key
from shelfpulse.sources.scratch import materialize

# Small enough for a slice's hashes to fit in the CPU cache.
_SLICE_BYTES = 1 << 17

# Short documents count as this many shingles, which bounds the number of rows in a tile.
_MIN_LOAD = 256

_EDGE_BATCHES_PER_CHUNK = 100


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Similarity is the Jaccard index of word shingles, weighted by occurrence count.
    The default bands miss one in 14,000 pairs at 0.8, and fewer than one in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 5
    tile_shingles: int = 250_000


def cluster_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the cluster (`class_id`) and `is_duplicate` flag per doc_id of `docs` (doc_id, text).

    A cluster is a connected component of the near-duplicate graph. Its id is its smallest doc_id,
    the only member not flagged as a duplicate. A text shorter than a shingle counts as one shingle,
    so null and blank texts form one cluster. Rows sharing a doc_id are treated as one document with
    the edges of all its texts. Rows with a null id are dropped, and other columns are ignored.
    """
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(_find_duplicates(docs, nearness), "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "class_id IS NOT NULL AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per cluster of `cluster_near_duplicates`."""
    rows = docs.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    canonical_rows = rows.join(_find_duplicates(docs, nearness), "doc_id", "left_anti")
    return top_rows_per_key(
        canonical_rows, ["doc_id"], 1, "row.text", position="nth"
    ).select("row.*")


def _find_duplicates(docs: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return (doc_id, class_id) for every document except the smallest id in each cluster."""
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(text, '') AS text").dropna()
    sketch = map_texts(
        "text",
        partial(_compute_lsh_bands, nearness),
        "struct<load: long, bands: array<long>>",
        _SLICE_BYTES,
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    sketches = materialize(docs.select("doc_id", digest, sketch.alias("sketch")))
    digest_groups = materialize(
        sketches.groupBy("digest").agg(
            *named_exprs(
                original="min(doc_id)", last="max(doc_id)", sketch="first(sketch)"
            )
        )
    )
    duplicate_digests = digest_groups.where("original < last").select(
        "digest", "original"
    )
    exact_edges = salted_join(
        sketches, duplicate_digests, ["digest"], salt="doc_id"
    ).select("doc_id", "original")

    members = _get_bucket_members(
        digest_groups.selectExpr("original AS doc_id", "sketch")
    )
    texts = materialize(prefilter_by_keys(docs, members, ["doc_id"]))
    leader_candidates = members.selectExpr(
        "leader AS bucket",
        "doc_id",
        "load",
        "doc_id AS class_id",
        "doc_id = leader AS is_probe",
    )
    classes = _cluster_edges(
        _verified_links(materialize(leader_candidates.distinct()), texts, nearness)
    )
    unresolved = _prune_bucket_members(
        materialize(_unsettled(members, classes)), texts, nearness
    )
    remaining_edges = _verified_links(
        unresolved, prefilter_by_keys(texts, unresolved, ["doc_id"]), nearness
    )
    return _cluster_edges(remaining_edges.union(classes).union(exact_edges))


def _cluster_edges(links: DataFrame) -> DataFrame:
    """Find connected components, first reducing each task's edges to star graphs to save passes."""
    partitioned_edges = links.hint("rebalance", "b").sortWithinPartitions("b", "a")
    star_edges = map_batches(
        partitioned_edges, _build_local_star_edges, "a long, b long"
    )
    return connected_components(star_edges).toDF("doc_id", "class_id")


def _build_local_star_edges(incoming: Iterator[pa.RecordBatch]):
    while batches := list(islice(incoming, _EDGE_BATCHES_PER_CHUNK)):
        nodes, endpoints = np.unique(
            np.hstack([batch.columns for batch in batches]), return_inverse=True
        )
        root = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        yield nodes, nodes[root]


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, load, leader) rows for buckets with more than one document."""
    bands = sketches.selectExpr(
        "doc_id", "sketch.load", "explode(sketch.bands) AS bucket"
    )
    buckets = bands.groupBy("bucket").agg(
        *named_exprs(leader="min(doc_id)", last="max(doc_id)")
    )
    buckets = buckets.where("leader < last").drop("last")
    return materialize(salted_join(bands, buckets, ["bucket"], salt="doc_id"))


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each bucket's non-leaders if they span multiple clusters, with the probes flagged."""
    non_leaders = materialize(
        members.where("doc_id > leader")
        .join(classes, "doc_id", "left")
        .selectExpr(
            "bucket", "doc_id", "load", "coalesce(class_id, doc_id) AS class_id"
        )
    )
    unresolved_buckets = (
        non_leaders.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            *named_exprs(
                largest="max(struct(count, class_id)).class_id", classes="count(*)"
            )
        )
        .where("classes > 1")
    )
    return salted_join(
        non_leaders, unresolved_buckets, ["bucket"], salt="doc_id"
    ).selectExpr(*non_leaders.columns, "class_id <> largest AS is_probe")


def _prune_bucket_members(
    members: DataFrame, texts: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Prune members of buckets whose probes exceed one tile, in time linear in their text size.

    The fraction of a document's shingles found in other documents is an upper bound on its
    similarity to any of them.
    """
    probe_loads = (
        members.where("is_probe")
        .groupBy("bucket")
        .agg(*named_exprs(probe_load="sum(load)"))
    )
    oversized_buckets = probe_loads.where(col("probe_load") > nearness.tile_shingles)
    if oversized_buckets.isEmpty():
        return members
    flagged_members = materialize(
        salted_join(members, oversized_buckets, ["bucket"], "left", salt="doc_id")
    )
    flagged_texts = texts.join(
        flagged_members.dropna().select("doc_id").distinct(), "doc_id"
    )

    def explode_shingles(incoming):
        for doc_id, shingles in _iter_shingle_sets(incoming, nearness.shingle_words):
            size = len(shingles)
            yield shingles.view(np.int64), np.full(size, doc_id), np.full(
                size, 1 / size
            )

    unique_shingle_penalties = (
        map_batches(
            flagged_texts, explode_shingles, "element long, doc_id long, share double"
        )
        .groupBy("element")
        .agg(
            *named_exprs(holders="count(*)", doc_id="min(doc_id)", share="-min(share)")
        )
        .where("holders = 1")
        .select("doc_id", "share")
    )
    prune_flags = (
        unique_shingle_penalties.union(flagged_texts.select("doc_id", lit(1.0)))
        .groupBy("doc_id")
        .agg((F.sum("share") < nearness.threshold - 1e-6).alias("is_loner"))
    )
    candidates = flagged_members.join(prune_flags, "doc_id", "left").where(
        "probe_load IS NULL OR NOT is_loner"
    )
    return materialize(candidates.select(*members.columns))


def _verified_links(
    members: DataFrame, texts: DataFrame, nearness: NearDedupConfig
) -> DataFrame:
    """Return edges (a, b) between clusters by comparing each bucket's probes with its members."""
    # Different bands can produce buckets with identical members; these map to the same tiles.
    tile_grids = members.groupBy("bucket").agg(
        *named_exprs(
            roster="bit_xor(xxhash64(doc_id, is_probe)) ^ xxhash64(min(doc_id), count(*))",
            rows=f"ceil(sum(if(is_probe, load, 0)) / {nearness.tile_shingles})",
            columns=f"ceil(sum(load) / {nearness.tile_shingles})",
        )
    )
    row_expr = "pmod(xxhash64(doc_id), rows)"
    column_expr = "pmod(xxhash64(doc_id), columns)"
    tiles_expr = f"""array_union(
        transform(sequence(0L, rows - 1), row -> xxhash64(roster, row, {column_expr})),
        transform(if(is_probe, sequence(0L, columns - 1), array()),
                  column -> xxhash64(roster, {row_expr}, column)))"""
    tile_members = (
        salted_join(members, tile_grids, ["bucket"], salt="doc_id")
        .selectExpr(f"explode({tiles_expr}) AS tile", "doc_id", "class_id", "is_probe")
        .repartition("doc_id")
        .distinct()
        .join(texts, "doc_id")
        .select("tile", "class_id", "is_probe", "text")
    )
    # Sort by every column so that a retried task produces the same edges.
    by_tile = tile_members.repartition("tile").sortWithinPartitions(
        *tile_members.columns
    )
    return map_batches(by_tile, partial(_find_tile_edges, nearness), "a long, b long")


def _compute_sorted_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    hashes, offsets = hash_shingles(words.hashes, words.offsets, size)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    return hashes, offsets


def _compute_lsh_bands(nearness: NearDedupConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = _compute_sorted_shingles(texts, nearness.shingle_words)
    starts, weights = runs(hashes, offsets_to_row_indices(offsets))
    size = nearness.bands * nearness.band_size
    signatures = compute_dart_signatures(
        hashes[starts], weights, np.searchsorted(starts, offsets), size
    )
    bands = hash_ngrams(mix64(signatures.ravel()), nearness.band_size)[
        :: nearness.band_size
    ]
    band_offsets = pa.array(nearness.bands * np.arange(len(texts) + 1), pa.int32())
    loads = np.maximum(np.diff(offsets), _MIN_LOAD)
    columns = [loads, pa.ListArray.from_arrays(band_offsets, bands.astype(np.int64))]
    return pa.StructArray.from_arrays(columns, ["load", "bands"])


def _find_tile_edges(nearness: NearDedupConfig, incoming: Iterator[pa.RecordBatch]):
    edges = []
    for _, tile_rows in groupby(
        _iter_shingle_sets(incoming, nearness.shingle_words), itemgetter(0)
    ):
        _, classes, is_probe, shingle_sets = zip(*tile_rows)
        edges += _find_spanning_edges(
            np.array(classes), is_probe, shingle_sets, nearness.threshold
        )
        if len(edges) >= 10_000:
            yield zip(*edges)
            edges = []
    if edges:
        yield zip(*edges)


def _iter_shingle_sets(
    incoming: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple]:
    """Yield each row with its text as a shingle set, encoding repeats as distinct elements."""
    for batch in incoming:
        for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            hashes, offsets = _compute_sorted_shingles(texts, size)
            _, occurrence_indices = expand_ranges(
                0, runs(hashes, offsets_to_row_indices(offsets))[1]
            )
            shingle_sets = np.split(
                hashes + occurrence_indices.view(np.uint64), offsets[1:-1]
            )
            for row, shingles in zip(
                iter_rows([batch[row_slice].drop_columns("text")]), shingle_sets
            ):
                yield *row, shingles


def _find_spanning_edges(
    classes: np.ndarray,
    is_probe: tuple[bool, ...],
    shingle_sets: tuple[np.ndarray, ...],
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield the fewest edges that merge each probe's cluster with those of its near duplicates."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    for probe in np.flatnonzero(is_probe):
        if (classes == classes[probe]).all():
            return
        in_probe = np.zeros(len(encoded.dictionary), np.int32)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
        overlap = np.add.reduceat(in_probe.take(codes), offsets[:-1], dtype=np.int32)
        min_id, *other_ids = np.unique(
            classes[overlap / (sizes + sizes[probe] - overlap) >= threshold]
        )
        if other_ids:
            yield from ((other_id, min_id) for other_id in other_ids)
            classes[np.isin(classes, other_ids)] = min_id
