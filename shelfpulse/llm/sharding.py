"""Co-locate candidate duplicate passages in the same shard, leaving out all other text.

Every text window has anchors: fingerprints that depend only on the window's content. An anchor found
in multiple documents is assigned a shard based on the position of its first occurrence. Identical
windows are therefore always compared, and the windows of a long duplicate stay in one passage.

An anchor found in too many documents is a hot key. Its skewed shard is salted by doc_id, and the
first occurrences from each salt are compared in a second stage; `resolve_cross_salt_duplicates`
does this for identical windows.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from shelfpulse.llm.arrays import flag_run_starts, find_covered_spans, mix64, runs
from shelfpulse.llm.parcels import PARCEL_SCHEMA, Network, deserialize_parcels
from shelfpulse.llm.tasks import Columns, map_cogroups, map_groups, iter_text_slices

_ANCHOR_BITS = 48
_SHARD_BITS = 24
_BYTES_PER_ROW = 64


class Anchors(NamedTuple):
    """Ranges of windows in `row`, starting in [`first`, `end`), that share the anchor `value`."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    value: np.ndarray

    def where(self, selector: np.ndarray) -> "Anchors":
        return Anchors(*(column[selector] for column in self))


class Passages(NamedTuple):
    """Ranges of windows in `row`, starting in [`first`, `end`), that are routed to `shard`."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    shard: np.ndarray
    crowded: np.ndarray


@dataclass(frozen=True)
class ShardingConfig:
    """Partition sizing: bytes of text a task holds at once, and documents per salt of an anchor."""

    bucket_bytes: int = 8 << 20
    lane_holders: int = 2048


class DocumentBuckets:
    """Documents (doc_id, text, ...) hash-partitioned into small buckets by an added `row_key`.

    All uses in one query share a single shuffle of the text.
    """

    def __init__(self, docs: DataFrame, sizes: ShardingConfig):
        row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
        min_buckets = ceil(
            (docs.agg(F.sum(row_bytes)).first()[0] or 0) / sizes.bucket_bytes
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._network = Network.of_at_least(max(min_buckets, parallelism))
        self._sizes = sizes
        self.count = self._network.buckets
        keyed_df = docs.withColumn("row_key", xxhash64("doc_id", "text"))
        self._rows = keyed_df.withColumn("bucket", pmod("row_key", lit(self.count)))

    def routes(
        self, find_anchors: Callable[[pa.Table], Anchors], stretch: int
    ) -> DataFrame:
        """Build each bucket's serialized mapping of shared anchors to shards, for `lookup_shards`.

        Each block of `stretch` windows in an anchor's earliest document gets its own shard.
        """
        network = self._network
        summarize = partial(_summarize_anchors, network, find_anchors, stretch)
        assign_shards = partial(_assign_shards, network, self._sizes.lane_holders)
        summaries = network.deliver(
            map_groups(self._rows, "bucket", summarize, PARCEL_SCHEMA)
        )
        return network.deliver(
            map_groups(summaries, "bucket", assign_shards, PARCEL_SCHEMA)
        )

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other` by bucket and apply `func` to each group."""
        if "bucket" not in other.columns:
            other = other.withColumn("bucket", pmod("row_key", lit(self.count)))
        return map_cogroups(self._rows, other, ["bucket"], func, schema)


def find_anchors_by_slice(
    docs: pa.Table, func: Callable[[pa.Array], Iterable[Anchors]], slice_bytes: int
) -> Anchors:
    """Apply `func` to each text slice and concatenate the anchors, dropping rows with a null id."""
    parts = [np.empty((len(Anchors._fields), 0), np.int64)]
    for rows, texts in iter_text_slices(docs["text"], slice_bytes):
        parts += [
            np.stack(part._replace(row=part.row + rows.start)) for part in func(texts)
        ]
    anchors = Anchors(*np.hstack(parts))
    return anchors.where(docs["doc_id"].is_valid().to_numpy()[anchors.row])


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to reduce shuffle size. A collision only adds a false-positive candidate."""
    return (mix64(hashes) >> 64 - _ANCHOR_BITS).view(np.int64)


def find_window_runs(
    window_values: np.ndarray, offsets: np.ndarray, width: int
) -> Anchors:
    """Find runs of equal values among the windows of `width` items that fit within one row."""
    limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.zeros(offsets[-1] + 1, bool)
    boundaries[: len(window_values)] = flag_run_starts(window_values)
    boundaries[offsets] = boundaries[limits] = True
    boundaries = np.flatnonzero(boundaries)
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_idx = np.flatnonzero(boundaries[:-1] < limits[row])
    row = row[valid_idx]
    first = boundaries[valid_idx]
    end = boundaries[valid_idx + 1]
    return Anchors(row, first - offsets[row], end - offsets[row], window_values[first])


def lookup_shards(
    docs: pa.Table, anchors: Anchors, routes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of shared anchors and their shards, encoded as 2 * shard + is_skewed."""
    _, values, shards, n_salts = deserialize_parcels(routes)
    route_idx = pc.index_in(anchors.value, pa.array(values)).fill_null(-1).to_numpy()
    shared = np.flatnonzero(route_idx >= 0)
    shards = shards[route_idx[shared]]
    n_salts = n_salts[route_idx[shared]]
    salt = (mix64(_doc_ids(docs)) >> 1).view(np.int64)[anchors.row[shared]] % n_salts
    return shared, 2 * ((shards + salt) % (1 << _SHARD_BITS)) + (n_salts > 1)


def merge_adjacent_windows(anchors: Anchors, encoded_shards: np.ndarray) -> Passages:
    """Merge a row's adjacent windows that have the same encoded shard from `lookup_shards`."""
    stride = 2 << _SHARD_BITS
    groups = anchors.row * stride + encoded_shards
    groups, first, end = find_covered_spans(groups, anchors.first, anchors.end)
    return Passages(groups // stride, first, end, groups % stride // 2, groups % 2 == 1)


def resolve_cross_salt_duplicates(df: DataFrame) -> DataFrame:
    """Keep rows whose `window` is null or also occurs in a lower doc_id, added as `first_doc_id`.

    Each salt emits only the first document containing a window, so `window` has no hot keys here.
    """
    null_salt = when(col("window").isNull(), xxhash64("doc_id", "start"))
    min_id = F.min("doc_id").over(Window.partitionBy("window", null_salt))
    return df.withColumn("first_doc_id", min_id).where(
        "window IS NULL OR doc_id > first_doc_id"
    )


def _doc_ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(0).to_numpy().astype(np.int64)


def _summarize_anchors(
    network: Network, find_anchors: Callable, stretch: int, docs: pa.Table
):
    """Emit one record per distinct anchor in a bucket, with its first occurrence and count."""
    docs = docs.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
    anchors = find_anchors(docs)
    bucket = docs["bucket"][0].as_py()
    doc_ids = _doc_ids(docs)
    order = anchors.value.argsort()
    starts, counts = runs(anchors.value[order])
    first = anchors.where(np.minimum.reduceat(order, starts))
    counts[anchors.row[np.maximum.reduceat(order, starts)] == first.row] = 1
    targets = first.value // -(-(1 << _ANCHOR_BITS) // network.buckets)
    sources = np.full_like(targets, bucket)
    records = [
        targets,
        sources,
        first.value,
        doc_ids[first.row],
        first.first // stretch,
        counts,
    ]
    return network.send(bucket, np.stack(records))


def _assign_shards(network: Network, lane_holders: int, parcels: pa.Table):
    """Send the shard and salt count of each multi-document anchor back to its source buckets."""
    records = deserialize_parcels(parcels)
    _, _, values, _, _, counts = records
    order = values.argsort()
    starts, sources_per_value = runs(values[order])
    totals = np.repeat(np.add.reduceat(counts[order], starts), sources_per_value)
    _, sources, values, doc_ids, block_ids, _ = records.take(order[totals > 1], axis=1)

    starts, sources_per_value = runs(values)
    is_first = doc_ids == np.repeat(
        np.minimum.reduceat(doc_ids, starts), sources_per_value
    )
    position_hashes = (
        mix64(mix64(doc_ids) + mix64(block_ids)) >> 64 - _SHARD_BITS
    ).view(np.int64)
    shards = np.repeat(
        np.maximum.reduceat(position_hashes * is_first, starts), sources_per_value
    )
    # Round up to a power of two so adjacent anchors with similar counts get the same salt count.
    n_salts = 1 << np.ceil(np.log2(np.ceil(totals[totals > 1] / lane_holders))).astype(
        np.int64
    )
    return network.send(
        parcels["bucket"][0].as_py(), np.stack([sources, values, shards, n_salts])
    )
