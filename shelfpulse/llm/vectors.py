"""Shared vector search utilities: input cleaning, dense matrix conversion and top-k merging."""

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfpulse.llm.arrays import expand_ranges
from shelfpulse.llm.tasks import to_contiguous_array, iter_rows, map_batches
from shelfpulse.sources.scratch import materialize

_ROWS_PER_BATCH = 50_000


def is_finite(vector: str) -> str:
    """Return a SQL predicate checking that an array has no null, NaN or infinite components."""
    return f"forall({vector}, x -> abs(double(x)) < double('inf'))"


def deduplicate_vectors(df: DataFrame, predicate: str) -> DataFrame:
    """Materialize one (vec_id, embedding) row per id, keeping the minimum embedding.

    Rows that have a null id or embedding, or that fail the SQL `predicate`, are dropped first.
    """
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding").dropna().where(predicate)
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype=np.float64
) -> np.ndarray:
    """Convert vectors to a dense matrix with one row each, zero-padded to `dim` columns."""
    vectors = to_contiguous_array(vectors)
    components = vectors.flatten().to_numpy()
    if len(components) == len(vectors) * dim:
        return components.reshape(len(vectors), dim).astype(dtype)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[expand_ranges(0, vectors.value_lengths().to_numpy())] = components
    return matrix


def merge_rankings(rankings: DataFrame, k: int) -> DataFrame:
    """Merge (query_id, vec_ids, scores) rows, each sorted best first, into the top `k` per query.

    Partial rankings are streamed through a heap merge, so only `k` candidates per query are held
    in memory.
    """
    score_type = rankings.schema["scores"].dataType.elementType.simpleString()
    return map_batches(
        rankings.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _merge_top_k(batches, k),
        f"query_id long, rank int, vec_id long, score {score_type}",
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int):
    rows = []
    for query_id, rankings in groupby(iter_rows(batches), itemgetter(0)):
        top_k = []
        for _, vec_ids, scores in rankings:
            merged = heapq.merge(
                top_k, zip(vec_ids, scores), key=lambda hit: (-hit[1], hit[0])
            )
            top_k = list(islice(merged, k))
        rows += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
        if len(rows) >= _ROWS_PER_BATCH:
            yield zip(*rows)
            rows = []
    if rows:
        yield zip(*rows)
