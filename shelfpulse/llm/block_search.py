"""Exact nearest neighbour search using a block matrix join on 8-bit quantised vectors.

Queries and vectors are split into blocks, and each pair of blocks forms a tile. Multiplying a
tile's codes estimates its scores within a known error bound. Only pairs that could still be in a
query's top k are rescored in double precision, so no true neighbour is lost to quantisation.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from shelfpulse.llm.arrays import runs
from shelfpulse.llm.tasks import map_cogroups
from shelfpulse.llm.vectors import (
    as_matrix,
    is_finite,
    merge_rankings,
    deduplicate_vectors,
)

_MAX_QUANTISED_CODE = 127
_PAIR_BATCH_SIZE = 1 << 19

# Allowance for double-precision rounding error, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Vectors approximated as `scales * codes`, with their norms and residual norm bounds."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, *, block_components: int = 1 << 20
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs need vec_id and embedding; other columns are ignored. Returns query_id, rank
    (1-based, ties broken by smaller vec_id), vec_id and score, summed left to right in double
    precision. Rows with a null id are dropped, as are vectors that are null, zero or contain a null
    or non-finite component. Duplicate ids keep their minimum vector, and short vectors are
    zero-padded. Each task holds two blocks of about `block_components` values each.
    """
    is_valid = f"{is_finite('embedding')} AND exists(embedding, x -> x <> 0)"
    inputs = [deduplicate_vectors(df, is_valid) for df in (queries, vectors)]
    shapes = [df.agg(F.count("*"), F.max(size("embedding"))).first() for df in inputs]
    dim = max(max_dim or 1 for _, max_dim in shapes)
    query_blocks, blocks = (
        max(ceil(count * dim / block_components), 1) for count, _ in shapes
    )
    rankings = map_cogroups(
        _replicate_to_tiles(inputs[0], "query_block", query_blocks, "block", blocks),
        _replicate_to_tiles(inputs[1], "block", blocks, "query_block", query_blocks),
        ["query_block", "block"],
        lambda query_table, vector_table: _search_tile(
            query_table, vector_table, dim, k
        ),
        "query_id long, vec_ids array<long>, scores array<double>",
    )
    return merge_rankings(rankings, k)


def quantise(matrix: np.ndarray) -> QuantisedVectors:
    scales = np.abs(matrix).max(axis=1) / _MAX_QUANTISED_CODE
    codes = np.rint(matrix / scales[:, None]).astype(np.int8)
    norms = np.linalg.norm(matrix, axis=1)
    errors = np.linalg.norm(matrix - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes, scales, norms, errors + _ROUNDING_TOLERANCE * norms)


def compute_score_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each inner product, using the Cauchy-Schwarz inequality."""
    # NumPy matmul is only fast for floats. The chosen dtype represents these integer sums exactly.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 1 << 24
        else np.float64
    )
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    estimates = products * np.outer(left.scales, right.scales)
    error_factors = np.column_stack([left.errors, left.lengths + left.errors])
    errors = error_factors @ np.stack([right.lengths, right.errors])
    return estimates - errors, estimates + errors


def _replicate_to_tiles(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {n_blocks})) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_col}",
    )


def _search_tile(query_table: pa.Table, vector_table: pa.Table, dim: int, k: int):
    if not vector_table.num_rows:
        return
    vec_ids = vector_table["vec_id"].to_numpy()
    vectors = as_matrix(vector_table["embedding"], dim)
    quantised = quantise(vectors)
    for batch in query_table.to_batches(max(_PAIR_BATCH_SIZE // len(vec_ids), 1)):
        query_ids = batch["vec_id"].to_numpy()
        queries = as_matrix(batch["embedding"], dim)
        lower, upper = compute_score_bounds(quantise(queries), quantised)
        is_self_match = query_ids[:, None] == vec_ids
        lower[is_self_match] = -np.inf
        kth = max(len(vec_ids) - k, 0)
        lower.partition(kth, axis=1)
        query_idx, vector_idx = np.nonzero(
            (upper >= lower[:, kth, None]) & ~is_self_match
        )

        scores = np.zeros(len(query_idx))
        for axis in range(dim):
            scores += queries[query_idx, axis] * vectors[vector_idx, axis]
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        starts, counts = runs(query_idx)
        top_k = [
            order[start : start + min(count, k)] for start, count in zip(starts, counts)
        ]
        yield (
            query_ids[query_idx[starts]],
            [vec_ids[vector_idx[pairs]] for pairs in top_k],
            [scores[pairs] for pairs in top_k],
        )
