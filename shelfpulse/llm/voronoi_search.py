"""Exact top-k search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra dimension maps all vectors onto a sphere, reducing maximum inner product search to nearest
neighbour search. Queries and vectors are partitioned into cells by nearest pivot. Cell statistics
bound the search radius of each query cell, and a vector is replicated only to the groups of query
cells whose bound covers it. How much this prunes depends on how clustered the vectors are.
"""

from dataclasses import dataclass, replace
from math import ceil, isqrt, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from shelfpulse.llm.arrays import runs
from shelfpulse.llm.tasks import map_batches, map_cogroups
from shelfpulse.llm.vectors import as_matrix, merge_rankings, deduplicate_vectors
from shelfpulse.operators.picks import top_rows_per_key
from shelfpulse.sources.scratch import materialize

_SQUARED_LENGTH = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
_NO_SCORE = -np.iinfo(np.int64).max
_ROWS_PER_BLOCK = 256
_TILE_KEY = ["query_group", "query_lane", "lane"]

# Relax every bound by this fraction of the radius to allow for floating-point error in distances.
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _PivotSpace:
    """The augmented space used for distance computations, and its pivots."""

    width: int
    radius: float
    pivots: np.ndarray | None = None

    def vector_points(self, vectors: np.ndarray) -> np.ndarray:
        residual = self.radius**2 - np.square(vectors, dtype=float).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(residual, 0))])

    def query_points(self, queries: np.ndarray) -> np.ndarray:
        """Scale queries to the radius, which preserves rankings and brings them near the pivots."""
        scale = self.radius / np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), 1
        )
        return np.column_stack([queries * scale, np.zeros(len(queries))])

    def pivot_distances(self, points: np.ndarray) -> np.ndarray:
        sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(
            self.pivots
        ).sum(axis=1)
        return np.sqrt(np.maximum(sq_norm_sums - 2 * points @ self.pivots.T, 0))


class _CellStats(NamedTuple):
    """The row count and maximum distance to the pivot for each cell."""

    counts: np.ndarray
    radii: np.ndarray


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    max_pivots: int = 1024,
    tile_queries: int = 4096,
    tile_components: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` vectors by integer inner product, excluding its own id.

    Both inputs need vec_id and embedding, an array of integers; other columns are ignored. Returns
    query_id, rank (1-based, ties broken by smaller vec_id), vec_id and score. Rows with a null id,
    vector or component are dropped, as are vectors whose norm could make a score overflow 64 bits.
    Duplicate ids keep their minimum embedding, and short vectors are zero-padded.

    A task holds about `tile_queries` queries and `tile_components` vector components, regardless of
    cell skew. The size of collected and broadcast data is bounded by `max_pivots` squared.
    """
    overflow_filter = f"{_SQUARED_LENGTH} < 9.2e18"
    queries = deduplicate_vectors(queries, overflow_filter)
    vectors = deduplicate_vectors(vectors, overflow_filter)
    space = _build_pivot_space(queries, vectors, max_pivots)
    queries = _assign_to_cells(queries, space, space.query_points)
    vectors = _assign_to_cells(vectors, space, space.vector_points)
    tile_vectors = max(tile_components // space.width, 1)
    rankings = map_cogroups(
        *_assign_tiles(queries, vectors, space, k, tile_queries, tile_vectors),
        _TILE_KEY,
        lambda query_table, vector_table: _search_tile(
            query_table, vector_table, space, k
        ),
        "query_id long, vec_ids array<long>, scores array<long>",
    )
    return merge_rankings(rankings, k)


def _build_pivot_space(
    queries: DataFrame, vectors: DataFrame, max_pivots: int
) -> _PivotSpace:
    max_dim_expr = "coalesce(max(size(embedding)), 0)"
    stats_df = vectors.selectExpr("count(*)", max_dim_expr, f"max({_SQUARED_LENGTH})")
    count, dim, max_sq_norm = stats_df.first()
    space = _PivotSpace(
        max(dim, queries.selectExpr(max_dim_expr).first()[0], 1), sqrt(max_sq_norm or 1)
    )
    sample_df = vectors.orderBy(xxhash64("vec_id")).limit(
        min(max_pivots, isqrt(count) + 1)
    )
    pivots = as_matrix(sample_df.toArrow()["embedding"], space.width)
    pivots = np.unique(pivots, axis=0) if count else np.zeros((1, space.width))
    return replace(space, pivots=space.vector_points(pivots))


def _assign_to_cells(rows: DataFrame, space: _PivotSpace, to_points) -> DataFrame:
    def assign_nearest_pivot(batches):
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(4 * _ROWS_PER_BLOCK):
                points = to_points(as_matrix(chunk["embedding"], space.width))
                distances = space.pivot_distances(points)
                yield *chunk.columns, distances.argmin(axis=1), distances.min(axis=1)

    schema = "vec_id long, embedding array<long>, cell long, distance double"
    return materialize(map_batches(rows, assign_nearest_pivot, schema))


def _compute_cell_stats(rows: DataFrame, space: _PivotSpace) -> _CellStats:
    stats = _CellStats(
        np.zeros(len(space.pivots), np.int64), np.zeros(len(space.pivots))
    )
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.counts[cell], stats.radii[cell] = count, radius
    return stats


def _compute_pruning_bounds(
    vectors: DataFrame, space: _PivotSpace, query_radii: np.ndarray, k: int
) -> np.ndarray:
    """Return a candidate's minimum distance from its pivot for each (query cell, vector cell) pair.

    The triangle inequality, applied through both pivots to the vectors nearest each pivot, bounds
    the distance to every query's k-th neighbour. One extra vector is counted because one of them
    may be the query itself.
    """
    nearest = top_rows_per_key(
        vectors.select("cell", "distance"),
        ["cell"],
        k + 1,
        "distance",
        position="place",
    ).toArrow()
    pivot_distances = space.pivot_distances(space.pivots)
    if nearest.num_rows <= k:
        return np.zeros_like(pivot_distances)
    upper_bounds = (
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
    )
    search_radii = query_radii + np.partition(upper_bounds, k, axis=1)[:, k]
    return (
        pivot_distances
        - (query_radii + search_radii + _DISTANCE_TOLERANCE * space.radius)[:, None]
    )


def _group_cells(
    space: _PivotSpace, counts: np.ndarray, tile_queries: int
) -> list[np.ndarray]:
    """Greedily pack nearby query cells, which share most candidates, into tile-sized groups."""
    pivot_distances = space.pivot_distances(space.pivots)
    groups, unassigned = [], np.flatnonzero(counts)
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[-1], unassigned], kind="stable")
        ]
        group_size = max(
            np.searchsorted(np.cumsum(counts[unassigned]), tile_queries, "right"), 1
        )
        groups.append(unassigned[:group_size])
        unassigned = unassigned[group_size:]
    return groups


def _assign_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    space: _PivotSpace,
    k: int,
    tile_queries: int,
    tile_vectors: int,
) -> tuple[DataFrame, DataFrame]:
    """Add tile keys to queries and vectors, salting by id if either side of a group is too big."""
    query_stats = _compute_cell_stats(queries, space)
    vector_stats = _compute_cell_stats(vectors, space)
    lower_bounds = _compute_pruning_bounds(vectors, space, query_stats.radii, k)
    query_routes, vector_routes = [], []
    for group_id, cells in enumerate(
        _group_cells(space, query_stats.counts, tile_queries)
    ):
        min_distances = lower_bounds[cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (vector_stats.counts > 0) & (vector_stats.radii >= min_distances)
        )
        num_query_salts = ceil(query_stats.counts[cells].sum() / tile_queries)
        tile_spec = (
            group_id,
            num_query_salts,
            max(ceil(vector_stats.counts[candidate_cells].sum() / tile_vectors), 1),
        )
        query_routes += [(int(cell), 0.0, *tile_spec) for cell in cells]
        vector_routes += [
            (int(cell), float(min_distances[cell]), *tile_spec)
            for cell in candidate_cells
        ]
    return (
        _join_routes(queries, query_routes, "query_lane", "lane"),
        _join_routes(vectors, vector_routes, "lane", "query_lane"),
    )


def _join_routes(
    rows: DataFrame, routes: list[tuple], salt_col: str, exploded_salt_col: str
) -> DataFrame:
    schema = (
        "cell long, needed_from double, query_group long, query_lanes long, lanes long"
    )
    return (
        rows.join(broadcast(rows.sparkSession.createDataFrame(routes, schema)), "cell")
        .where("distance >= needed_from")
        .selectExpr(
            *rows.columns,
            "query_group",
            f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, {exploded_salt_col}s - 1)) AS {exploded_salt_col}",
        )
    )


def _search_tile(
    query_table: pa.Table, vector_table: pa.Table, space: _PivotSpace, k: int
):
    """Search a tile's cells nearest first, skipping queries whose top `k` a cell cannot improve."""
    if not query_table.num_rows or not vector_table.num_rows:
        return
    vector_table = vector_table.sort_by("cell")
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = vector_table["vec_id"].to_numpy()
    queries = as_matrix(query_table["embedding"], space.width, np.int64)
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    # float64 matrix multiplication is much faster, and exact as long as every sum fits in 53 bits.
    compute_dtype = (
        np.float64 if query_norms.max() * space.radius < 1 << 52 else np.int64
    )
    vectors = as_matrix(vector_table["embedding"], space.width, compute_dtype)

    cells = vector_table["cell"].to_numpy()
    starts, sizes = runs(cells)
    radii = np.maximum.reduceat(vector_table["distance"].to_numpy(), starts)
    pivot_distances = space.pivot_distances(space.query_points(queries))[
        :, cells[starts]
    ]
    min_distances = np.maximum(pivot_distances - radii, 0) / space.radius
    upper_bounds = (
        query_norms * space.radius * (1 - min_distances**2 / 2 + _DISTANCE_TOLERANCE)
    )

    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), _NO_SCORE)
    for cell in np.argsort(pivot_distances.min(axis=0)):
        end = starts[cell] + sizes[cell]
        for start in range(starts[cell], end, _ROWS_PER_BLOCK):
            block = slice(start, min(start + _ROWS_PER_BLOCK, end))
            active_rows = np.flatnonzero(upper_bounds[:, cell] >= top_scores[:, -1])
            scores = (
                queries[active_rows].astype(compute_dtype) @ vectors[block].T
            ).astype(np.int64)
            scores[query_ids[active_rows, None] == vec_ids[block]] = _NO_SCORE
            _update_top_k(top_ids, top_scores, active_rows, vec_ids[block], scores)
    has_score = top_scores > _NO_SCORE
    yield query_ids, list(map(np.compress, has_score, top_ids)), list(
        map(np.compress, has_score, top_scores)
    )


def _update_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    can_improve = scores.max(axis=1) >= top_scores[rows, -1]
    rows = rows[can_improve]
    scores = scores[can_improve]
    ids = np.hstack([top_ids[rows], np.broadcast_to(ids, scores.shape)])
    scores = np.hstack([top_scores[rows], scores])
    order = np.lexsort((ids, -scores))[:, : top_scores.shape[1]]
    top_ids[rows] = np.take_along_axis(ids, order, axis=1)
    top_scores[rows] = np.take_along_axis(scores, order, axis=1)
