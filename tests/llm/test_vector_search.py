"""Tests for block and Voronoi top-k vector search against brute-force pairwise scoring."""

from math import inf, isfinite, nan

import numpy as np
import pytest

from shelfpulse.llm import voronoi_search
from shelfpulse.llm.block_search import (
    nearest_neighbours,
    quantise,
    compute_score_bounds,
)
from shelfpulse.llm.tasks import map_cogroups
from shelfpulse.llm.voronoi_search import exact_top_k
from tests.llm.corpora import documents, sort_rows, collect_sorted_tuples

FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<float>"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector, *(vector or [])) and all(map(isfinite, vector)):
            vectors[vec_id] = min(vectors.get(vec_id, vector), vector)
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = dict.fromkeys(vectors.keys() - {query_id}, 0)
        for vec_id in scores:
            for x, y in zip(vectors[query_id], vectors[vec_id]):
                scores[vec_id] += x * y
        top_k = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return sort_rows(results)


def search(
    search_fn, spark, columns: str, rows: list[tuple], k: int, **options
) -> list[tuple]:
    vectors_df = documents(spark, rows, columns)
    return collect_sorted_tuples(
        search_fn(vectors_df.where("vec_id % 5 = 0"), vectors_df, k, **options)
    )


def test_block_join_matches_brute_force(small):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(200, 12)) * rng.lognormal(size=(200, 1)))
        .astype("f4")
        .tolist()
    )
    edge_cases = [None, [1.0, None], [nan], [inf, 1.0], [3.0], [2.0**100] * 12]
    rows = [
        *enumerate(vectors + vectors[:1] * 100),
        *zip(range(-5, -99, -5), edge_cases),
    ]
    rows += [rows[5], (10, [-99.0]), (None, vectors[1])]
    zero_norm_rows = [(500, [0.0] * 12), (505, [])]
    actual = search(
        nearest_neighbours,
        small,
        FLOAT_VECTOR_SCHEMA,
        rows + zero_norm_rows,
        7,
        block_components=500,
    )
    assert actual == brute_force_knn(rows, 7)


def test_quantisation_bounds_hold_and_are_tight():
    matrix = np.random.default_rng(2).normal(size=(300, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    lower, upper = compute_score_bounds(quantise(matrix), quantise(matrix))
    assert (lower <= matrix @ matrix.T).all() and (matrix @ matrix.T <= upper).all()
    assert (upper - lower).max() < 0.05


@pytest.mark.parametrize("largest", [3, 10**9], ids=["many ties", "beyond doubles"])
def test_voronoi_join_matches_brute_force(small, largest):
    vectors = np.random.default_rng(3).integers(-largest, largest, (200, 4)).tolist()
    edge_cases = [None, [1, None], [], [0, 0, 0, 0], [2]]
    rows = [
        *enumerate(vectors + vectors[:1] * 100),
        *zip(range(-5, -99, -5), edge_cases),
    ]
    rows += [rows[5], (10, [-largest - 1]), (None, vectors[1])]
    overflow_rows = [(500, [1 << 40])]
    tile_options = {"tile_queries": 9, "tile_components": 300}
    actual = search(
        exact_top_k,
        small,
        INTEGER_VECTOR_SCHEMA,
        rows + overflow_rows,
        5,
        **tile_options
    )
    assert actual == brute_force_knn(rows, 5)


def test_clustered_vectors_are_replicated_only_to_nearby_queries(small, monkeypatch):
    centroids = np.repeat(1000 * np.eye(6, dtype=int), 200, axis=0)
    rows = list(
        enumerate(
            (centroids + np.random.default_rng(4).integers(-5, 5, (1200, 6))).tolist()
        )
    )
    replica_counts = []

    def map_cogroups_spy(queries_df, vectors_df, *args):
        replica_counts.append(vectors_df.count())
        return map_cogroups(queries_df, vectors_df, *args)

    monkeypatch.setattr(voronoi_search, "map_cogroups", map_cogroups_spy)
    assert search(
        exact_top_k, small, INTEGER_VECTOR_SCHEMA, rows, 3, tile_queries=40
    ) == brute_force_knn(rows, 3)
    assert 0 < replica_counts[0] <= len(rows)


@pytest.mark.parametrize("operator", [nearest_neighbours, exact_top_k])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_vectors(small, operator, count):
    rows = [(vec_id, [vec_id + 1, 2]) for vec_id in range(count)]
    assert search(operator, small, INTEGER_VECTOR_SCHEMA, rows, 5) == brute_force_knn(
        rows, 5
    )
