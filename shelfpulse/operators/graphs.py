"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import salted_join
from shelfpulse.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component` (smallest connected node), given edges from `a` to `b`.

    The smallest node of each component is omitted. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges are reconnected to
    ever smaller nodes until each component is a single star. The edge count never increases.
    """
    edges = edges.where("a <> b").select(
        *named_exprs(high="greatest(a, b)", low="least(a, b)")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _large_star(edges))
        edges = replace_materialized(edges, _small_star(edges))
    return edges.select(*named_exprs(node="high", component="low"))


def steps_from_start(nodes: DataFrame) -> DataFrame:
    """Return `node` and `steps` for all nodes reachable via `successor` from an `is_start` node.

    Uses pointer doubling: each node points `stride` steps ahead, so each iteration doubles both the
    visited set and the stride. Traversal terminates on a cycle, as no new nodes are reached.
    """
    state = materialize(
        nodes.selectExpr(
            "node", "successor AS ahead", "if(is_start, 0L, NULL) AS steps"
        )
    )
    stride = 1
    while not state.where(f"steps = {stride - 1}").isEmpty():
        state = replace_materialized(state, _double_stride(state, stride))
        stride *= 2
    return state.where("steps IS NOT NULL").select("node", "steps")


def _double_stride(state: DataFrame, stride: int) -> DataFrame:
    active = state.where("ahead IS NOT NULL")
    next_hops = active.selectExpr("node AS ahead", "ahead AS further")
    two_hops = salted_join(active, next_hops, ["ahead"], salt="node")
    visited = state.where("steps IS NOT NULL").selectExpr(
        f"stack(2, node, steps, ahead, steps + {stride}) AS (node, steps)"
    )
    return (
        two_hops.selectExpr("node", "further AS ahead")
        .unionByName(visited.where("node IS NOT NULL"), allowMissingColumns=True)
        .groupBy("node")
        .agg(*named_exprs(ahead="min(ahead)", steps="min(steps)"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    flags = endpoints.groupBy("node").agg(
        *named_exprs(tangled="bool_or(is_high) AND count(*) > 1")
    )
    return flags.where("tangled").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named_exprs(least="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", salt="high")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], salt="low")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
