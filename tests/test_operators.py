"""Tests for the generic operators against brute-force reference results."""

from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from shelfpulse.operators.distributions import describe, histogram
from shelfpulse.operators.graphs import connected_components, steps_from_start
from shelfpulse.operators.joins import (
    ROWS_PER_SALT_SETTING,
    grid_join,
    find_hot_keys,
    salted_join,
)
from shelfpulse.operators.running import (
    RunningAggregate,
    number_rows,
    with_running_aggregates,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    records,
    create_session_with_conf,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, how):
    keys = ["hot"] * 40 + ["absent"] * 10 + [None] * 10 + ["a", "b", "c"]
    skewed_df = create_df(as_if_huge, "id bigint, key string", enumerate(keys))
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)]
    lookup_df = create_df(as_if_huge, "key string, value int", lookup_rows)
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, salt="id")
    assert_same_rows(joined_df, records(skewed_df.join(lookup_df, "key", how)))


def test_salted_join_balances_hot_key_across_partitions(spark):
    conf = LARGE_DATA_CONF | {
        "spark.sql.shuffle.partitions": "8",
        ROWS_PER_SALT_SETTING: "1000",
    }
    session = create_session_with_conf(spark, conf)
    skewed_df = session.range(80_000).selectExpr("id", "if(id < 40000, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, session.range(80_000).toDF("key"), ["key"], salt="id"
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 80_000
    assert max(sizes) < 20_000
    assert find_hot_keys(skewed_df, ["id"]) is None


def test_grid_join_balances_skew_from_many_to_many_fanout(spark):
    conf = LARGE_DATA_CONF | {
        "spark.sql.shuffle.partitions": "8",
        ROWS_PER_SALT_SETTING: "1000",
    }
    session = create_session_with_conf(spark, conf)
    left_df, right_df = (
        session.range(2000).selectExpr(f"id AS {side}", "if(id < 900, 0, id) AS key")
        for side in "ab"
    )
    joined_df = grid_join(left_df, right_df, ["key"], salts=("a", "b"))
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == joined_df.distinct().count() == 900 * 900 + 1100
    assert max(sizes) < sum(sizes) / 3


def test_running_aggregates_span_block_boundaries(spark):
    rng = Random(1)
    data = [
        (rng.choice("aab"), pos, rng.choice([None, *range(9)]))
        for pos in range(-40, 80)
    ]
    result_df = with_running_aggregates(
        create_df(spark, "key string, at int, value int", data),
        ["key"],
        "at",
        "floor(at / 7)",
        before=RunningAggregate("sum", "value"),
        onward=RunningAggregate("min", "value", "onward"),
        most=RunningAggregate("max", "value", "all"),
    )
    expected = []
    for key, pos, value in data:
        group = {p: v for k, p, v in data if k == key and v is not None}
        expected.append(
            {
                "key": key,
                "at": pos,
                "value": value,
                "before": sum(v for p, v in group.items() if p < pos),
                "onward": min((v for p, v in group.items() if p >= pos), default=None),
                "most": max(group.values()),
            }
        )
    assert_same_rows(result_df, expected)


def test_row_numbers_are_contiguous_across_partitions(as_if_huge):
    numbered_df, count = number_rows(
        as_if_huge.range(0, 5000, 1, 4), desc("id"), number="place"
    )
    assert count == 5000
    assert dict(numbered_df.collect()) == {value: 5000 - value for value in range(5000)}


@pytest.mark.parametrize("size", [1, 2, 7, 150])
def test_distributions_match_numpy(spark, size):
    rng = Random(size)
    data = [
        ("x", Decimal(rng.randrange(900_000)) / 100, rng.randint(1, 4))
        for _ in range(size)
    ]
    df = create_df(spark, "hue string, value decimal(10,2), weight bigint", data)
    samples = [float(value) for _, value, weight in data for _ in range(weight)]

    summary = describe(df, ["hue"]).first()
    five_number_summary = [
        float(summary[name])
        for name in ("min_value", "q1", "median", "q3", "max_value")
    ]
    assert five_number_summary == pytest.approx(
        np.percentile(samples, [0, 25, 50, 75, 100])
    )

    num_bins = max(
        len(np.histogram_bin_edges(samples, rule)) - 1 for rule in ("sturges", "fd")
    )
    counts = Counter(dict(enumerate(np.histogram(samples, num_bins)[0])))
    assert (
        dict(histogram(df, [], "hue").select("bin", "row_count").collect()) == +counts
    )


def test_connected_components_of_long_paths_stars_and_cycles(spark):
    rng = Random(2)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:]))
    edges += [(199, leaf) for leaf in range(100, 199)]
    edges += [(200, 201), (201, 202), (202, 200), (300, 300)]
    components = dict(
        connected_components(create_df(spark, "a int, b int", edges)).collect()
    )
    assert components == {node: node // 100 * 100 for node in range(203) if node % 100}


def test_traversal_stops_at_cycles_and_skips_unreachable_nodes(spark):
    chain = [(node, node + 1, node == 0) for node in range(70)] + [(70, 30, False)]
    extra_nodes = [(100, 5, False), (200, None, True), (300, 300, True)]
    nodes_df = create_df(
        spark, "node bigint, successor bigint, is_start boolean", chain + extra_nodes
    )
    expected = {node: node for node in range(71)} | {200: 0, 300: 0}
    assert dict(steps_from_start(nodes_df).collect()) == expected
