"""Test query plans, partition skew and edge cases for jobs that reuse a shuffle across steps.

All test data is synthetic.
"""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from shelfpulse.analytics import bases, complaints, dashboards, markets
from shelfpulse.operators.joins import ROWS_PER_SALT_SETTING, find_hot_groups
from shelfpulse.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    get_query_plan,
    create_session_with_conf,
    values,
    write_tables,
)


@pytest.fixture(params=["spark", "as_if_huge"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def eight_tasks(spark):
    conf = {"spark.sql.shuffle.partitions": "8", ROWS_PER_SALT_SETTING: "1000"}
    return create_session_with_conf(spark, LARGE_DATA_CONF | conf)


@pytest.fixture
def odd_shop(spark, tmp_path) -> str:
    """Write edge-case tables with null keys, timestamps and ranks.

    Product A is in two categories and has a same-day rank row that deduplication drops.
    """
    early = datetime(2026, 1, 1)
    late = datetime(2026, 1, 1, 23)
    next_day = datetime(2026, 1, 2)
    return write_tables(
        tmp_path,
        product_rank_history=rows(
            "id asin category rank_position price_on_date scraped_at",
            (2, "A", "lost", 9, 99, early),
            *[(1, "A", "c", 2, 10, late)] * 2,
            (3, "A", "d", 4, 0, next_day),
            (4, "A", "c", 6, None, None),
            (5, "A", "c", 99, 99, None),
            (6, "B", "c", None, 7, early),
            (7, None, "c", 20, 3, early),
            *[(row_id, None, "c", 1, 99, late) for row_id in (8, 9, 10)],
            (11, "C", None, 1, None, early),
        ),
        product_details=rows(
            "id asin brand scraped_at",
            *[(1, "A", "Acme", early)] * 2,
            (2, "A", "Untimed", None),
            (3, "B", None, early),
            (4, None, "Nobody", early),
        ),
        price_history=rows("id asin price_date price", (1, "A", date(2026, 1, 1), 8)),
        reviews=rows(
            "id asin review_id country",
            (1, "B", "shared", None),
            (2, "A", "shared", "Japan"),
            *[(3, "A", "twice", "Spain")] * 2,
            (4, "B", None, "Italy"),
            *[(row_id, "A", None, "Japan") for row_id in (5, 6, 7)],
            (8, None, "no product", "Brazil"),
            (9, "C", "no category", "Brazil"),
        ),
    )


def rows(columns: str, *data: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in data]


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def capture_materialized_plans(monkeypatch, module) -> list[str]:
    """Return a list that collects the query plan of each DataFrame `module` later materializes."""
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def capture_last_input(monkeypatch, module, function_name: str) -> list[DataFrame]:
    """Patch `function_name` in `module` and return a list holding its latest input DataFrame."""
    original = getattr(module, function_name)
    inputs = []

    def spy(df, *args):
        inputs[:] = [df]
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return inputs


def test_rare_terms_are_filtered_before_shuffle(session, awkward, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, complaints)
    complaints.review_complaint_terms(session, awkward)
    (count_stage,) = [
        stage for stage in plans[0].split("Exchange") if "regexp_extract_all" in stage
    ]
    assert re.search(r"Filter .*#\d+L >= 5\)", count_stage)


@pytest.mark.parametrize(
    "asin, review_id, category, counted",
    [
        ("if(id < 40000, 0, id % 4000)", "id", "id % 400", 80_000),
        ("id % 4000", "id", "if(id < 2000, 0, id % 400)", 80_000),
        ("id % 4000", "id", "if(id < 2000, NULL, id % 400)", 80_000),
        ("if(id < 40000, 0, id % 4000)", "if(id < 40000, 0, id)", "id % 400", 40_001),
        (
            "if(id < 40000, 0, id % 4000)",
            "if(id < 40000, NULL, id)",
            "id % 400",
            40_001,
        ),
    ],
    ids=["product", "category", "null category", "review", "null review"],
)
def test_review_deduplication_avoids_partition_skew_on_hot_key(
    eight_tasks, monkeypatch, asin, review_id, category, counted
):
    reviews_df = eight_tasks.range(80_000).selectExpr(
        "id", f"{asin} asin", f"{review_id} review_id"
    )
    products_df = eight_tasks.range(4000).selectExpr("id asin", f"{category} category")
    captured_inputs = capture_last_input(monkeypatch, bases, "first_per_key")
    assert (
        bases.deduplicate_category_reviews(reviews_df, products_df).count() == counted
    )
    assert max(get_partition_sizes(*captured_inputs)) < 20_000


def test_group_smaller_than_salt_bucket_is_hot_if_above_average_partition_size(spark):
    reviews_df = spark.range(30_000).selectExpr("if(id < 12000, 0, id % 4000) asin")
    products_df = spark.range(4000).selectExpr("id asin", "id % 400 category")
    assert values(
        find_hot_groups(reviews_df, products_df, "asin", "category"), "category"
    ) == [(0,)]


def test_complaint_terms_handle_null_empty_and_duplicate_reviews(session, tmp_path):
    folder = write_tables(
        tmp_path,
        products=rows(
            "asin category", *[("A", "c")] * 2, ("B", "c"), ("D", "d"), ("N", None)
        ),
        reviews=rows(
            "id asin review_id rating title review_text",
            *[(1, "A", "twice", 1, "bad", None)] * 2,
            (2, "A", "neutral first", 3, "bad", "bad"),
            (3, "B", "neutral first", 1, "bad", "bad"),
            (4, "D", "neutral first", 1, "", "bad"),
            (5, "A", "unrated first", None, "bad", "bad"),
            (6, "B", "unrated first", 5, "bad", "bad"),
            (7, "A", None, 2, None, "Bad!"),
            *[(row_id, "B", None, 1, "late", "late") for row_id in (8, 9, 10)],
            (11, "A", "no text", 1, None, None),
            (12, "B", "praise", 4, "not", "bad"),
            (13, None, "no product", 1, "bad", "bad"),
            (14, "X", "unknown product", 1, "bad", "bad"),
            (15, "N", "no category", 1, "bad", "bad"),
        ),
    )
    assert values(
        complaints.review_complaint_terms(session, folder, min_reviews=1)
    ) == [
        ("c", 1, "bad", 2, 1, approx((3 / 5) / (2 / 3))),
        ("d", 1, "bad", 1, 0, approx((2 / 3) / (1 / 2))),
    ]


def test_term_counts_are_summed_across_salt_buckets_before_filtering(
    as_if_huge, tmp_path
):
    review_rows = [(n, "A", f"r{n}", 1, "bad" if n < 5 else None) for n in range(40)]
    folder = write_tables(
        tmp_path,
        products=rows("asin category", ("A", "c")),
        reviews=rows("id asin review_id rating title", *review_rows),
    )
    terms_df = complaints.review_complaint_terms(as_if_huge, folder)
    assert values(terms_df, "term negative_reviews") == [("bad", 5)]


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_daily_ranks_avoid_partition_skew_on_hot_product(eight_tasks, monkeypatch, hot):
    history_df = eight_tasks.range(80_000).selectExpr(
        "id",
        f"if(id < 40000, {hot}, id) asin",
        "'c' category",
        "id rank_position",
        "timestamp_ntz '2026-01-01' + make_dt_interval(id % 10, id % 7) scraped_at",
    )
    captured_inputs = capture_last_input(monkeypatch, bases, "daily_ranks")
    ranks = values(bases.get_daily_ranks_by_product(history_df), "rank_position")
    assert sorted(rank for (rank,) in ranks) == [*range(10), *range(40_000, 80_000)]
    assert max(get_partition_sizes(*captured_inputs)) < 10_000


def test_market_report_shuffles_ranks_once(session, awkward, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, markets)
    markets.category_market_report(session, awkward)
    (rank_stats_plan,) = [plan for plan in plans if "stddev_pop" in plan]
    assert rank_stats_plan.count("Exchange hashpartitioning") == 1


def test_market_report_does_not_shuffle_by_review_id(session, awkward, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, markets)
    markets.category_market_report(session, awkward)
    (countries_plan,) = [plan for plan in plans if "review_id" in plan]
    assert not re.search(r"Exchange hashpartitioning\(.*review_id", countries_plan)


def test_market_report_handles_nulls_and_duplicates(session, odd_shop):
    assert values(markets.category_market_report(session, odd_shop)) == [
        ("c", 3, 1, 8, 1, "Acme", 1, "Italy", 1),
        ("d", 1, 0, 8, 1, "Acme", 1, "Japan", 1),
        (None, 1, 0, *[None] * 6),
    ]


def test_daily_ranks_join_brands_without_extra_shuffle(
    as_if_huge, awkward, monkeypatch
):
    monkeypatch.setattr(dashboards, "publish", lambda source, output_dir, table, df: df)
    plan = get_query_plan(dashboards.dashboard_brand_daily(as_if_huge, awkward))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "category",
        "asin",
        "asin",
    ]


def test_brand_dashboard_handles_nulls_and_duplicates(session, odd_shop):
    first_day = date(2026, 1, 1)
    second_day = date(2026, 1, 2)
    assert values(dashboards.dashboard_brand_daily(session, odd_shop)) == [
        ("c", "Acme", None, 1, 1, 6, 6, None),
        ("c", "Acme", first_day, 1, 1, 2, 2, 10),
        ("c", None, first_day, 2, 0, 20, 20, 5),
        ("d", "Acme", second_day, 1, 1, 4, 4, 0),
        (None, None, first_day, 1, 1, 1, 1, None),
    ]
