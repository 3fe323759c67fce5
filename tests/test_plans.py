"""Tests for the physical plan properties that the jobs depend on at scale."""

import re
from datetime import datetime
from decimal import Decimal

from shelfpulse.analytics import charts, dashboards, opinions, sketches, views
from shelfpulse.extract.reviews import review_text_extract
from shelfpulse.plans import core_load, detail_load
from shelfpulse.quality.scrapes import review_dates_parse
from shelfpulse.settings import AS_OF
from shelfpulse.sources.schemas import (
    PRODUCT_DETAILS,
    PRODUCT_PAGES,
    PRODUCTS,
    RANK_HISTORY,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import open_warehouse, read_table, read_tables
from tests.support import get_query_plan, write_parquet_file, write_tables


def test_multi_file_input_is_parsed_once_before_shuffle(spark, tmp_path):
    for part in range(spark.sparkContext.defaultParallelism):
        write_parquet_file(
            tmp_path / f"product_pages.parquet/{part}.parquet", PRODUCT_PAGES, [(part,)]
        )
    downstream, upstream = get_query_plan(
        review_text_extract(spark, str(tmp_path))
    ).split("ArrowEvalPython")
    assert downstream.count("Exchange") == 1 and "Exchange" not in upstream


def test_detail_load_does_not_shuffle_html(as_if_huge, tmp_path, monkeypatch):
    for part in range(as_if_huge.sparkContext.defaultParallelism):
        page = {"page_id": part, "asin": "P", "fetched_at": AS_OF, "html": "<p>"}
        write_parquet_file(
            tmp_path / f"product_pages.parquet/{part}.parquet", PRODUCT_PAGES, [page]
        )
    write_parquet_file(
        tmp_path / "products.parquet", PRODUCTS, [{"asin": "P", "has_details": False}]
    )
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(detail_load, "materialize", capture_plan_and_materialize)
    assert detail_load.product_details_load(as_if_huge, str(tmp_path)).count() == 1
    (parse_plan,) = [plan for plan in plans if "html" in plan]
    exchange_inputs = re.findall(r"\) \w*Exchange\s*Input.*", parse_plan)
    assert exchange_inputs and "html" not in "".join(exchange_inputs)


def test_backfill_filters_ranks_by_same_day_price_without_shuffle_join(
    as_if_huge, tmp_path
):
    rows = [
        {"id": day, "asin": "P", "scraped_at": datetime(2026, 3, day)}
        for day in range(1, 30)
    ]
    source = write_tables(
        tmp_path,
        product_rank_history=[row | {"has_price_this_date": False} for row in rows],
        product_details=[rows[4] | {"price": Decimal(5)}, rows[5]],
    )
    warehouse = open_warehouse(as_if_huge, source, None, RANK_HISTORY)
    candidates_df = core_load.find_backfill_candidates(
        warehouse, read_table(as_if_huge, source, PRODUCT_DETAILS)
    )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", get_query_plan(candidates_df)
    )
    assert [row.id for row in candidates_df.collect()] == [5]


def test_scan_prunes_unused_nested_review_fields(spark, awkward):
    schema_match = re.search(
        "ReadSchema: (.*)",
        get_query_plan(review_dates_parse(spark, awkward), "formatted"),
    )
    assert (
        schema_match[1] == "struct<scrape_id:bigint,reviews:array<struct<date:string>>>"
    )


def test_filters_are_pushed_down_and_review_text_is_pruned(spark, awkward):
    plan = get_query_plan(opinions.review_rating_trend(spark, awkward), "formatted")
    assert "IsNotNull(review_date)" in plan and "review_text" not in plan


def test_top_n_per_key_limit_is_applied_before_shuffle(spark, awkward):
    plan = get_query_plan(dashboards.monthly_top_performers(spark, awkward))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_product_master_is_broadcast_only_when_small(spark, as_if_huge, awkward):
    assert "SortMergeJoin" not in get_query_plan(
        views.product_rank_timeseries(spark, awkward)
    )
    salted_plan = get_query_plan(views.product_rank_timeseries(as_if_huge, awkward))
    assert re.search(r"SortMergeJoin \[asin#\d+, _lane", salted_plan)


def test_global_aggregates_avoid_cross_join(spark, awkward):
    for job in (charts.price_histogram_by_category, sketches.approx_most_reviewed):
        assert not re.search(
            "Cartesian|NestedLoop", get_query_plan(job(spark, awkward))
        )


def test_charts_avoid_join_fanout_between_ranks_and_details(spark, tmp_path):
    size = 30_000
    base_row = {"asin": "P", "category": "c", "scraped_at": datetime(2026, 3, 1)}
    source = write_tables(
        tmp_path,
        products=[base_row],
        product_rank_history=[
            base_row | {"id": n, "price_on_date": Decimal(n % 2)} for n in range(size)
        ],
        product_details=[
            base_row | {"id": n, "brand": f"brand {n}"} for n in range(size)
        ],
    )
    latest_df = charts.get_weighted_latest_ranks(
        *read_tables(spark, source, *charts.VIEW_TABLES)
    )
    assert latest_df.count() == size
    histogram_df = charts.price_histogram_by_brand(spark, source)
    assert histogram_df.groupBy().sum("row_count").first()[0] == size**2
