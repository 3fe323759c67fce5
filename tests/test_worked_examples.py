"""Tests on small synthetic tables with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal as Price
from functools import partial

import pytest
from pytest import approx

from shelfpulse.analytics import (
    charts,
    complaints,
    dashboards,
    markets,
    opinions,
    pricing,
    sketches,
    spellings,
    views,
)
from shelfpulse.plans import core_load, detail_load
from shelfpulse.quality import anomalies, reconciliation
from shelfpulse.settings import AS_OF
from shelfpulse.sources.warehouse import Warehouse
from shelfpulse.streaming.scrapes import stream_page_ingest
from tests.support import values, write_tables


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 1, day, hour)


def on(day: int) -> date:
    return date(2026, 1, day)


def rows(columns: str, *records: tuple, **defaults) -> list[dict]:
    """Build rows with the space-separated `columns`, shared `defaults` and ids starting at 1."""
    return [
        {"id": row_id} | defaults | dict(zip(columns.split(), record))
        for row_id, record in enumerate(records, 1)
    ]


def products(*asins: str) -> list[dict]:
    records = [(asin, f"Lamp {asin}, red") for asin in asins]
    return rows("asin product_name", *records, category="c", has_details=False)


@pytest.fixture
def tables(spark, tmp_path):
    return partial(write_tables, tmp_path / "source")


@pytest.fixture
def output(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "output")


@pytest.fixture
def shop(tables) -> str:
    """Write source tables that cover timestamp ties and unmatched join keys.

    A has two rank rows and two detail rows tied on the latest timestamp, B has no detail rows,
    and X is missing from the products table.
    """
    return tables(
        products=products("A", "B", "C"),
        product_rank_history=rows(
            "asin rank_position price_on_date scraped_at",
            ("A", 1, 10, at(1)),
            ("A", 4, None, at(2)),
            ("A", 11, None, at(2)),
            ("B", 2, None, at(1)),
            ("C", 10, 30, at(1)),
            ("X", 50, None, at(1)),
            category="c",
        ),
        product_details=rows(
            "asin brand scraped_at",
            ("A", "Old", at(1)),
            ("A", "ACME", at(2)),
            ("A", "Acme", at(2)),
            ("C", "Bolt", at(1)),
        ),
        price_history=rows(
            "asin price_date price", ("A", on(1), 8), ("B", on(1), 0), ("C", on(1), 32)
        ),
        reviews=rows(
            "asin review_id country",
            ("A", "r1", "España"),
            ("A", "r2", None),
            ("B", "r1", "Japan"),
            ("B", "r3", "SPAIN"),
            ("B", "r4", "Japan"),
        ),
    )


def test_views_fan_out_on_multiple_detail_rows_and_ties(as_if_huge, shop):
    assert values(views.product_snapshot(as_if_huge, shop), "product_name brand") == [
        ("Lamp A", "ACME"),
        ("Lamp A", "Acme"),
        ("Lamp A", "Old"),
        ("Lamp B", None),
        ("Lamp C", "Bolt"),
    ]
    assert values(
        views.latest_product_rank(as_if_huge, shop), "asin rank_position brand"
    ) == [
        *(("A", rank, brand) for rank in (11, 4) for brand in ("ACME", "Acme", "Old")),
        ("C", 10, "Bolt"),
    ]
    top_products = values(
        views.times_in_top(as_if_huge, shop), "asin times_top_10 brand"
    )
    assert top_products == [("A", 2, "ACME"), ("A", 2, "Acme"), ("C", 1, "Bolt")]
    assert values(views.top_ranked_products_reviews(as_if_huge, shop)) == [
        *[("A", "España", "Lamp A", "c")] * 2,
        *[("A", None, "Lamp A", "c")] * 2,
        (None, None, "Lamp C", "c"),
    ]


def test_top_rank_threshold_is_configurable(spark, shop):
    assert (
        values(views.times_in_top(spark, shop, top_rank=3), "asin times_top_3")
        == [("A", 1)] * 2
    )


def test_dashboards_use_first_daily_rank_and_latest_brand(spark, shop):
    daily_df = dashboards.dashboard_brand_daily(spark, shop)
    assert values(daily_df, "brand rank_date products avg_rank avg_price") == [
        ("Acme", on(1), 1, 1, 10),
        ("Acme", on(2), 1, 4, None),
        ("Bolt", on(1), 1, 10, 30),
        (None, on(1), 2, 26, None),
    ]
    top_products = values(
        dashboards.monthly_top_performers(spark, shop), "position asin days_top_10"
    )
    assert top_products == [(1, "A", 2), (2, "B", 1), (3, "C", 1), (4, "X", 0)]
    strength = values(
        dashboards.brand_strength(spark, shop), "brand top_ten_share avg_volatility"
    )
    assert strength == [("Acme", 2 / 3, 1.5), ("Bolt", 1 / 3, 0)]
    revenue_df = dashboards.revenue_dashboard(
        spark, shop, leader_daily_units=100, rank_decay=1
    )
    assert values(
        revenue_df, "brand rank_date estimated_units estimated_revenue revenue_share"
    ) == [
        ("Acme", on(1), 100, 1000, approx(10 / 13)),
        ("Acme", on(2), 25, 200, 1),
        ("Bolt", on(1), 10, 300, approx(3 / 13)),
        (None, on(1), 52, None, None),
    ]


def test_market_report_normalizes_spellings_and_deduplicates_reviews(spark, shop):
    report = values(markets.category_market_report(spark, shop))
    assert report == [("c", 4, 1.5 / 4, 20, 4, "Acme", approx(5 / 9), "Spain", 1)]


def test_reach_sketches_are_persisted_in_mergeable_form(spark, shop, output):
    sketches.approx_category_reach(spark, shop, output.root)
    sketches_df = output.read(sketches.REACH_SKETCHES)
    assert values(
        sketches_df.selectExpr("observations", "hll_sketch_estimate(sketch)")
    ) == [(6, 4)]


def test_price_outliers_are_persisted(spark, tables, output):
    prices = list(zip("ABCDE", (10, 11, 12, 13, 900)))
    source = tables(
        products=products(*"ABCDE"),
        product_rank_history=rows(
            "asin price_on_date", *prices, category="c", scraped_at=at(1)
        ),
        product_details=rows("asin price", *prices),
    )
    charts.price_boxplot(spark, source, output.root)
    (outlier,) = values(output.read(charts.PRICE_OUTLIERS))
    assert "c" in outlier and 900 in outlier


def test_stale_category_has_open_ended_crawl_gap(spark, tables):
    crawls = [("stopped", at(day)) for day in (1, 2, 3, 4, 5)]
    crawls += [("weekly", at(day)) for day in (2, 9, 16, 30)]
    source = tables(product_rank_history=rows("category scraped_at", *crawls))
    assert values(anomalies.crawl_gap_report(spark, source)) == [
        ("stopped", on(5), None, 25, 1, 24),
        ("weekly", on(16), on(30), 14, 7, 1),
    ]
    earlier_report_df = anomalies.crawl_gap_report(spark, source, as_of=on(10))
    assert values(earlier_report_df) == [("stopped", on(5), None, 5, 1, 4)]


def test_100x_price_is_flagged_as_anomaly_without_creating_discount(spark, tables):
    prices = [("new", on(1), Price("19.99")), ("new", on(2), 1999)]
    prices += [
        ("offer", on(day), price)
        for day, price in enumerate((20, 15, 16, 20, 20, 20), 1)
    ]
    source = tables(price_history=rows("asin price_date price", *prices))
    flagged = values(anomalies.price_anomaly_audit(spark, source))
    assert flagged == [("new", on(2), 1999, 19.99, Price("19.99"))]
    episodes = values(pricing.discount_episodes(spark, source))
    assert episodes == [("offer", on(2), on(3), 2, 15, 25, False)]


def test_ratings_gained_per_day(spark, tables):
    counts = [("A", 100, at(1)), ("A", 130, at(4)), ("A", 170, at(8))]
    source = tables(
        products=products("A"),
        product_details=rows("asin total_reviews scraped_at", *counts),
    )
    assert values(opinions.rating_velocity(spark, source), "asin ratings_per_day") == [
        ("A", 10)
    ]


def test_sales_curve_uses_latest_report_per_day(spark, tables):
    ranks = [("A", 1), ("B", 2), ("C", 4), ("D", 5)]
    reports = [("A", 7), ("A", 80), ("B", 40), ("C", 20), ("D", -1)]
    source = tables(
        product_rank_history=rows(
            "asin rank_position", *ranks, category="c", scraped_at=at(1)
        ),
        product_sales=rows("asin units_sold", *reports, sale_date=on(1)),
    )
    curve = values(markets.rank_sales_curve(spark, source))
    assert curve == [("c", 3, approx(80), approx(1), approx(1))]


def test_canonicalizes_brand_names(spark, tables):
    brands = [
        "VORLUM",
        "\u200eVorlum\xa0",
        "Straße",
        "STRASSE",
        "Cafe\u0301",
        "Cafe",
        "n/a",
        None,
    ]
    source = tables(product_details=rows("brand asin", *zip(brands, "ABCCDEFG")))
    assert set(values(spellings.brand_name_canonical(spark, source))) == {
        ("VORLUM", "Vorlum", 1, 2),
        ("\u200eVorlum\xa0", "Vorlum", 1, 2),
        ("Straße", "Straße", 1, 1),
        ("STRASSE", "Straße", 1, 1),
        ("Cafe\u0301", "Caf\xe9", 1, 1),
        ("Cafe", "Cafe", 1, 1),
        ("n/a", None, 1, None),
    }


def test_canonicalizes_country_names(spark, tables):
    countries = [
        "the United  States",
        "ESTADOS UNIDOS",
        "TÜRKİYE",
        "Perú",
        "The Peru",
        "N/A",
        None,
    ]
    source = tables(reviews=rows("country", *zip(countries)))
    assert set(values(spellings.country_name_canonical(spark, source))) == {
        ("the United  States", "United States", True, 1, 2),
        ("ESTADOS UNIDOS", "United States", True, 1, 2),
        ("TÜRKİYE", "Türkiye", True, 1, 1),
        ("Perú", "peru", False, 1, 2),
        ("The Peru", "peru", False, 1, 2),
        ("N/A", None, False, 1, None),
    }
    known_df = spellings.country_name_canonical(
        spark, source, countries=["Peru"]
    ).where("is_known")
    assert values(known_df, "canonical_country") == [("Peru",)] * 2


def test_complaint_ngrams_do_not_span_title_and_text(spark, tables):
    reviews = [
        ("r1", 1, "Broke", "fast, BROKE fast"),
        ("r1", 1, "a copy", "a copy"),
        ("r2", 2, None, "broke... fast"),
        ("r3", 5, "Fast", None),
        ("r4", 3, "broke", "broke"),
    ]
    source = tables(
        products=products("A"),
        reviews=rows("review_id rating title review_text", *reviews, asin="A"),
    )
    assert values(complaints.review_complaint_terms(spark, source, min_reviews=2)) == [
        ("c", 1, "broke", 2, 0, 2.25),
        ("c", 2, "broke fast", 2, 0, 2.25),
        ("c", 3, "fast", 2, 1, 1.125),
    ]


def test_reconciliation_matches_rank_price_to_any_same_day_price(spark, tables):
    details = [
        ("fine", 5, at(1, 9)),
        ("fine", 6, at(1)),
        ("odd", 5, at(1)),
        ("lone", 0, at(1)),
    ]
    ranks = [("fine", 5), ("odd", 7), ("lone", None), ("lone", 3), ("bare", None)]
    source = tables(
        product_details=rows("asin price scraped_at", *details),
        price_history=rows(
            "asin price", ("fine", 6), ("odd", 6), ("lone", 3), price_date=on(1)
        ),
        product_rank_history=rows("asin price_on_date", *ranks, scraped_at=at(1)),
    )
    assert values(reconciliation.price_reconciliation(spark, source)) == [
        ("lone", on(1), "detail_missing", None, 3, None),
        ("lone", on(1), "rank_missing", None, 3, None),
        ("odd", on(1), "history_differs", 5, 6, 7),
        ("odd", on(1), "rank_differs", 5, 6, 7),
    ]


def test_scraped_details_prices_and_reviews_load_independently(spark, tables, output):
    scrapes = [
        (1, at(1), "N/A", "77", [{"review_id": "r1"}]),
        (2, at(1), "9.50", "77", [{"review_id": "r1"}]),
        (3, at(1), "1.00", "4.0", [{"review_id": "r2"}]),
        (4, at(2), "ask us", "4.0", []),
    ]
    source = tables(
        products=products("A"),
        scraped_products=rows(
            "scrape_id scraped_at price rating reviews", *scrapes, asin="A"
        ),
    )
    assert values(detail_load.details_save_report(spark, source, output.root)) == [
        (1, "A", "no_data", False, False, 1),
        (2, "A", "success", False, True, 0),
        (3, "A", "skipped", False, False, 0),
        (4, "A", "success", True, False, 0),
    ]
    assert values(output.read("raw.price_history"), "price_date price") == [
        (on(1), Price("9.5"))
    ]
    assert values(output.read("raw.product_details"), "scraped_at price") == [
        (at(2), None)
    ]
    quarantined = values(
        output.read("quarantine.product_details"), "scrape_id rating reason"
    )
    assert quarantined == [(1, "77", "rating_overflow"), (2, "77", "rating_overflow")]
    timestamps = values(
        output.read("core.products"), "last_details_scrape last_price_scrape"
    )
    assert timestamps == [(at(2), at(1))]


def test_details_load_includes_only_products_in_latest_list(spark, tables, output):
    defaults = {"scraped_at": AS_OF, "price": "3", "reviews": [{"review_id": "r"}]}
    source = tables(
        products=products("A", "B"),
        best_sellers=rows("asin scraped_at", ("B", at(1)), ("A", at(2))),
        scraped_products=rows("scrape_id asin", (1, "A"), (2, "B"), **defaults),
    )
    detail_load.latest_list_details_load(spark, source, output.root)
    for table in ("raw.product_details", "raw.price_history"):
        assert values(output.read(table), "asin price") == [("A", 3)]
    assert values(output.read("raw.reviews"), "asin review_id") == [("A", "r")]
    assert values(output.read("core.products"), "asin has_details") == [
        ("A", True),
        ("B", False),
    ]


def test_valid_batches_are_accepted_and_rebuilt_with_prices(spark, tables, output):
    listings = [
        ("A", "Lamp", at(1)),
        ("B", "Desk", at(1)),
        ("A", "Lamp", at(2)),
        ("B", "", at(2)),
    ]
    details = [
        ("A", 1, at(1, 8)),
        ("A", 2, at(1, 9)),
        ("A", 3, at(1, 20)),
        ("B", 4, at(1, 20)),
    ]
    source = tables(
        best_sellers=rows("asin product_name scraped_at", *listings, category="c"),
        product_details=rows("asin price scraped_at", *details),
    )
    core_load.list_batch_gate(spark, source, output.root)
    assert values(output.read(core_load.ACCEPTED_LIST_ROWS), "id") == [(1,), (2,)]
    core_load.core_rebuild_from_raw(spark, source, output.root)
    ranks_df = output.read("core.product_rank_history")
    assert values(ranks_df, "asin price_on_date") == [("A", 2), ("B", 4)]


def test_failed_fetches_are_quarantined_without_duplicates(spark, tables, output):
    fetches = [
        (1, None, "<p>"),
        (2, "timeout", None),
        (2, "timeout", None),
        (3, None, None),
    ]
    source = tables(
        product_pages=rows("page_id error_kind html", *fetches, fetched_at=at(1))
    )
    stream_page_ingest(spark, source, output.root, batches=1)
    quarantined = values(output.read("quarantine.failed_fetches"), "page_id error_kind")
    assert quarantined == [(2, "timeout"), (3, None)]
