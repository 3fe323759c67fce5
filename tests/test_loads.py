"""What the loads leave in the warehouse, and that repeating or resuming them is safe."""

import json
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from shelfpulse.analytics.markets import MARKET_REPORT, category_market_report
from shelfpulse.analytics.views import product_snapshot_latest
from shelfpulse.plans import (
    core_load,
    detail_load,
    list_load,
    publish,
    queues,
    refresh,
    scrape_load,
)
from shelfpulse.settings import AS_OF, LOADED_AT
from shelfpulse.sources.schemas import (
    BEST_SELLERS,
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    REVIEWS,
    STORED_TABLES,
)
from shelfpulse.sources.tables import open_warehouse
from shelfpulse.sources.warehouse import Warehouse
from tests import page_results
from tests.support import (
    assert_same_rows,
    contents,
    records,
    run_concurrently,
    read_stored_rows,
    without_ids,
    write_tables,
)

LOAD_JOBS = [
    list_load.all_categories_load,
    list_load.best_sellers_load,
    core_load.list_batch_gate,
    core_load.rank_feed_dispositions,
    core_load.raw_to_core_load,
    core_load.core_rebuild_from_raw,
    core_load.product_master_upsert,
    core_load.product_status_refresh,
    core_load.rank_price_backfill,
    core_load.rank_history_repair,
    scrape_load.details_normalize,
    scrape_load.price_history_upsert,
    scrape_load.reviews_insert_new,
    scrape_load.reviews_overwrite_upsert,
    detail_load.details_retry_load,
    detail_load.details_backlog_load,
    detail_load.details_save_report,
    refresh.weekly_refresh,
]


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    """Gives a load's result and the warehouse after its first run, then after a second."""
    folder = tmp_path_factory.mktemp("loads")

    def twice(load):
        root = str(folder / load.__name__)
        result = records(load(spark, awkward, root))
        first = Warehouse(spark, shutil.copytree(root, f"{root}-first"))
        load(spark, awkward, root)
        return result, first, Warehouse(spark, root)

    runs = run_concurrently(
        {load: partial(twice, load) for load in reversed(LOAD_JOBS)}
    )
    return lambda load: runs[load].result()


@pytest.mark.parametrize("load", LOAD_JOBS, ids=lambda load: load.__name__)
def test_a_second_run_changes_nothing(loaded, load):
    _, first, second = loaded(load)
    names = [name for name in first.table_names() if not name.startswith("reports.")]
    assert contents(second, *names) == contents(first, *names)


@pytest.mark.parametrize("load", LOAD_JOBS, ids=lambda load: load.__name__)
def test_ids_stay_unique(loaded, load):
    warehouse = loaded(load)[2]
    for rows in contents(warehouse, *filter(warehouse.has, STORED_TABLES)):
        assert len({next(iter(row.values())) for row in rows} - {None}) == len(rows)


def test_the_core_load_equals_a_replay_of_the_feed_row_by_row(loaded, awkward):
    feed = [
        row | {"scraped_at": row["scraped_at"] or LOADED_AT}
        for row in sorted(
            read_stored_rows(awkward, "best_sellers"), key=lambda row: row["id"]
        )
    ]
    spoiled = {
        (r["category"], r["scraped_at"])
        for r in feed
        if not (r["asin"] and r["product_name"])
    }
    history = read_stored_rows(awkward, "product_rank_history")
    for row in feed:
        days = [
            rank["scraped_at"].date() for rank in history if rank["asin"] == row["asin"]
        ]
        if (row["category"], row["scraped_at"]) in spoiled:
            continue
        if all(day < row["scraped_at"].date() for day in days):
            history.append(
                {name: row.get(name) for name in history[0]}
                | {"has_price_this_date": False}
            )

    visits = [
        visit
        for visit in read_stored_rows(awkward, "product_details")
        if visit["scraped_at"]
    ]
    visits.sort(key=lambda visit: (visit["scraped_at"], visit["id"]))
    for rank in history:
        key = (rank["asin"], rank["scraped_at"].date())
        day = [
            visit
            for visit in visits
            if (visit["asin"], visit["scraped_at"].date()) == key
        ]
        earlier = sum(visit["scraped_at"] < rank["scraped_at"] for visit in day)
        prices = [
            v["price"] for v in day[max(earlier - 1, 0) :] if v["price"] is not None
        ]
        if prices and (
            not rank["has_price_this_date"] or rank["price_on_date"] is None
        ):
            rank.update(has_price_this_date=True, price_on_date=prices[0])

    _, warehouse, _ = loaded(core_load.raw_to_core_load)
    assert_same_rows(warehouse.read(RANK_HISTORY).drop("id"), without_ids(history))
    rejected = {
        row["id"] for row in feed if (row["category"], row["scraped_at"]) in spoiled
    }
    assert {
        row.id for row in warehouse.read(core_load.REJECTED_LIST_ROWS).collect()
    } == rejected


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (core_load.rank_price_backfill, RANK_HISTORY),
        (core_load.product_master_upsert, PRODUCTS),
        (scrape_load.price_history_upsert, PRICE_HISTORY),
    ],
    ids=["backfill", "products", "prices"],
)
def test_a_merge_writes_what_it_returns(loaded, load, table):
    result, warehouse, _ = loaded(load)
    written = warehouse.read(table)
    shared = [name for name in result[0] if name in written.columns]
    assert_same_rows(
        written.select(*shared),
        ({name: row[name] for name in shared} for row in result),
    )


def test_a_repair_removes_exactly_the_rows_it_returns(loaded, awkward):
    result, warehouse, _ = loaded(core_load.rank_history_repair)
    moved = {row["id"] for row in result}
    kept = [
        row
        for row in read_stored_rows(awkward, RANK_HISTORY.name)
        if row["id"] not in moved
    ]
    assert_same_rows(warehouse.read(RANK_HISTORY), kept)
    assert warehouse.read(core_load.SURPLUS_RANKS).count() == len(moved) > 0


def test_a_list_load_accounts_for_every_item_and_run(loaded, awkward):
    result, warehouse, _ = loaded(list_load.best_sellers_load)
    runs = list(page_results.all_categories_load(awkward))
    raw = records(warehouse.read(BEST_SELLERS).orderBy("id"))
    stored = read_stored_rows(awkward, BEST_SELLERS.name)
    assert_same_rows(raw[: len(stored)], stored)
    raw = raw[len(stored) :]
    assert [row["asin"] for row in raw] == [
        i["asin"] for i in page_results.best_sellers_load(awkward)
    ]
    assert_same_rows(warehouse.read(list_load.LIST_RUNS), runs)
    dropped = sum(run["products_scraped"] - run["products_valid"] for run in runs)
    assert warehouse.read(list_load.DROPPED_ITEMS).count() == dropped
    assert warehouse.read(list_load.REJECTED_RUNS).count() == sum(
        r["outcome"] != "loaded" for r in runs
    )
    assert {row["asin"] for row in result} <= {
        row.asin for row in warehouse.read(PRODUCTS).collect()
    }


def test_one_list_can_be_loaded_alone(spark, awkward):
    expected = [
        run for run in page_results.all_categories_load(awkward) if run["list_id"] == 2
    ]
    assert_same_rows(list_load.all_categories_load(spark, awkward, list_id=2), expected)


def test_overwritten_reviews_keep_their_ids_and_others_stay(loaded, awkward):
    result, warehouse, _ = loaded(scrape_load.reviews_overwrite_upsert)
    written = {(row["asin"], row["review_id"]): row for row in result}
    after = {
        (row["asin"], row["review_id"]): row for row in records(warehouse.read(REVIEWS))
    }
    assert {row["action"] for row in result} == {"inserted", "updated"}
    assert written.keys() <= after.keys()
    for row in read_stored_rows(awkward, "reviews"):
        key = (row["asin"], row["review_id"])
        assert after[key] == {
            name: written.get(key, row).get(name, row["id"]) for name in row
        }


def test_successes_leave_the_queue_and_failures_are_listed(spark, loaded, awkward):
    passes, warehouse, _ = loaded(detail_load.details_retry_load)
    successes = sum(row["success"] for row in passes)
    still_due = {
        row.asin for row in queues.details_due_queue(spark, warehouse).collect()
    }
    assert len(still_due) == max(row["queued"] for row in passes) - successes
    assert {
        row.asin for row in warehouse.read(detail_load.STILL_FAILING).collect()
    } <= still_due
    added = warehouse.read(PRODUCT_DETAILS).count() - len(
        read_stored_rows(awkward, "product_details")
    )
    assert added == successes


def test_appended_details_join_the_stored_ones(loaded, awkward):
    result, warehouse, _ = loaded(scrape_load.details_normalize)
    stored = read_stored_rows(awkward, PRODUCT_DETAILS.name)
    assert warehouse.read(PRODUCT_DETAILS).count() == len(stored) + len(result)


def test_the_save_report_agrees_with_the_rows_written(loaded, awkward):
    report, warehouse, _ = loaded(detail_load.details_save_report)
    for table, column in (
        (PRODUCT_DETAILS, "details_saved"),
        (REVIEWS, "reviews_added"),
    ):
        added = warehouse.read(table).count() - len(
            read_stored_rows(awkward, table.name)
        )
        assert added == sum(row[column] for row in report) > 0


def test_a_stopped_backlog_load_ends_like_an_unbroken_one(
    spark, loaded, awkward, tmp_path
):
    result, unbroken, _ = loaded(detail_load.details_backlog_load)
    part = detail_load.details_backlog_load(
        spark, awkward, str(tmp_path), parts=3, stop_after=2
    )
    assert 0 < part.count() < len(result)
    assert_same_rows(
        detail_load.details_backlog_load(spark, awkward, str(tmp_path), 1), result
    )
    resumed = Warehouse(spark, tmp_path)
    for table in scrape_load.SCRAPE_TABLES:
        assert_same_rows(
            resumed.read(table).drop("id"), records(unbroken.read(table).drop("id"))
        )
    runs = resumed.read(detail_load.BACKLOG_RUNS).select("run", "outcome")
    assert dict(runs.collect()) == {1: "interrupted", 2: "completed"}


def test_a_refresh_restarted_after_its_list_step_ends_the_same(
    spark, loaded, awkward, tmp_path
):
    result, unbroken, _ = loaded(refresh.weekly_refresh)
    refresh.refresh_lists(
        open_warehouse(spark, awkward, str(tmp_path), *STORED_TABLES), awkward
    )
    assert_same_rows(refresh.weekly_refresh(spark, awkward, str(tmp_path)), result)
    restarted = Warehouse(spark, tmp_path)
    assert contents(restarted, *STORED_TABLES) == contents(unbroken, *STORED_TABLES)


def test_published_views_are_readable_by_name_and_replaced(
    spark, awkward, empty, tmp_path
):
    counts = dict(
        publish.analytics_views_publish(spark, awkward, str(tmp_path)).collect()
    )
    assert spark.sql("SELECT * FROM times_in_top").count() == counts["times_in_top"] > 0
    publish.analytics_views_publish(spark, empty, str(tmp_path))
    assert Warehouse(spark, tmp_path).read("analytics.times_in_top").isEmpty()


def test_the_exploration_report_writes_and_shows_every_table(
    spark, awkward, tmp_path, capsys
):
    publish.exploration_report(spark, awkward, str(tmp_path))
    names = Warehouse(spark, tmp_path).table_names()
    printed = capsys.readouterr().out
    assert len(names) == 13 and all(
        name.removeprefix("exploration.") in printed for name in names
    )
    assert list(tmp_path.glob("exploration/price_histogram_by_brand/part=audio-*"))


def test_the_market_report_is_returned_without_opening_every_category(
    spark, awkward, tmp_path
):
    report = category_market_report(spark, awkward, str(tmp_path))
    assert not any("part=" in file for file in report.inputFiles())
    assert_same_rows(Warehouse(spark, tmp_path).read(MARKET_REPORT), records(report))
    folders = list(tmp_path.glob("analytics/category_market_report/part=*"))
    assert len(folders) == report.count() > 1


class TestDetailLoad:
    FETCHED = AS_OF + timedelta(hours=1)
    LONG_AGO = datetime(2026, 1, 1)
    PAGE = """<span class="a-price-whole">19.</span><span class="a-price-fraction">99</span>
        <a id="bylineInfo">Visit the Acme Store</a><ul id="histogramTable"><li><a>80%</a></li></ul>
        <li id="R1" data-hook="review"><span data-hook="review-date">on May 4, 2025</span></li>
        <li id="R2" data-hook="review"><span data-hook="review-date">on May 40, 2025</span></li>"""

    @pytest.fixture
    def source(self, spark, tmp_path):
        fetches = {
            "A-good": {"html": self.PAGE},
            "B-blocked": {"html": "<p>Are you a robot?"},
            "C-offline": {"error_kind": "timeout", "error_message": "no answer"},
            "D-done": {"html": self.PAGE},
        }
        unvisited = {
            "has_details": False,
            "has_price_history": False,
            "updated_at": self.LONG_AGO,
        }
        return write_tables(
            tmp_path / "source",
            products=[
                unvisited
                | {
                    "asin": asin,
                    "last_details_scrape": AS_OF if asin == "D-done" else None,
                }
                for asin in fetches
            ],
            product_pages=[
                {"page_id": number, "asin": asin, "fetched_at": self.FETCHED} | fetch
                for number, (asin, fetch) in enumerate(fetches.items())
            ],
            product_rank_history=[
                {
                    "id": number,
                    "asin": asin,
                    "has_price_this_date": False,
                    "scraped_at": AS_OF,
                }
                for number, asin in enumerate(fetches)
            ],
        )

    def test_only_the_valid_page_is_saved_everywhere(self, spark, source, tmp_path):
        detail_load.product_details_load(spark, source, str(tmp_path))
        warehouse = Warehouse(spark, tmp_path)

        def column(table: str, name: str, key: str = "asin") -> dict:
            return dict(warehouse.read(table).select(key, name).dropna().collect())

        price = {"A-good": Decimal("19.99")}
        assert column("raw.product_details", "price") == price
        assert column("raw.price_history", "price") == price
        assert column("core.product_rank_history", "price_on_date") == price
        assert column("core.products", "last_price_scrape") == {"A-good": self.FETCHED}
        assert column("core.products", "updated_at")["B-blocked"] == self.LONG_AGO
        assert column("raw.reviews", "review_id") == {"A-good": "R1"}
        assert column("quarantine.reviews", "reason", "review_id") == {
            "R2": "impossible_date"
        }
        shares = json.loads(
            column("raw.product_details", "rating_distribution")["A-good"]
        )
        assert shares == {f"{stars}_star": "0%" for stars in range(1, 5)} | {
            "5_star": "80%"
        }
        assert column("reports.detail_attempts", "status") == {
            "A-good": "success",
            "B-blocked": "server_error",
            "C-offline": "network_error",
            "D-done": "skipped",
        }
        saves = warehouse.read("reports.detail_attempts").where(
            "details_saved AND price_saved"
        )
        assert dict(saves.select("asin", "reviews_added").collect()) == {"A-good": 1}
        statuses = ("success", "server_error", "network_error", "skipped")
        counts = column("reports.detail_status_counts", "attempts", "status")
        assert counts == dict.fromkeys(statuses, 1)
        brands = (
            product_snapshot_latest(spark, str(tmp_path))
            .select("asin", "brand")
            .dropna()
        )
        assert dict(brands.collect()) == {"A-good": "Acme"}

    @pytest.mark.parametrize(
        ("choice", "asin"), [({"limit": 1}, "A-good"), ({"asin": "D-done"}, "D-done")]
    )
    def test_a_limit_or_one_product_can_be_chosen(self, spark, source, choice, asin):
        outcomes = detail_load.product_details_load(spark, source, **choice).select(
            "asin", "outcome"
        )
        assert dict(outcomes.collect()) == {asin: "valid"}
