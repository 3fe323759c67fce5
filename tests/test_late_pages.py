"""A list run ends in the same tables however its pages are delivered. The pages are made up."""

from datetime import datetime
from functools import partial

import pytest

from shelfpulse.plans.list_load import LIST_RUNS, all_categories_load, best_sellers_load
from shelfpulse.plans.refresh import weekly_refresh
from shelfpulse.sources.schemas import BEST_SELLERS, RANK_HISTORY
from shelfpulse.sources.warehouse import Warehouse
from tests.awkward import NAME_CLASS
from tests.support import run_concurrently, values, write_tables

ITEMS_BY_PAGE = {1: ["A", "B"], 2: ["C", "A", "D"], 3: ["a key that is far too long"]}
CASES = [
    (all_categories_load, "1 2"),
    (all_categories_load, "1 12"),
    (best_sellers_load, "1 2"),
    (best_sellers_load, "1 12"),
    (best_sellers_load, "2 1"),
    (weekly_refresh, "1 2"),
    (weekly_refresh, "1 12"),
]
INVALID_LATE_PAGE_CASE = (best_sellers_load, "12 3")


def page(number: int) -> dict:
    item = '<div id="gridItemRoot"><div data-asin="{}"></div><div class="{}">Lamp</div></div>'
    html = "".join(item.format(asin, NAME_CLASS) for asin in ITEMS_BY_PAGE[number])
    return {
        "page_id": number,
        "list_id": 1,
        "started_at": datetime(2026, 4, 1),
        "html": html,
    }


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Gives the warehouse after a load has had each group of page numbers in turn."""
    base = tmp_path_factory.mktemp("deliveries")

    def run(load, deliveries: str) -> Warehouse:
        folder = base / f"{load.__name__} {deliveries}"
        for numbers in deliveries.split():
            pages = [page(int(number)) for number in numbers]
            source = write_tables(
                folder / numbers, category_lists=[(1, "lamps")], list_pages=pages
            )
            load(spark, source, str(folder / "output"))
        return Warehouse(spark, folder / "output")

    runs = run_concurrently(
        {
            case: partial(run, *case)
            for case in [INVALID_LATE_PAGE_CASE, *reversed(CASES)]
        }
    )
    return lambda *case: runs[case].result()


@pytest.mark.parametrize("load, deliveries", CASES)
def test_a_run_that_gains_a_page_is_ranked_again_as_a_whole(
    delivered, load, deliveries
):
    warehouse = delivered(load, deliveries)
    listed = [("A", 1), ("A", 4), ("B", 2), ("C", 3), ("D", 5)]
    assert values(warehouse.read(BEST_SELLERS), "asin rank_position") == listed
    assert values(warehouse.read(LIST_RUNS), "pages_processed products_loaded") == [
        (2, 5)
    ]
    ranked = (
        [] if load is all_categories_load else [("A", 1), ("B", 2), ("C", 3), ("D", 5)]
    )
    assert values(warehouse.read(RANK_HISTORY), "asin rank_position") == ranked


def test_a_late_page_that_spoils_a_run_takes_its_rows_back(delivered):
    warehouse = delivered(*INVALID_LATE_PAGE_CASE)
    assert values(warehouse.read(LIST_RUNS), "products_loaded outcome") == [
        (0, "failed")
    ]
    assert (
        warehouse.read(BEST_SELLERS).isEmpty()
        and warehouse.read(RANK_HISTORY).isEmpty()
    )
