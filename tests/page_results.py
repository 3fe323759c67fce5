"""Expected output of the HTML parsing jobs, computed row by row with `page_model`."""

from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal

from shelfpulse.settings import AS_OF, SITE_URL
from tests import page_model as model
from tests.support import read_stored_rows

Rows = Iterator[dict]


def list_items_extract(folder: str) -> Rows:
    for page in model.read_distinct_pages(folder, "list_pages"):
        for position, item in enumerate(model.list_items(page["html"]), 1):
            yield {"page_id": page["page_id"], "position": position} | item


def list_page_chain(folder: str) -> Rows:
    paths = {
        row["list_id"]: row["list_path"]
        for row in read_stored_rows(folder, "category_lists")
    }
    for (_, list_id), pages in _group_pages_by_run(folder).items():
        pages_by_url = {page["url"]: page for page in reversed(pages)}
        chain = []
        url = SITE_URL + paths.get(list_id, "/no such list")
        while url in pages_by_url and pages_by_url[url] not in chain:
            chain.append(pages_by_url[url])
            url = model.next_url(chain[-1]["html"])
        chain_end = (
            "complete" if url is None else "loop" if url in pages_by_url else "missing"
        )
        for page in pages:
            yield _select_fields(page, "page_id", "list_id", "started_at") | {
                "item_count": len(model.list_items(page["html"])),
                "next_url": model.next_url(page["html"]),
                "page_number": chain.index(page) + 1 if page in chain else None,
                "chain_end": chain_end if page in chain[-1:] else None,
            }


def all_categories_load(folder: str) -> Rows:
    for run, _ in _validate_runs(folder):
        yield run


def best_sellers_load(folder: str) -> Rows:
    for run, items in _validate_runs(folder):
        for rank, item in enumerate(items[: run["products_loaded"]], 1):
            yield {
                "list_id": run["list_id"],
                "scraped_at": run["started_at"],
                "rank_position": rank,
                "category": run["category"],
            } | _select_fields(item, "asin", "product_name", "product_url")


def product_page_records(folder: str) -> Rows:
    for page in _parse_product_pages(folder):
        yield _select_fields(
            page, "page_id", "asin", "url", "fetched_at"
        ) | model.product(page["html"])


def product_offer_extract(folder: str) -> Rows:
    for page in _parse_product_pages(folder):
        page_asin = model.extract_page_asin(page["html"])
        yield _select_fields(page, "page_id", "asin", price_text="price") | {
            "page_asin": page_asin,
            "asin_matches": (
                None if page_asin == model.NA else page_asin == page["asin"]
            ),
            "brand": page["brand"],
        }


def product_rating_extract(folder: str) -> Rows:
    for page in _parse_product_pages(folder):
        yield _select_fields(
            page,
            "page_id",
            "asin",
            rating_text="rating",
            total_reviews_text="total_reviews",
        )


def star_histogram_extract(folder: str) -> Rows:
    for page in _parse_product_pages(folder):
        yield _select_fields(page, "page_id", "asin") | page["star_histogram"]


def page_reviews_extract(folder: str) -> Rows:
    for review in _parse_page_reviews(folder):
        base_fields = _select_fields(
            review, "page_id", "review_id", "asin", "position", stars_text="stars"
        )
        yield base_fields | _select_fields(
            review, "verified_purchase", helpful_text="helpful_count"
        )


def review_text_extract(folder: str) -> Rows:
    for review in _parse_page_reviews(folder):
        yield _select_fields(
            review, "page_id", "review_id", "title", review_text="text"
        )


def review_origin_extract(folder: str) -> Rows:
    for review in _parse_page_reviews(folder):
        yield _select_fields(
            review, "page_id", "review_id", "location", date_text="date"
        )


def stream_page_ingest(folder: str) -> Rows:
    for page in _parse_product_pages(folder):
        if page["error_kind"] is None:
            base_fields = _select_fields(
                page, "page_id", "asin", "fetched_at", price_text="price"
            )
            yield base_fields | {"price": model.price(page["price"])}


def product_details_load(folder: str) -> Rows:
    pages = model.read_distinct_pages(folder, "product_pages")
    first_pages = {
        page["asin"]: page for page in reversed(pages) if page["fetched_at"] >= AS_OF
    }
    for product in read_stored_rows(folder, "products"):
        page, last_scraped_at = (
            first_pages.get(product["asin"]),
            product["last_details_scrape"],
        )
        if (
            not page
            or product["has_details"]
            and last_scraped_at
            and AS_OF - last_scraped_at <= timedelta(days=1)
        ):
            continue
        fields = model.product(page["html"])
        conditions = {
            "skipped": last_scraped_at
            and last_scraped_at.date() == page["fetched_at"].date(),
            "error": page["error_kind"] is not None,
            "invalid": {fields["price"], fields["rating"]} <= {"", model.NA},
        }
        outcome = next(filter(conditions.get, conditions), "valid")
        price = model.price(fields["price"]) if outcome == "valid" else None
        yield _select_fields(page, "asin", "page_id") | {
            "outcome": outcome,
            "price": price,
        }


def weekly_refresh(folder: str) -> Rows:
    latest_dates = defaultdict(lambda: date.min)
    for rank in read_stored_rows(folder, "product_rank_history"):
        latest_dates[rank["asin"]] = max(
            latest_dates[rank["asin"]], rank["scraped_at"].date()
        )
    page_prices = {
        (page["asin"], page["fetched_at"].date()): page["price"]
        for page in reversed(list(stream_page_ingest(folder)))
        if page["price"] is not None
    }
    visits = defaultdict(list)
    for visit in read_stored_rows(folder, "product_details"):
        if visit["scraped_at"]:
            visits[visit["asin"], visit["scraped_at"].date()].append(visit)
    for item in best_sellers_load(folder):
        asin = item["asin"]
        day = item["scraped_at"].date()
        if day > latest_dates[asin]:
            latest_dates[asin] = day
            rank = {"asin": asin, "rank_date": day} | _select_fields(
                item, "category", "rank_position"
            )
            stored_price = _find_stored_price(visits[asin, day], item["scraped_at"])
            yield rank | {
                "price_on_date": (
                    page_prices.get((asin, day))
                    if stored_price is None
                    else stored_price
                )
            }


def _find_stored_price(visits: list[dict], listed_at: datetime) -> Decimal | None:
    visits = sorted(visits, key=lambda visit: (visit["scraped_at"], visit["id"]))
    earlier_prices = [
        visit["price"] for visit in visits if visit["scraped_at"] < listed_at
    ]
    later_prices = [
        visit["price"] for visit in visits if visit["scraped_at"] >= listed_at
    ]
    return next(
        (price for price in earlier_prices[-1:] + later_prices if price is not None),
        None,
    )


def _select_fields(row: dict, *names: str, **aliases: str) -> dict:
    return {name: row[name] for name in names} | {
        new: row[old] for new, old in aliases.items()
    }


def _group_pages_by_run(folder: str) -> dict[tuple, list[dict]]:
    runs = defaultdict(list)
    for page in model.read_distinct_pages(folder, "list_pages"):
        runs[page["started_at"], page["list_id"]].append(page)
    return dict(sorted(runs.items()))


def _validate_runs(folder: str) -> Iterator[tuple[dict, list[dict]]]:
    categories = {
        row["list_id"]: row["category"]
        for row in read_stored_rows(folder, "category_lists")
    }
    for (started_at, list_id), pages in _group_pages_by_run(folder).items():
        items = [item for page in pages for item in model.list_items(page["html"])]
        valid_items = [
            item
            for item in items
            if not {item["asin"], item["product_name"]} & {"", model.NA}
        ]
        failure_conditions = {
            "unknown_list": list_id not in categories,
            "failed": any(len(item["asin"]) > 20 for item in valid_items),
            "empty": not valid_items,
        }
        outcome = next(filter(failure_conditions.get, failure_conditions), "loaded")
        run = {
            "list_id": list_id,
            "started_at": started_at,
            "category": categories.get(list_id),
            "pages_processed": len(pages),
            "products_scraped": len(items),
            "products_valid": len(valid_items),
            "products_loaded": len(valid_items) if outcome == "loaded" else 0,
            "outcome": outcome,
        }
        yield run, valid_items


def _parse_product_pages(folder: str) -> Rows:
    for page in model.read_distinct_pages(folder, "product_pages"):
        if page["html"] is not None:
            yield page | model.product(page["html"])


def _parse_page_reviews(folder: str) -> Rows:
    for page in _parse_product_pages(folder):
        for position, review in enumerate(page["reviews"], 1):
            yield page | review | {"position": position}
