"""Load details, prices and reviews from scraped product pages, separately or together."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.numbers import parse_price
from shelfpulse.functions.status import is_valid
from shelfpulse.operators.joins import prefilter_by_keys
from shelfpulse.plans.changes import (
    append_new,
    read_matching_months,
    upsert,
    with_new_ids,
)
from shelfpulse.plans.core_load import get_backfilled_ranks
from shelfpulse.rules.details import (
    SAVE_FLAGS,
    HAS_DATA_TO_SAVE,
    get_overflow_rows,
    typed_details,
    with_save_flags,
)
from shelfpulse.rules.prices import PRICE_COLUMNS, get_price_changes, price_offers
from shelfpulse.rules.products import update_scrape_status
from shelfpulse.rules.reviews import (
    REVIEW_ORDER_COLUMNS,
    REVIEW_COLUMNS,
    REVIEW_KEY,
    get_latest_reviews,
    new_reviews,
    get_rejected_reviews,
    review_offers,
)
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    REVIEWS,
    SCRAPED_PRODUCTS,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_checked
from shelfpulse.sources.warehouse import Warehouse, Write

SAVED_SCRAPES = Table(
    "reports",
    "saved_visits",
    "scrape_id bigint, asin string, scraped_at timestamp_ntz, brand string",
    monthly_by="scraped_at",
)
OVERFLOWING_DETAILS = Table("quarantine", "product_details")
REJECTED_REVIEWS = Table("quarantine", "reviews")

# The stored tables that `plan_scrape_saves` builds writes for.
SCRAPE_TABLES = (PRODUCTS, PRODUCT_DETAILS, PRICE_HISTORY, REVIEWS)

# Page ids and scrape ids come from separate sequences, so an id alone is not a unique key.
_SCRAPE_KEY = ["scrape_id", "asin", "scraped_at"]

_ACTION = "nvl2(stored_id, 'updated', 'inserted')"


class SavePlan(NamedTuple):
    """The pending `writes` for a batch of scrapes and their `outcomes` per scrape_id."""

    writes: list[Write]
    outcomes: DataFrame


def details_normalize(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append the valid scrapes as typed detail rows and return those rows.

    Scrapes with a numeric overflow are quarantined instead.
    """
    warehouse = open_warehouse(spark, source, output_dir, PRODUCT_DETAILS)
    valid = read_checked(spark, source, SCRAPED_PRODUCTS).where(is_valid())
    typed = typed_details(valid).dropDuplicates(["scrape_id"])
    typed = with_new_ids(warehouse, PRODUCT_DETAILS, typed, "scrape_id")
    accepted = typed.where("reason IS NULL").withColumn("details_saved", lit(True))
    warehouse.commit(
        *_build_detail_writes(warehouse, accepted, get_overflow_rows(typed))
    )
    return accepted.select(
        "scrape_id",
        "asin",
        "brand",
        "price",
        "avg_rating",
        "total_reviews",
        "scraped_at",
    )


def price_history_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scraped prices and return the full price history with each row's action."""
    warehouse = open_warehouse(spark, source, output_dir, PRICE_HISTORY)
    incoming_prices = materialize(
        price_offers(read_checked(spark, source, SCRAPED_PRODUCTS))
    )
    changes, write = build_price_write(warehouse, incoming_prices)
    warehouse.commit(write)
    actions = changes.select("id", *named_exprs(action=_ACTION))
    history = warehouse.read(PRICE_HISTORY).join(actions, "id", "left")
    return history.select(
        *PRICE_COLUMNS, *named_exprs(action="nvl(action, 'unchanged')")
    )


def review_rejects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine scraped reviews that fail validation and return them with the reason."""
    warehouse = open_warehouse(spark, source, output_dir)
    incoming_reviews = review_offers(read_checked(spark, source, SCRAPED_PRODUCTS))
    rejected = materialize(get_rejected_reviews(incoming_reviews))
    warehouse.commit(_quarantine_reviews(warehouse, rejected))
    return rejected.select(*REVIEW_ORDER_COLUMNS, *REVIEW_KEY, "reason")


def reviews_insert_new(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append and return the first scraped version of each review that is not stored yet."""
    warehouse = open_warehouse(spark, source, output_dir, REVIEWS)
    incoming_reviews = materialize(
        review_offers(read_checked(spark, source, SCRAPED_PRODUCTS))
    )
    inserted, writes = build_review_writes(warehouse, incoming_reviews)
    warehouse.commit(*writes)
    return inserted.select(*REVIEW_COLUMNS)


def reviews_overwrite_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each scraped review to pick up edits and new votes.

    Returns the reviews written and whether each was `inserted` or `updated`. Files containing
    an updated review are rewritten; `reviews_insert_new` only appends.
    """
    warehouse = open_warehouse(spark, source, output_dir, REVIEWS)
    incoming_reviews = materialize(
        review_offers(read_checked(spark, source, SCRAPED_PRODUCTS))
    )
    stored = prefilter_by_keys(warehouse.read(REVIEWS), incoming_reviews, REVIEW_KEY)
    stored_ids = stored.groupBy(*REVIEW_KEY).agg(*named_exprs(stored_id="min(id)"))
    latest = get_latest_reviews(incoming_reviews).join(stored_ids, REVIEW_KEY, "left")
    upserted = _assign_missing_ids(warehouse, REVIEWS, latest)
    warehouse.commit(
        upsert(warehouse, REVIEWS, upserted, ["id"]),
        _quarantine_reviews(warehouse, get_rejected_reviews(incoming_reviews)),
    )
    return upserted.select(*REVIEW_COLUMNS, *named_exprs(action=_ACTION))


def plan_scrape_saves(
    warehouse: Warehouse, visits: DataFrame, refuse_overflows: bool = False
) -> SavePlan:
    """Build all warehouse writes for `visits`, which must be deduplicated, valid scrapes.

    On numeric overflow, the raw text is quarantined. The detail row is still saved with a null,
    so one out-of-range value cannot keep a product queued indefinitely. With `refuse_overflows`,
    the detail row is skipped and only the scrape's price and reviews are saved.
    """
    visits = with_save_flags(visits, refuse_overflows)
    detail_scrapes = visits.where("details_saved")
    incoming_prices = price_offers(visits)

    def plan_details() -> list[Write]:
        typed = typed_details(visits, *SAVE_FLAGS)
        typed = with_new_ids(warehouse, PRODUCT_DETAILS, typed, "scrape_id")
        return _build_detail_writes(
            warehouse, typed.where(HAS_DATA_TO_SAVE), get_overflow_rows(typed)
        )

    def plan_prices() -> list[Write]:
        return [build_price_write(warehouse, incoming_prices)[1]]

    def plan_status() -> list[Write]:
        affected_asins = visits.where(HAS_DATA_TO_SAVE).select("asin").distinct()
        products = prefilter_by_keys(
            warehouse.read(PRODUCTS), affected_asins, ["asin"]
        ).join(affected_asins, "asin")
        updated_products = materialize(
            update_scrape_status(products, detail_scrapes, incoming_prices)
        )
        return [upsert(warehouse, PRODUCTS, updated_products, ["asin"])]

    def plan_ranks() -> list[Write]:
        if not warehouse.has(RANK_HISTORY):
            return []
        detail_prices = detail_scrapes.select(
            *_SCRAPE_KEY,
            *named_exprs(id="scrape_id"),
            parse_price("price").alias("price")
        )
        return [
            upsert(
                warehouse,
                RANK_HISTORY,
                get_backfilled_ranks(warehouse, detail_prices),
                ["id"],
            )
        ]

    def plan_reviews() -> tuple[DataFrame, list[Write]]:
        return build_review_writes(warehouse, materialize(review_offers(visits)))

    (inserted, review_writes), *write_groups = run_in_parallel(
        warehouse.spark,
        plan_reviews,
        plan_details,
        plan_prices,
        plan_status,
        plan_ranks,
    )
    review_counts = inserted.groupBy("scrape_id").agg(
        *named_exprs(reviews_added="count(*)")
    )
    outcomes = visits.select("scrape_id", *SAVE_FLAGS).join(
        review_counts, "scrape_id", "left"
    )
    return SavePlan(
        [*review_writes, *(write for group in write_groups for write in group)],
        outcomes,
    )


def build_price_write(
    warehouse: Warehouse, incoming_prices: DataFrame
) -> tuple[DataFrame, Write]:
    """Return the price history rows to insert or update, and the write that upserts them."""
    changes = get_price_changes(
        read_matching_months(warehouse, PRICE_HISTORY, incoming_prices), incoming_prices
    )
    changes = _assign_missing_ids(warehouse, PRICE_HISTORY, changes)
    return changes, upsert(warehouse, PRICE_HISTORY, changes, ["id"])


def build_review_writes(
    warehouse: Warehouse, incoming_reviews: DataFrame
) -> tuple[DataFrame, list[Write]]:
    """Return the new reviews, and the writes that append them and quarantine invalid ones."""
    inserted = with_new_ids(
        warehouse, REVIEWS, new_reviews(incoming_reviews, warehouse.read(REVIEWS))
    )
    quarantine_write = _quarantine_reviews(
        warehouse, get_rejected_reviews(incoming_reviews)
    )
    return inserted, [Write(REVIEWS, inserted, "append"), quarantine_write]


def _assign_missing_ids(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    return with_new_ids(warehouse, table, rows).withColumn(
        "id", coalesce("stored_id", "id")
    )


def _build_detail_writes(
    warehouse: Warehouse, accepted: DataFrame, overflow_rows: DataFrame
) -> list[Write]:
    """Build writes that append `accepted` scrapes not yet saved and quarantine `overflow_rows`."""
    scrape_write = append_new(warehouse, SAVED_SCRAPES, accepted, _SCRAPE_KEY)
    return [
        scrape_write,
        Write(PRODUCT_DETAILS, scrape_write.rows.where("details_saved"), "append"),
        append_new(warehouse, OVERFLOWING_DETAILS, overflow_rows, _SCRAPE_KEY),
    ]


def _quarantine_reviews(warehouse: Warehouse, rejected: DataFrame) -> Write:
    return append_new(warehouse, REJECTED_REVIEWS, rejected, [*_SCRAPE_KEY, "position"])
