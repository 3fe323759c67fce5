"""Load the raw feeds into the product master and rank history, step by step or end to end.

Feeds are always read from `source` and merged into the core tables in the warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import prefilter_by_keys
from shelfpulse.plans.changes import (
    append_new,
    get_distinct_months,
    read_matching_months,
    upsert,
    with_new_ids,
)
from shelfpulse.rules.feed import (
    filter_accepted,
    summarize_batch_validation,
    validate_batches,
    filter_rejected,
)
from shelfpulse.rules.products import (
    LISTING_COLUMNS,
    update_scrape_status,
    upsert_products,
)
from shelfpulse.rules.rank_prices import (
    IS_PRICE_MISSING,
    backfill_prices,
    with_neighbouring_details,
    with_same_day_price,
)
from shelfpulse.rules.ranks import (
    PRODUCT_DAY_KEY,
    RANK_COLUMNS,
    get_new_daily_ranks,
    surplus_ranks,
    with_dispositions,
    with_rank_date,
)
from shelfpulse.settings import LOADED_AT
from shelfpulse.sources.schemas import (
    BEST_SELLERS,
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_checked, read_tables
from shelfpulse.sources.warehouse import Warehouse, Write

ACCEPTED_LIST_ROWS = Table("raw", "accepted_list_rows")
REJECTED_LIST_ROWS = Table(
    "quarantine", "list_rows", f"{BEST_SELLERS.columns}, reason string"
)
LATE_LIST_ROWS = Table(
    "quarantine",
    "late_list_rows",
    """id bigint, asin string, category string, rank_position int, scraped_at timestamp_ntz,
    previous_date date""",
)
SURPLUS_RANKS = Table("quarantine", "surplus_ranks")

BACKFILL_COLUMNS = [
    "id",
    *PRODUCT_DAY_KEY,
    "has_price_this_date",
    "price_on_date",
    "filled",
]


def list_batch_gate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Split the list feed into accepted and rejected batches; return the validation summary."""
    feed = read_checked(spark, source, BEST_SELLERS)
    warehouse = open_warehouse(spark, source, output_dir)
    validated = validate_batches(feed, loaded_at)
    warehouse.commit(
        Write(ACCEPTED_LIST_ROWS, filter_accepted(validated)),
        quarantine_rejected(warehouse, validated),
    )
    return summarize_batch_validation(feed, loaded_at)


def rank_feed_dispositions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Return how a load would classify each list feed row, and quarantine late-arriving rows."""
    warehouse = open_warehouse(spark, source, output_dir, RANK_HISTORY)
    validated = _read_validated_feed(spark, source, loaded_at).select(
        *RANK_COLUMNS, "reason"
    )
    classified = materialize(with_dispositions(validated, warehouse.read(RANK_HISTORY)))
    warehouse.commit(quarantine_late(warehouse, classified))
    return classified.select("id", *PRODUCT_DAY_KEY, "previous_date", "disposition")


def product_master_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Upsert products from the list feed; return the product master with each row's action."""
    warehouse = open_warehouse(spark, source, output_dir, PRODUCTS)
    rows = filter_accepted(_read_validated_feed(spark, source, loaded_at))
    merged = materialize(upsert_products(warehouse.read(PRODUCTS), rows))
    warehouse.commit(Write(PRODUCTS, merged))
    return merged.select(*LISTING_COLUMNS, "action")


def product_status_refresh(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the product master's scrape flags and timestamps from stored details and prices."""
    warehouse = open_warehouse(
        spark, source, output_dir, PRODUCTS, PRODUCT_DETAILS, PRICE_HISTORY
    )
    prices = warehouse.read(PRICE_HISTORY).where("price <> 0")
    refreshed = update_scrape_status(
        warehouse.read(PRODUCTS), warehouse.read(PRODUCT_DETAILS), prices
    )
    warehouse.commit(Write(PRODUCTS, refreshed))
    return warehouse.read(PRODUCTS).select(
        "asin",
        "has_details",
        "last_details_scrape",
        "has_price_history",
        "last_price_scrape",
        "updated_at",
    )


def rank_price_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each raw list row to its latest earlier same-day detail scrape and its price."""
    feed, details = read_tables(spark, source, BEST_SELLERS, PRODUCT_DETAILS)
    return with_neighbouring_details(
        feed.select("id", "asin", "scraped_at"), details
    ).select(
        "id",
        "asin",
        "scraped_at",
        *named_exprs(
            detail_id="before.id",
            price="before.price",
            has_price="before.price IS NOT NULL",
        ),
    )


def rank_price_backfill(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing prices in the rank history; return it with backfilled rows flagged."""
    warehouse = open_warehouse(spark, source, output_dir, RANK_HISTORY)
    details = read_checked(spark, source, PRODUCT_DETAILS)
    history = materialize(backfill_prices(warehouse.read(RANK_HISTORY), details))
    warehouse.commit(upsert(warehouse, RANK_HISTORY, history.where("filled"), ["id"]))
    return history.select(*BACKFILL_COLUMNS)


def rank_history_repair(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Keep the first rank per product and day; quarantine and return the duplicates.

    Races between concurrent loads create these duplicates, which inflate counts over the history.
    """
    warehouse = open_warehouse(spark, source, output_dir, RANK_HISTORY)
    duplicates = materialize(surplus_ranks(warehouse.read(RANK_HISTORY)))
    warehouse.commit(
        upsert(
            warehouse, RANK_HISTORY, duplicates.limit(0), ["id"], displaced=duplicates
        ),
        Write(SURPLUS_RANKS, duplicates, "append"),
    )
    return duplicates.select(
        "id", *PRODUCT_DAY_KEY, "category", "rank_position", "kept_id"
    )


def raw_to_core_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Merge the list feed into both core tables in one commit; return the inserted ranks.

    A single pass prices the new ranks and backfills stored ranks that have no price but have a
    same-day price in the details feed.
    """
    warehouse = open_warehouse(spark, source, output_dir, PRODUCTS, RANK_HISTORY)
    details = read_checked(spark, source, PRODUCT_DETAILS)
    validated = _read_validated_feed(spark, source, loaded_at)
    changed_ranks, products_write = run_in_parallel(
        spark,
        lambda: materialize(
            _new_and_newly_priced_ranks(warehouse, filter_accepted(validated), details)
        ),
        lambda: refresh_products(warehouse, filter_accepted(validated)),
    )
    _check_products_exist(
        changed_ranks.where("is_new"), products_write.rows, warehouse.read(PRODUCTS)
    )
    warehouse.commit(
        products_write,
        upsert(warehouse, RANK_HISTORY, changed_ranks, ["id"]),
        quarantine_rejected(warehouse, validated),
    )
    return changed_ranks.where("is_new").selectExpr(
        "asin",
        "date(scraped_at) AS rank_date",
        "category",
        "rank_position",
        "scraped_at",
        "has_price_this_date",
        "price_on_date",
    )


def core_rebuild_from_raw(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Rebuild both core tables from the raw layer alone, for example after a rule change.

    Returns the new product master with the number of days each product was ranked.
    """
    warehouse = open_warehouse(spark, source, output_dir)
    rows = filter_accepted(_read_validated_feed(spark, source, loaded_at))
    details = read_checked(spark, source, PRODUCT_DETAILS).where(
        "scraped_at IS NOT NULL"
    )
    prices = read_checked(spark, source, PRICE_HISTORY)
    ranks = materialize(
        get_new_daily_ranks(rows, warehouse.read(RANK_HISTORY).limit(0))
    )
    products = upsert_products(warehouse.read(PRODUCTS).limit(0), rows)
    warehouse.commit(
        Write(PRODUCTS, update_scrape_status(products, details, prices)),
        Write(RANK_HISTORY, with_same_day_price(ranks, details)),
    )
    rank_days = (
        warehouse.read(RANK_HISTORY)
        .groupBy("asin")
        .agg(*named_exprs(rank_days="count(*)"))
    )
    return warehouse.read(PRODUCTS).join(rank_days, "asin")


def merge_into_core(warehouse: Warehouse, rows: DataFrame) -> list[Write]:
    """Build the writes that merge accepted list `rows` into the product master and rank history."""

    def build_ranks_write() -> Write:
        new_ranks = get_new_daily_ranks(rows, read_recent_history(warehouse, rows))
        return append_ranks(warehouse, with_new_ids(warehouse, RANK_HISTORY, new_ranks))

    return run_in_parallel(
        warehouse.spark, lambda: refresh_products(warehouse, rows), build_ranks_write
    )


def refresh_products(warehouse: Warehouse, rows: DataFrame) -> Write:
    """Build an upsert of only the products that accepted list `rows` insert or update."""
    merged = upsert_products(
        prefilter_by_keys(warehouse.read(PRODUCTS), rows, ["asin"]), rows
    )
    return upsert(
        warehouse,
        PRODUCTS,
        materialize(merged.where("action <> 'unchanged'")),
        ["asin"],
    )


def read_recent_history(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Read the stored ranks for the products in `rows`, from the earliest month in `rows` onward.

    Only these ranks can make an incoming row a duplicate or a late arrival.
    """
    recent = warehouse.read(
        RANK_HISTORY, since=min(get_distinct_months(rows, "scraped_at"), default="")
    )
    return prefilter_by_keys(recent, rows, ["asin"])


def append_ranks(warehouse: Warehouse, ranks: DataFrame) -> Write:
    """Build an append of new daily ranks, priced from the warehouse's product details, if any."""
    ranks = ranks.select(*RANK_COLUMNS)
    if warehouse.has(PRODUCT_DETAILS):
        details = prefilter_by_product_day(
            read_matching_months(warehouse, PRODUCT_DETAILS, ranks), ranks
        )
        return Write(RANK_HISTORY, with_same_day_price(ranks, details), "append")
    no_price = named_exprs(
        has_price_this_date="false", price_on_date="CAST(NULL AS decimal(10,2))"
    )
    return Write(RANK_HISTORY, ranks.select("*", *no_price), "append")


def prefilter_by_product_day(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Prefilter `stored` at scan time to the (product, day) keys in `batch`."""
    return prefilter_by_keys(
        with_rank_date(stored), with_rank_date(batch), PRODUCT_DAY_KEY
    ).drop("rank_date")


def find_backfill_candidates(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Return the stored ranks with no price that may have a same-day price in `details`."""
    priced = details.where("price IS NOT NULL")
    return prefilter_by_product_day(
        read_matching_months(warehouse, RANK_HISTORY, priced).where(IS_PRICE_MISSING),
        priced,
    )


def get_backfilled_ranks(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Return the stored ranks whose price is backfilled from `details`."""
    return materialize(
        backfill_prices(find_backfill_candidates(warehouse, details), details).where(
            "filled"
        )
    )


def quarantine_rejected(warehouse: Warehouse, validated: DataFrame) -> Write:
    return append_new(warehouse, REJECTED_LIST_ROWS, filter_rejected(validated), ["id"])


def quarantine_late(warehouse: Warehouse, classified: DataFrame) -> Write:
    late = classified.where("disposition = 'late'").select(
        *RANK_COLUMNS, "previous_date"
    )
    return append_new(warehouse, LATE_LIST_ROWS, late, ["id"])


def _read_validated_feed(
    spark: SparkSession, source: Source, loaded_at: datetime
) -> DataFrame:
    return validate_batches(read_checked(spark, source, BEST_SELLERS), loaded_at)


def _new_and_newly_priced_ranks(
    warehouse: Warehouse, rows: DataFrame, details: DataFrame
) -> DataFrame:
    def build_new_ranks() -> DataFrame:
        ranks = get_new_daily_ranks(rows, read_recent_history(warehouse, rows))
        return with_new_ids(warehouse, RANK_HISTORY, ranks)

    new_ranks, backfill_candidates = run_in_parallel(
        warehouse.spark,
        build_new_ranks,
        lambda: find_backfill_candidates(warehouse, details),
    )
    unpriced = new_ranks.selectExpr(*RANK_COLUMNS, "true AS is_new").union(
        backfill_candidates.selectExpr(*RANK_COLUMNS, "false")
    )
    return with_same_day_price(unpriced, details).where("is_new OR has_price_this_date")


def _check_products_exist(
    ranks: DataFrame, upserted: DataFrame, stored: DataFrame
) -> None:
    known_asins = upserted.select("asin").union(
        prefilter_by_keys(stored.select("asin"), ranks, ["asin"])
    )
    orphan = ranks.join(known_asins, "asin", "left_anti").select("asin").first()
    if orphan:
        raise ValueError(f"A new rank refers to the unknown product {orphan.asin!r}")
