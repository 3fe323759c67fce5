"""Streaming jobs for incoming product pages and scrapes.

No job sets a watermark: duplicates and late scrapes must be handled correctly after any delay.
Each `stream_*` function replays a stored table through its job; `StreamJob.start` runs it live.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from shelfpulse.extract.pages import deduplicate_pages
from shelfpulse.extract.products import parse_page_prices
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.dates import hour_start
from shelfpulse.functions.numbers import parse_price
from shelfpulse.functions.status import is_blocked, is_valid
from shelfpulse.functions.text import is_present
from shelfpulse.plans.changes import append_new
from shelfpulse.plans.scrape_load import build_price_write, build_review_writes
from shelfpulse.rules.prices import PRICE_COLUMNS, price_offers
from shelfpulse.rules.reviews import REVIEW_KEY, review_offers
from shelfpulse.settings import REPLAY_BATCHES
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCT_PAGES,
    REVIEWS,
    SCRAPED_PRODUCTS,
    Table,
)
from shelfpulse.sources.tables import Source, open_warehouse
from shelfpulse.sources.warehouse import Warehouse, Write
from shelfpulse.streaming.runner import StreamJob

PAGE_PRICES = Table(
    "raw",
    "page_prices",
    "page_id bigint, asin string, fetched_at timestamp_ntz, price_text string, price decimal(10,2)",
    monthly_by="fetched_at",
)
FAILED_FETCHES = Table(
    "quarantine",
    "failed_fetches",
    """page_id bigint, asin string, url string, fetched_at timestamp_ntz, error_kind string,
    error_message string""",
)
REVIEW_ORIGINS = Table("reports", "review_origins", "id bigint, scrape_id bigint")
COUNTED_SCRAPES = Table(
    "reports",
    "counted_scrapes",
    "scrape_id bigint, hour_start timestamp_ntz",
    monthly_by="hour_start",
)
HOURLY_QUALITY = Table(
    "reports",
    "hourly_quality",
    """hour_start timestamp_ntz, attempts bigint, errors bigint, valid bigint, blocked bigint,
    missing_price bigint, valid_share double, alert boolean""",
)


def page_ingest_job() -> StreamJob:
    """Append page prices and quarantine failed fetches, deduplicating both by page id."""

    def prepare(pages: DataFrame) -> DataFrame:
        fetches = pages.select(
            "*", *named_exprs(failed="error_kind IS NOT NULL OR html IS NULL")
        )
        return parse_page_prices(fetches).withColumn("price", parse_price("price_text"))

    def build_writes(warehouse: Warehouse, fetches: DataFrame) -> list[Write]:
        return [
            append_new(
                warehouse,
                table,
                deduplicate_pages(fetches.where(condition)),
                ["page_id"],
            )
            for table, condition in (
                (PAGE_PRICES, "NOT failed"),
                (FAILED_FETCHES, "failed"),
            )
        ]

    return StreamJob(
        "page_ingest", (PRODUCT_PAGES,), prepare, build_writes, ordered=False
    )


def price_upsert_job() -> StreamJob:
    """Upsert prices arriving in any order; state keeps the highest-id scrape per product and day."""

    def build_writes(warehouse: Warehouse, candidates: DataFrame) -> list[Write]:
        return [build_price_write(warehouse, candidates)[1]]

    return StreamJob(
        "price_upsert", (SCRAPED_PRODUCTS,), price_offers, build_writes, ordered=False
    )


def new_reviews_job() -> StreamJob:
    """Append reviews, deduplicating against the review table. Scrapes must arrive in order."""

    def build_writes(warehouse: Warehouse, candidates: DataFrame) -> list[Write]:
        new_reviews, review_writes = build_review_writes(warehouse, candidates)
        return [*review_writes, Write(REVIEW_ORIGINS, new_reviews, "append")]

    return StreamJob("new_reviews", (SCRAPED_PRODUCTS,), review_offers, build_writes)


def quality_monitor_job(min_valid_share: float = 0.5) -> StreamJob:
    """Count scrapes by hour and outcome, and set `alert` for hours below `min_valid_share`."""
    has_page = isnull("error_kind")
    outcomes = {
        "attempts": lit(True),
        "errors": ~has_page,
        "valid": is_valid(),
        "blocked": is_blocked(),
        "missing_price": has_page & ~is_present("price"),
    }

    def prepare(scrapes: DataFrame) -> DataFrame:
        counts = [
            outcome.cast("long").alias(name) for name, outcome in outcomes.items()
        ]
        return scrapes.select(
            "scrape_id", hour_start("scraped_at").alias("hour_start"), *counts
        )

    def build_writes(warehouse: Warehouse, scrapes: DataFrame) -> list[Write]:
        new_scrapes_write = append_new(
            warehouse, COUNTED_SCRAPES, scrapes.distinct(), ["scrape_id"]
        )
        hourly_metrics = (
            warehouse.read(HOURLY_QUALITY)
            .unionByName(new_scrapes_write.rows, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(*named_exprs(**{name: f"sum({name})" for name in outcomes}))
            .withColumn("valid_share", expr("valid / attempts"))
            .withColumn("alert", col("valid_share") < min_valid_share)
        )
        return [Write(HOURLY_QUALITY, hourly_metrics), new_scrapes_write]

    return StreamJob(
        "quality_monitor", (SCRAPED_PRODUCTS,), prepare, build_writes, ordered=False
    )


def stream_page_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the product pages into the page prices table and return it."""
    warehouse = open_warehouse(spark, source, output_dir)
    page_ingest_job().replay(warehouse, source, batches)
    return warehouse.read(PAGE_PRICES)


def stream_price_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the scrapes into the price history and return the full table."""
    warehouse = open_warehouse(spark, source, output_dir, PRICE_HISTORY)
    price_upsert_job().replay(warehouse, source, batches)
    return warehouse.read(PRICE_HISTORY).select(*PRICE_COLUMNS)


def stream_new_reviews(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the scrapes into the review table; return the new reviews with their scrape ids."""
    warehouse = open_warehouse(spark, source, output_dir, REVIEWS)
    new_reviews_job().replay(warehouse, source, batches)
    new_reviews = warehouse.read(REVIEWS).join(warehouse.read(REVIEW_ORIGINS), "id")
    return new_reviews.select(
        *REVIEW_KEY, "scrape_id", "rating", "review_date", "country", "review_text"
    )


def stream_quality_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    min_valid_share: float = 0.5,
) -> DataFrame:
    """Stream the scrapes into the hourly quality metrics table and return it."""
    warehouse = open_warehouse(spark, source, output_dir)
    quality_monitor_job(min_valid_share).replay(warehouse, source, batches)
    return warehouse.read(HOURLY_QUALITY)
