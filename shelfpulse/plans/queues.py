"""Build the queues of products to scrape next."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from shelfpulse.functions import status
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.dates import timestamp_literal
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.picks import top_rows
from shelfpulse.operators.running import number_rows
from shelfpulse.settings import AS_OF
from shelfpulse.sources.schemas import PRODUCTS, SCRAPED_PRODUCTS
from shelfpulse.sources.tables import Source, read_table

# Products that were never scraped come first, then the least recently scraped.
_PRIORITY_ORDER = ("has_details", "last_details_scrape", "asin")


def filter_due_products(
    products: DataFrame, as_of: datetime, max_age_days: float
) -> DataFrame:
    """Return products whose details are missing or older than `max_age_days` (24-hour periods)."""
    return products.where(_not_scraped_since(as_of - timedelta(days=max_age_days)))


def rank_by_priority(due_products: DataFrame, limit: int | None) -> DataFrame:
    """Add `queue_position` in priority order, keeping only the first `limit` products if given."""
    if limit is None:
        return number_rows(due_products, *_PRIORITY_ORDER, number="queue_position")[0]
    queue = top_rows(due_products, limit, *_PRIORITY_ORDER, position="queue_position")
    return queue.withColumn("queue_position", col("queue_position").cast("long"))


def details_due_queue(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    max_age_days: float = 1,
    limit: int | None = None,
) -> DataFrame:
    """Return products whose details are missing or stale, ranked by priority.

    `done_today` flags products already scraped on the `as_of` date, which the loader would skip.
    """
    columns = ["product_url", "category", "has_details", "last_details_scrape"]
    products = read_table(spark, source, PRODUCTS).select("asin", *columns)
    done_today = to_date("last_details_scrape").eqNullSafe(
        timestamp_literal(as_of).cast("date")
    )
    queue = rank_by_priority(filter_due_products(products, as_of, max_age_days), limit)
    return queue.select(
        "asin", "queue_position", *columns, done_today.alias("done_today")
    )


def latest_list_queue(
    best_sellers: DataFrame, products: DataFrame, as_of: datetime, limit: int
) -> DataFrame:
    """Return up to `limit` products on the latest list at `as_of` with no details for that day."""
    listings = best_sellers.where(col("scraped_at") <= timestamp_literal(as_of))
    latest_list = listings.where(
        col("scraped_at") == listings.agg(F.max("scraped_at")).scalar()
    )
    start_of_day = datetime.combine(as_of.date(), datetime.min.time())
    due_products = products.where(_not_scraped_since(start_of_day)).join(
        latest_list.select("asin").distinct(), "asin", "left_semi"
    )
    queue = top_rows(
        due_products, limit, "has_details", "asin", position="queue_position"
    )
    return queue.select("asin", "queue_position", "category")


def retry_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose latest scrape failed with a retryable server or network error.

    `failures` counts the scrapes since the last success, for deciding when to stop retrying.
    """
    attempts = read_table(spark, source, SCRAPED_PRODUCTS).select(
        "asin", "scrape_id", status.scrape_status().alias("status"), "error_message"
    )
    retryable_products = (
        attempts.groupBy("asin")
        .agg(
            *named_exprs(
                latest="max_by(struct(scrape_id, status, error_message), scrape_id)",
                last_success=f"max(if(status = '{status.SUCCESS}', scrape_id, NULL))",
            )
        )
        .where(col("latest.status").isin(*status.RETRYABLE_STATUSES))
    )
    distinct_attempts = attempts.select("asin", "scrape_id").distinct()
    return (
        salted_join(distinct_attempts, retryable_products, ["asin"], salt="scrape_id")
        .where("last_success IS NULL OR scrape_id > last_success")
        .groupBy("asin", "latest")
        .agg(*named_exprs(failures="count(*)"))
        .select("asin", "latest.*", "failures")
    )


def _not_scraped_since(cutoff: datetime) -> Column:
    is_stale = col("last_details_scrape") < timestamp_literal(cutoff)
    return expr("NOT has_details OR last_details_scrape IS NULL") | is_stale
