"""Reports on scraper output. They are read-only, so they can run before any load.

Rows with the same `scrape_id` are duplicates and count once. Deduplication runs only after the
wide nested rows have been projected to the few reported columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from shelfpulse.functions import status
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.numbers import parse_price, price_digits
from shelfpulse.functions.text import is_present
from shelfpulse.operators.joins import prefilter_by_keys, salted_join
from shelfpulse.rules.reviews import (
    VALIDATED_FIELDS,
    REVIEW_ORDER_COLUMNS,
    REVIEW_KEY,
    explode_reviews_with_date,
    review_offers,
)
from shelfpulse.sources.schemas import REVIEWS, SCRAPED_PRODUCTS
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, read_table, read_tables


def price_text_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each scraped price and classify it as `ok`, `missing`, `invalid` or `overflow`."""
    scrapes = read_table(spark, source, SCRAPED_PRODUCTS)
    outcome = (
        when(isnotnull("price"), "ok")
        .when(~is_present("price_text"), "missing")
        .when(price_digits("price_text").isNull(), "invalid")
        .otherwise("overflow")
    )
    return (
        scrapes.selectExpr("scrape_id", "asin", "price AS price_text")
        .distinct()
        .withColumn("price", parse_price("price_text"))
        .withColumn("outcome", outcome)
    )


def review_dates_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each scraped review date and classify it as `ok`, `none` or `impossible`."""
    outcome = """CASE
        WHEN stated_date IS NULL THEN 'none'
        WHEN review_date IS NULL THEN 'impossible'
        ELSE 'ok'
    END"""
    reviews = explode_reviews_with_date(
        read_table(spark, source, SCRAPED_PRODUCTS), ["date"]
    )
    return reviews.selectExpr(
        *REVIEW_ORDER_COLUMNS,
        "date AS date_text",
        "review_date",
        f"{outcome} AS outcome",
    ).distinct()


def scrape_status_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each scrape's status and flag transient failures for retry."""
    return (
        read_table(spark, source, SCRAPED_PRODUCTS)
        .select("scrape_id", "asin", status.scrape_status().alias("status"))
        .distinct()
        .withColumn("should_retry", col("status").isin(*status.RETRYABLE_STATUSES))
    )


def detail_run_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each scraper run: attempts by status, distinct products and time range."""
    return (
        read_table(spark, source, SCRAPED_PRODUCTS)
        .select(
            "scrape_id",
            "run_id",
            "asin",
            "scraped_at",
            status.scrape_status().alias("status"),
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            *named_exprs(
                total="count(*)",
                success=f"count_if(status = '{status.SUCCESS}')",
                no_data=f"count_if(status = '{status.NO_DATA}')",
                server_errors=f"count_if(status = '{status.SERVER_ERROR}')",
                network_errors=f"count_if(status = '{status.NETWORK_ERROR}')",
                other_errors=f"count_if(status = '{status.UNKNOWN_ERROR}')",
                products="count(DISTINCT asin)",
                first_scrape="min(scraped_at)",
                last_scrape="max(scraped_at)",
            )
        )
    )


def review_load_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the scraped reviews per product that a load would insert, skip or reject.

    A review is a duplicate if it is already stored or was inserted earlier in the load. Duplicates
    are skipped without validation, so an invalid row is rejected only if no valid one precedes it.
    """
    scrapes, stored = read_tables(spark, source, SCRAPED_PRODUCTS, REVIEWS)
    incoming_reviews = review_offers(scrapes, VALIDATED_FIELDS).selectExpr(
        *REVIEW_KEY,
        "struct(scrape_id, position) AS arrival",
        "reason IS NULL AS is_good",
    )
    incoming_reviews = materialize(incoming_reviews.distinct())
    stored_keys = prefilter_by_keys(stored, incoming_reviews, REVIEW_KEY).selectExpr(
        *REVIEW_KEY, "true AS is_stored"
    )
    dedup_lookup = (
        incoming_reviews.groupBy(*REVIEW_KEY)
        .agg(*named_exprs(first_good="min(if(is_good, arrival, NULL))"))
        .join(stored_keys.distinct(), REVIEW_KEY, "left")
    )
    outcome = """CASE
        WHEN is_stored OR arrival > first_good THEN 'skipped'
        WHEN is_good THEN 'inserted'
        ELSE 'rejected'
    END"""
    count_exprs = {
        name: f"count_if(fate = '{name}')"
        for name in ("inserted", "skipped", "rejected")
    }
    return (
        salted_join(incoming_reviews, dedup_lookup, REVIEW_KEY, "left", salt="arrival")
        .select("asin", *named_exprs(fate=outcome))
        .groupBy("asin")
        .agg(*named_exprs(offered="count(*)", **count_exprs))
    )
