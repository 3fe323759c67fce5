"""Validate and deduplicate scraped reviews for the review table, keyed by product and review id.

Every review in a valid scrape is a candidate. Arrival order is `scrape_id`, then `position`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, posexplode, transform

from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.dates import to_calendar_date, stated_date
from shelfpulse.functions.numbers import parse_stars
from shelfpulse.functions.status import is_valid
from shelfpulse.functions.text import null_if_not_found
from shelfpulse.operators.joins import filter_new_keys
from shelfpulse.operators.picks import first_per_key, last_per_key

REVIEW_KEY = ["asin", "review_id"]
REVIEW_ORDER_COLUMNS = ["scrape_id", "position"]
REVIEW_COLUMNS = [
    *REVIEW_KEY,
    "rating",
    "review_date",
    "country",
    "title",
    "review_text",
    "verified_purchase",
    "helpful_count",
    "scraped_at",
]

# Maximum lengths allowed in the review table, in characters.
MAX_REVIEW_ID_LENGTH = 50
MAX_COUNTRY_LENGTH = 100

VALIDATED_FIELDS = ("review_id", "date", "location")
ALL_FIELDS = (
    *VALIDATED_FIELDS,
    "stars",
    "title",
    "text",
    "verified_purchase",
    "helpful_count",
)

_REJECTION_REASON_SQL = f"""CASE
    WHEN review_id IS NULL THEN 'missing_id'
    WHEN length(review_id) > {MAX_REVIEW_ID_LENGTH} THEN 'long_id'
    WHEN length(location) > {MAX_COUNTRY_LENGTH} THEN 'long_country'
    WHEN stated_date IS NOT NULL AND review_date IS NULL THEN 'impossible_date'
END"""


def explode_reviews_with_date(
    scrapes: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Explode scrapes into one row per review with its parsed date, scanning only `fields`."""
    dates = transform("reviews.date", lambda text: stated_date(text)).alias(
        "stated_date"
    )
    reviews = arrays_zip(
        *named_exprs(**{field: f"reviews.{field}" for field in fields}), dates
    )
    return (
        scrapes.select("scrape_id", "asin", "scraped_at", posexplode(reviews))
        .selectExpr("scrape_id", "pos + 1 AS position", "asin", "scraped_at", "col.*")
        .withColumn("review_date", to_calendar_date("stated_date"))
    )


def review_offers(scrapes: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Return candidate reviews from valid scrapes, with their rejection `reason`, if any."""
    candidates_df = explode_reviews_with_date(scrapes.where(is_valid()), fields)
    return candidates_df.withColumn("reason", expr(_REJECTION_REASON_SQL)).drop(
        "stated_date"
    )


def get_rejected_reviews(candidates_df: DataFrame) -> DataFrame:
    """Return the deduplicated rejected candidates with their raw scraped values."""
    return (
        candidates_df.where("reason IS NOT NULL")
        .drop("review_date")
        .dropDuplicates(REVIEW_ORDER_COLUMNS)
    )


def new_reviews(candidates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Parse and return the first valid candidate for each review not already stored."""
    first_reviews_df = first_per_key(
        _parse_valid_reviews(candidates_df), REVIEW_KEY, *REVIEW_ORDER_COLUMNS
    )
    return filter_new_keys(first_reviews_df, stored_df, REVIEW_KEY)


def get_latest_reviews(candidates_df: DataFrame) -> DataFrame:
    """Parse and return the latest valid candidate for each review."""
    return last_per_key(
        _parse_valid_reviews(candidates_df), REVIEW_KEY, *REVIEW_ORDER_COLUMNS
    )


def _parse_valid_reviews(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.where("reason IS NULL").select(
        *REVIEW_ORDER_COLUMNS,
        *REVIEW_KEY,
        parse_stars("stars").alias("rating"),
        "review_date",
        null_if_not_found("location").alias("country"),
        null_if_not_found("title").alias("title"),
        null_if_not_found("text").alias("review_text"),
        "verified_purchase",
        *named_exprs(helpful_count="nullif(helpful_count, '')"),
        "scraped_at",
    )
