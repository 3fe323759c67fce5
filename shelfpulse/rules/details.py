"""Convert valid product page scrapes into detail rows with typed numeric columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from shelfpulse.functions import numbers
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.status import is_valid
from shelfpulse.functions.text import null_if_not_found

SAVE_FLAGS = ["details_saved", "price_saved"]
HAS_DATA_TO_SAVE = "(details_saved OR price_saved)"

_HISTOGRAM_AS_JSON = """if(star_histogram IS NULL, NULL, to_json(map(
    '5_star', star_histogram.five_star,
    '4_star', star_histogram.four_star,
    '3_star', star_histogram.three_star,
    '2_star', star_histogram.two_star,
    '1_star', star_histogram.one_star)))"""


def typed_details(scrapes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each scrape into a typed detail row.

    An overflowing value becomes null, `reason` identifies it, and `as_scraped` keeps the raw text.
    """
    return scrapes.select(
        "scrape_id",
        "asin",
        null_if_not_found("brand").alias("brand"),
        numbers.parse_price("price").alias("price"),
        numbers.parse_rating("rating").alias("avg_rating"),
        numbers.parse_count("total_reviews").alias("total_reviews"),
        "scraped_at",
        _overflow_reason().alias("reason"),
        *passthrough_columns,
        *named_exprs(
            rating_distribution=_HISTOGRAM_AS_JSON,
            as_scraped="struct(price, rating, total_reviews)",
        ),
    )


def with_save_flags(scrapes: DataFrame, refuse_overflows: bool) -> DataFrame:
    """Flag whether each scrape yields a detail row and whether it yields a price."""
    passes_overflow_check = (
        _overflow_reason().isNull() if refuse_overflows else lit(True)
    )
    has_price = coalesce(numbers.parse_price("price") > 0, lit(False))
    return scrapes.withColumns(
        {
            "details_saved": is_valid() & passes_overflow_check,
            "price_saved": is_valid() & has_price,
        }
    )


def get_overflow_rows(details: DataFrame) -> DataFrame:
    """Return the raw scraped values of the `typed_details` rows with a numeric overflow."""
    overflow_rows = details.where("reason IS NOT NULL")
    return overflow_rows.select(
        "scrape_id", "asin", "scraped_at", "brand", "as_scraped.*", "reason"
    )


def _overflow_reason() -> Column:
    def is_overflow(column_name: str, extract_digits, parse) -> Column:
        return parse(column_name).isNull() & extract_digits(column_name).isNotNull()

    price_overflows = is_overflow("price", numbers.price_digits, numbers.parse_price)
    rating_overflows = is_overflow(
        "rating", numbers.rating_digits, numbers.parse_rating
    )
    count_overflows = is_overflow(
        "total_reviews", numbers.count_digits, numbers.parse_count
    )
    return (
        when(price_overflows, "price_overflow")
        .when(rating_overflows, "rating_overflow")
        .when(count_overflows, "count_overflow")
    )
