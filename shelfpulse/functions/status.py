"""Classify the outcome of a product scrape attempt using only the attempt's own columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from shelfpulse.functions.text import is_present

SUCCESS = "success"
NO_DATA = "no_data"
SERVER_ERROR = "server_error"
NETWORK_ERROR = "network_error"
UNKNOWN_ERROR = "unknown_error"
SKIPPED = "skipped"
PENDING = "pending"

ERRORS = (SERVER_ERROR, NETWORK_ERROR, UNKNOWN_ERROR)
RETRYABLE_STATUSES = (SERVER_ERROR, NETWORK_ERROR)

# Error kinds for requests that received no response.
NETWORK_FAILURES = ("connection", "timeout")

# Error message keywords that indicate a blocked request; they also match inside longer words.
BLOCKING_KEYWORDS = ("captcha", "503", "429", "rate", "blocked", "denied", "forbidden")


def is_valid() -> Column:
    """Check whether the page was fetched and has a price or a rating, even an unparseable one."""
    return isnull("error_kind") & (is_present("price") | is_present("rating"))


def is_blocked() -> Column:
    """Check whether the page was fetched but has no product fields, as on a CAPTCHA page."""
    has_product_fields = (
        is_present("price")
        | is_present("rating")
        | is_present("brand")
        | is_present("total_reviews")
    )
    return isnull("error_kind") & ~has_product_fields


def scrape_status() -> Column:
    has_error = isnotnull("error_kind")
    has_blocking_keyword = col("error_message").rlike(
        "(?i)" + "|".join(BLOCKING_KEYWORDS)
    )
    return (
        when(is_valid(), SUCCESS)
        .when(col("error_kind").isin(*NETWORK_FAILURES), NETWORK_ERROR)
        .when(is_blocked() | (has_error & has_blocking_keyword), SERVER_ERROR)
        .when(has_error, UNKNOWN_ERROR)
        .otherwise(NO_DATA)
    )


def status_message() -> Column:
    """Return a human-readable reason why an attempt saved no data, or null if it is valid."""
    return (
        when(isnotnull("error_kind"), concat_ws(": ", "error_kind", "error_message"))
        .when(
            is_blocked(),
            "the page shows no product fields and is probably a block page",
        )
        .when(~is_valid(), "the page shows neither a price nor a rating")
    )
