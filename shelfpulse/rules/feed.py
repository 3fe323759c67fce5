"""Validate the raw best-seller feed before it is loaded into the core tables.

A batch is one list snapshot: the rows with the same category and scrape timestamp.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.dates import timestamp_literal
from shelfpulse.operators.joins import with_size_stats, salted_join

BATCH_KEY = ["category", "scraped_at"]

_REJECTION_REASON = """CASE
    WHEN asin IS NULL OR asin = '' THEN 'empty_asin'
    WHEN product_name IS NULL OR product_name = '' THEN 'missing_name'
END"""


def gate_rows(feed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Fill null timestamps and categories, and add a rejection `reason` to invalid rows."""
    return feed.withColumns(
        {
            "scraped_at": coalesce("scraped_at", timestamp_literal(loaded_at)),
            "category": coalesce("category", lit("unknown")),
            "reason": expr(_REJECTION_REASON),
        }
    )


def validate_batches(feed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Apply `gate_rows` and reject any batch with an invalid row, as partial lists are misleading."""
    validated = gate_rows(feed, loaded_at)
    rejected_batches = with_size_stats(
        filter_rejected(validated)
        .groupBy(*BATCH_KEY)
        .agg(*named_exprs(reason="min_by(reason, id)"))
    )
    return salted_join(
        validated.drop("reason"), rejected_batches, BATCH_KEY, "left", salt="id"
    ).select(*validated.columns)


def summarize_batch_validation(feed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return each batch's row counts, validation result and first invalid row."""
    invalid_id = "if(reason IS NULL, NULL, id)"
    return (
        gate_rows(feed, loaded_at)
        .groupBy(*BATCH_KEY)
        .agg(
            *named_exprs(
                row_count="count(*)",
                bad_rows="count(reason)",
                accepted="count(reason) = 0",
                first_bad_id=f"min({invalid_id})",
                reason=f"min_by(reason, {invalid_id})",
            )
        )
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NOT NULL")
