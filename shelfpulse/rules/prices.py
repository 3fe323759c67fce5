"""Merge rules for the price history, which keeps the latest scraped price per product and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.numbers import parse_price
from shelfpulse.operators.joins import prefilter_by_keys

PRICE_KEY = ["asin", "price_date"]
PRICE_COLUMNS = [*PRICE_KEY, "price", "source", "inserted_at"]


def price_offers(scrapes: DataFrame) -> DataFrame:
    """Return the latest parseable price per product and day, ignoring zero ("not for sale").

    Also supports streaming input, where the state tracks the highest `scrape_id` per key.
    """
    return (
        scrapes.where("error_kind IS NULL")
        .select("scrape_id", "asin", "scraped_at", parse_price("price").alias("price"))
        .where("price > 0")
        .groupBy("asin", *named_exprs(price_date="date(scraped_at)"))
        .agg(
            *named_exprs(
                price="max_by(price, scrape_id)",
                inserted_at="max_by(scraped_at, scrape_id)",
                scrape_id="max(scrape_id)",
            )
        )
    )


def get_price_changes(history: DataFrame, incoming_prices: DataFrame) -> DataFrame:
    """Return the price rows to upsert. Updated rows keep their `source` and `stored_id`."""
    stored = history.selectExpr(*PRICE_KEY, "id AS stored_id", "source")
    joined = incoming_prices.join(
        prefilter_by_keys(stored, incoming_prices, PRICE_KEY), PRICE_KEY, "left"
    )
    return joined.withColumn("source", expr("nvl2(stored_id, source, 'product_page')"))
