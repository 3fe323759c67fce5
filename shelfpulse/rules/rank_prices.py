"""Enrich rank rows with their product's same-day price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import find_hot_keys, salted_join
from shelfpulse.operators.running import RunningAggregate, with_running_aggregates
from shelfpulse.rules.ranks import PRODUCT_DAY_KEY, with_rank_date
from shelfpulse.sources.scratch import materialize

IS_PRICE_MISSING = "(NOT has_price_this_date OR price_on_date IS NULL)"

_PRODUCT_TIMESTAMP_KEY = [*PRODUCT_DAY_KEY, "scraped_at"]
_PRICED_SCRAPE = "if(visit.price IS NULL, NULL, visit)"


def with_neighbouring_details(ranks: DataFrame, details: DataFrame) -> DataFrame:
    """As-of join each row to two detail rows of the same product and day, as nullable structs.

    `before` is the latest strictly before the row's timestamp and `onward` the earliest priced one
    at or after it. The inputs are unioned into one timeline to avoid a many-to-many join, so a
    product with n rank rows and m detail rows in a day costs n + m rows rather than n * m.
    """
    rank_events = ranks.selectExpr("asin", "scraped_at", "struct(*) AS row")
    detail_events = details.selectExpr(
        "asin", "scraped_at", "struct(scraped_at, id, price) AS visit"
    )
    events = with_rank_date(
        rank_events.unionByName(detail_events, allowMissingColumns=True)
    )
    events = events.where("scraped_at IS NOT NULL")
    hot_keys = find_hot_keys(events, PRODUCT_DAY_KEY)
    if hot_keys is None:
        enriched = _attach_prices_unskewed(events)
    else:
        enriched = _attach_prices_unskewed(
            events.join(hot_keys, PRODUCT_DAY_KEY, "left_anti")
        ).union(
            _attach_prices_skewed(events.join(hot_keys, PRODUCT_DAY_KEY, "left_semi"))
        )
    return enriched.unionByName(
        ranks.where("scraped_at IS NULL"), allowMissingColumns=True
    )


def with_same_day_price(ranks: DataFrame, details: DataFrame) -> DataFrame:
    """Add the previous same-day scrape's price to rank rows, falling back to the next priced one."""
    price = expr("coalesce(before.price, onward.price)")
    return (
        with_neighbouring_details(ranks, details)
        .withColumns({"has_price_this_date": price.isNotNull(), "price_on_date": price})
        .drop("before", "onward")
    )


def backfill_prices(history: DataFrame, details: DataFrame) -> DataFrame:
    """Backfill unpriced rank rows with the day's first ingested price and flag them as `filled`."""
    first_prices = (
        with_rank_date(details.where("price IS NOT NULL"))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(*named_exprs(first_price="min_by(price, id)"))
    )
    should_backfill = f"{IS_PRICE_MISSING} AND first_price IS NOT NULL"
    return (
        salted_join(
            with_rank_date(history), first_prices, PRODUCT_DAY_KEY, "left", salt="id"
        )
        .withColumn("filled", expr(should_backfill))
        .withColumns(
            {
                "has_price_this_date": expr("has_price_this_date OR filled"),
                "price_on_date": expr("if(filled, first_price, price_on_date)"),
            }
        )
        .drop("first_price")
    )


def _attach_prices_unskewed(events: DataFrame) -> DataFrame:
    """Attach prices using a window per product and day. On ties, rank rows sort before details."""
    partition_clause = "PARTITION BY asin, rank_date"
    asc_window = f"{partition_clause} ORDER BY scraped_at, visit.id NULLS FIRST ROWS UNBOUNDED PRECEDING"
    desc_window = f"{partition_clause} ORDER BY scraped_at DESC, visit.id DESC NULLS LAST ROWS UNBOUNDED PRECEDING"
    neighbour_exprs = named_exprs(
        before=f"last(visit, true) OVER ({asc_window})",
        onward=f"last({_PRICED_SCRAPE}, true) OVER ({desc_window})",
    )
    enriched = events.select("row", *neighbour_exprs).where("row IS NOT NULL")
    return enriched.select("row.*", "before", "onward")


def _attach_prices_skewed(events: DataFrame) -> DataFrame:
    """Pre-aggregate by timestamp, then attach prices using running aggregates bucketed by second."""
    timestamp_aggregates = events.groupBy(*_PRODUCT_TIMESTAMP_KEY).agg(
        *named_exprs(last_visit="max(visit)", first_priced=f"min({_PRICED_SCRAPE})")
    )
    price_lookup = with_running_aggregates(
        materialize(timestamp_aggregates),
        PRODUCT_DAY_KEY,
        "scraped_at",
        "hour(scraped_at) * 3600 + minute(scraped_at) * 60 + second(scraped_at)",
        before=RunningAggregate("max", "last_visit"),
        onward=RunningAggregate("min", "first_priced", "onward"),
    )
    enriched = salted_join(
        events.where("row IS NOT NULL"),
        price_lookup,
        _PRODUCT_TIMESTAMP_KEY,
        salt="row.id",
    )
    return enriched.select("row.*", "before", "onward")
