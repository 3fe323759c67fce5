"""Price trends and rank response to price changes. Null and zero prices are treated as missing."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.analytics.bases import (
    get_daily_prices,
    daily_ranks,
    join_product_category,
    with_median_price,
)
from shelfpulse.analytics.rank_series import SERIES_WINDOW
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.distributions import describe
from shelfpulse.operators.joins import with_size_stats
from shelfpulse.sources.schemas import PRICE_HISTORY, PRODUCTS, RANK_HISTORY
from shelfpulse.sources.tables import Source, read_table, read_tables


def price_change_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's price changes, flagging new all-time lows."""
    price_window = "PARTITION BY asin ORDER BY price_date"
    preceding_window = (
        f"{price_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        get_daily_prices(read_table(spark, source, PRICE_HISTORY))
        .select(
            "asin",
            "price_date",
            "price",
            *named_exprs(
                previous_date=f"lag(price_date) OVER ({price_window})",
                previous_price=f"lag(price) OVER ({price_window})",
                previous_low=f"min(price) OVER ({preceding_window})",
            ),
        )
        .where("price <> previous_price")
        .select(
            "*",
            *named_exprs(
                change_pct="double(100 * (price - previous_price)) / double(previous_price)",
                is_new_low="price < previous_low",
            ),
        )
        .drop("previous_low")
    )


def discount_episodes(
    spark: SparkSession, source: Source, min_cut_pct: int = 10
) -> DataFrame:
    """Find periods when a product was priced more than `min_cut_pct` percent below its median.

    An episode lasts until a non-discounted price is observed; it is `ongoing` if none follows it.
    """
    is_discounted = f"100 * price < {100 - min_cut_pct:d} * usual_price"
    cumulative_window = "PARTITION BY asin ORDER BY price_date ROWS UNBOUNDED PRECEDING"
    return (
        with_median_price(read_table(spark, source, PRICE_HISTORY))
        .select(
            "*",
            *named_exprs(
                full_prices_before=f"count_if(NOT {is_discounted}) OVER ({cumulative_window})",
                full_prices=f"count_if(NOT {is_discounted}) OVER (PARTITION BY asin)",
            ),
        )
        .where(is_discounted)
        .groupBy("asin", "full_prices_before")
        .agg(
            *named_exprs(
                start_date="min(price_date)",
                end_date="max(price_date)",
                observations="count(*)",
                lowest_price="min(price)",
                deepest_cut_pct="100 - 100 * double(min(price)) / double(min(usual_price))",
                ongoing="full_prices_before = min(full_prices)",
            )
        )
        .drop("full_prices_before")
    )


def category_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly mean and median prices per category, with the week-over-week median ratio."""
    prices, products = read_tables(spark, source, PRICE_HISTORY, PRODUCTS)
    group_keys = ["category", "week_start"]
    category_prices = join_product_category(prices.where("price > 0"), products)
    weighted_prices = with_size_stats(
        category_prices.groupBy(
            "category",
            "asin",
            *named_exprs(week_start="trunc(price_date, 'week')"),
            "price",
        )
        .agg(*named_exprs(weight="count(*)"))
        .withColumnRenamed("price", "value")
    )
    product_counts = weighted_prices.groupBy(*group_keys).agg(
        *named_exprs(products="count(DISTINCT asin)")
    )
    previous_week_window = """PARTITION BY category ORDER BY week_start
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"""
    return (
        describe(weighted_prices, group_keys)
        .join(product_counts, group_keys)
        .select(
            *group_keys,
            *named_exprs(
                observations="n",
                products="products",
                avg_price="mean",
                median_price="double(median)",
                median_ratio=f"double(median) / double(max(median) OVER ({previous_week_window}))",
            ),
        )
    )


def weekday_price_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the ratio of price to product median price by category and weekday (Monday = 1).

    `price_index` is the geometric mean of the ratio. `discount_share` is the fraction of
    observations with a ratio below 0.9.
    """
    prices, products = read_tables(spark, source, PRICE_HISTORY, PRODUCTS)
    return (
        prices.where("price > 0")
        .groupBy(
            "asin",
            *named_exprs(
                weekday="weekday(price_date) + 1", cents="bigint(price * 100)"
            ),
        )
        .agg(*named_exprs(days="count(*)"))
        .select(
            "*",
            *named_exprs(
                median="percentile(cents, 0.5, days) OVER (PARTITION BY asin)"
            ),
        )
        .join(products, "asin")
        .groupBy("category", "weekday")
        .agg(
            *named_exprs(
                observations="sum(days)",
                price_index="exp(sum(days * ln(cents / median)) / sum(days))",
                discount_share="sum(if(10 * cents < 9 * median, days, 0)) / sum(days)",
            )
        )
    )


def price_change_rank_response(
    spark: SparkSession, source: Source, max_gap_days: int = 7
) -> DataFrame:
    """Summarize rank gains between consecutive listings by category and price change direction."""
    direction = """CASE
        WHEN price < previous_price THEN 'cut'
        WHEN price > previous_price THEN 'raise'
        ELSE 'same'
    END"""
    return (
        daily_ranks(read_table(spark, source, RANK_HISTORY), "price_on_date")
        .select(
            "category",
            *named_exprs(
                price="price_on_date",
                previous_price=f"lag(price_on_date) OVER ({SERIES_WINDOW})",
                gain=f"lag(rank_position) OVER ({SERIES_WINDOW}) - bigint(rank_position)",
                gap_days=f"datediff(rank_date, lag(rank_date) OVER ({SERIES_WINDOW}))",
            ),
        )
        .where(f"price > 0 AND previous_price > 0 AND gap_days <= {max_gap_days:d}")
        .groupBy("category", *named_exprs(direction=direction))
        .agg(
            *named_exprs(
                pairs="count(*)",
                avg_places_gained="avg(gain)",
                improved_share="count_if(gain > 0) / count(*)",
                avg_price_ratio="avg(double(price) / double(previous_price))",
            )
        )
    )
