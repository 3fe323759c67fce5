"""Intermediate tables shared by several analyses.

The daily tables have one row per product and day, so the size of a per-product window is bounded
by the number of days, regardless of scrape frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last

from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.text import short_name
from shelfpulse.operators.gathering import (
    gather,
    repartition_sorted,
    preaggregate_hot_keys,
)
from shelfpulse.operators.joins import (
    fits_broadcast,
    find_hot_groups,
    with_size_stats,
    salted_join,
)
from shelfpulse.operators.picks import first_per_key, last_per_key
from shelfpulse.rules.ranks import get_first_daily_rows
from shelfpulse.settings import TOP_RANK

IN_TOP = f"rank_position <= {TOP_RANK}"


def daily_ranks(history: DataFrame, *columns: str) -> DataFrame:
    """Keep the first rank per product and `rank_date`; concurrent loads can write duplicates."""
    return get_first_daily_rows(history, "category", "rank_position", *columns)


def get_daily_ranks_by_product(history: DataFrame, *columns: str) -> DataFrame:
    """Return `daily_ranks` partitioned by `asin`, so joining or grouping by it needs no shuffle.

    Hot keys are pre-aggregated to one row per day before repartitioning to limit skew.
    """
    selected_columns = ["id", "asin", "category", "rank_position", *columns]

    def deduplicate_daily(hot_rows: DataFrame) -> DataFrame:
        return get_first_daily_rows(hot_rows, *selected_columns, "scraped_at")

    dated = history.select(
        *selected_columns, *named_exprs(scraped_at="date(scraped_at)")
    )
    return daily_ranks(
        repartition_sorted(
            preaggregate_hot_keys(dated, "asin", deduplicate_daily), "asin"
        ),
        *columns,
    )


def get_daily_prices(prices: DataFrame) -> DataFrame:
    """Return one positive price per product and `price_date`, keeping the highest `id`."""
    valid_prices = prices.where("price > 0")
    return valid_prices.groupBy("asin", "price_date").agg(
        *named_exprs(price="max_by(price, id)")
    )


def latest_details(details: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each product's latest detail row; null timestamps sort as oldest."""
    rows = details.select(*dict.fromkeys(["asin", "scraped_at", "id", *columns]))
    return last_per_key(rows, ["asin"], "scraped_at", "id").select("asin", *columns)


def filter_to_latest_scrape(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep all rows with the latest `scraped_at` per key, usually a small fraction of the input."""
    latest = rows.groupBy(*keys).agg(*named_exprs(scraped_at="max(scraped_at)"))
    return with_size_stats(
        salted_join(rows, latest, [*keys, "scraped_at"], "left_semi", salt="id")
    )


def select_short_names(products: DataFrame) -> DataFrame:
    return products.select("asin", short_name("product_name").alias("product_name"))


def get_top_products(history: DataFrame, top_rank: int = TOP_RANK) -> DataFrame:
    """Count appearances at rank `top_rank` or better per product and category."""
    top_count = F.count("*").alias(f"times_top_{top_rank:d}")
    return (
        history.where(col("rank_position") <= top_rank)
        .groupBy("asin", "category")
        .agg(top_count)
    )


def build_daily_timeline(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one row per product and `day` with a rank or a positive price.

    `listing` holds that day's rank, if any, and `last_price` the forward-filled price.
    """
    listings = history.selectExpr(
        "asin",
        "date(scraped_at) AS day",
        "struct(id, category, rank_position, price_on_date) AS listing",
    )
    valid_prices = prices.where("price > 0").selectExpr(
        "asin", "price_date AS day", "struct(price_date, id, price) AS priced"
    )
    fill_window = (
        Window.partitionBy("asin")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        listings.unionByName(valid_prices, allowMissingColumns=True)
        .groupBy("asin", "day")
        .agg(*named_exprs(listing="min(listing)", priced="max(priced)"))
        .select(
            "asin",
            "day",
            "listing",
            last("priced", True).over(fill_window).alias("last_price"),
        )
    )


def join_product_category(
    rows: DataFrame, products: DataFrame, salt: str = "id"
) -> DataFrame:
    """Add `category` from the product master, dropping rows with no matching product."""
    return salted_join(rows, products.select("asin", "category"), ["asin"], salt=salt)


def deduplicate_category_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the first row per `category` and `review_id`, since product variants share reviews.

    The result is partitioned by `category` and `lane`, so aggregating by them needs no shuffle.
    """

    def deduplicate(hot_rows: DataFrame) -> DataFrame:
        return first_per_key(
            join_product_category(hot_rows, products), ["category", "review_id"], "id"
        )

    categorized = join_product_category(
        preaggregate_hot_keys(reviews, "review_id", deduplicate), products
    )
    hot_categories = (
        None
        if fits_broadcast(reviews)
        else find_hot_groups(reviews, products, "asin", "category")
    )
    partitioned = gather(
        categorized.drop("asin"), "category", hot_categories, salt="review_id"
    )
    return first_per_key(partitioned, ["category", "lane", "review_id"], "id")


def count_reviews_by_country(reviews: DataFrame) -> DataFrame:
    """Count `reviews` per product and country, excluding null countries."""
    with_country = reviews.where("country IS NOT NULL")
    return with_country.groupBy("asin", "country").agg(*named_exprs(reviews="count(*)"))


def build_exact_rank_stats_sql(times: str = "1") -> dict[str, str]:
    """Build SQL for the mean and population standard deviation of ranks, weighted by `times`.

    Both use exact decimal sums, so the results do not depend on summation order.
    """
    count = f"sum({times})"
    total = f"sum({times} * decimal(rank_position))"
    sum_squares = f"sum({times} * decimal(rank_position) * rank_position)"
    return {
        "avg_rank": f"double({total}) / {count}",
        "std_rank": f"sqrt({count} * {sum_squares} - {total} * {total}) / {count}",
    }


def with_median_price(prices: DataFrame) -> DataFrame:
    """Return `get_daily_prices` with each product's lower median price added as `usual_price`.

    The lower median is always an observed price; interpolating could average a correct price with
    a misparsed one.
    """
    median = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY price) OVER (PARTITION BY asin)"
    )
    return get_daily_prices(prices).select(
        "*", *named_exprs(usual_price=f"CAST({median} AS decimal(10,2))")
    )
