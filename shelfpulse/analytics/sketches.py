"""Approximate aggregations using fixed-size sketches, for tables too large to shuffle cheaply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    map_from_arrays,
    percentile_approx,
)

from shelfpulse.analytics.bases import join_product_category
from shelfpulse.functions.columns import named_exprs
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCTS,
    RANK_HISTORY,
    REVIEWS,
    Table,
)
from shelfpulse.sources.tables import Source, publish, read_table, read_tables

REACH_SKETCHES = Table("analytics", "category_reach_sketches")

PERCENTILES = (5, 25, 50, 75, 95)

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def approx_category_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct ranked products by category and month, with subtotals and a grand total.

    Writes one HyperLogLog sketch per category and month and merges them for the totals. Later
    rollups can also merge the sketches without rescanning the history.
    """
    sketches = (
        read_table(spark, source, RANK_HISTORY)
        .groupBy(
            "category", *named_exprs(month_start="trunc(date(scraped_at), 'month')")
        )
        .agg(
            *named_exprs(
                observations="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(asin), {_REGISTER_BITS})",
            )
        )
    )
    return (
        publish(source, output_dir, REACH_SKETCHES, sketches)
        .cube("category", "month_start")
        .agg(
            *named_exprs(
                scope="array('category_month', 'category', 'month', 'all')[int(grouping_id())]",
                observations="sum(observations)",
                products="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .select("scope", "category", "month_start", "observations", "products")
    )


def approx_price_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate price percentiles per category, with relative rank error at most 1 / `accuracy`."""
    prices, products = read_tables(spark, source, PRICE_HISTORY, PRODUCTS)
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = percentile_approx(col("price").cast("double"), probabilities, accuracy)
    return (
        join_product_category(prices.where("price IS NOT NULL"), products)
        .groupBy("category")
        .agg(
            *named_exprs(n="count(*)"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("prices"),
        )
        .selectExpr("category", "n", "explode(prices) AS (pct, price)")
        .select("category", "pct", "n", "price")
    )


def approx_most_reviewed(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Return the products that account for more than `min_share` of all reviews.

    A frequent-items sketch yields at most 2 / `min_share` candidates with no false negatives. A
    second scan counts only those candidates, so long-tail products are never shuffled.
    """
    reviews = read_table(spark, source, REVIEWS).select("asin")
    frequent_items = reviews.freqItems(["asin"], min_share / 2)
    candidates = frequent_items.selectExpr("explode(asin_freqItems) AS asin")
    return (
        reviews.join(broadcast(candidates), "asin", "left_semi")
        .groupBy("asin")
        .agg(*named_exprs(review_count="count(*)"))
        .withColumn("total_reviews", reviews.agg(count("*")).scalar())
        .where(col("review_count") > col("total_reviews") * min_share)
    )
