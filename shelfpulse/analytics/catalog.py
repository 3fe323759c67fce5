"""Exploratory analysis of catalog coverage and product rank volatility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfpulse.analytics.bases import build_exact_rank_stats_sql
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.picks import top_rows
from shelfpulse.operators.running import number_rows
from shelfpulse.sources.schemas import PRODUCTS, RANK_HISTORY, REVIEWS
from shelfpulse.sources.tables import Source, read_table, read_tables

_COVERAGE_METRICS = {
    "pct_with_details": "100 * avg(int(has_details))",
    "pct_with_price_history": "100 * avg(int(has_price_history))",
}


def catalog_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with product and category counts, and detail, price and review coverage."""
    products, reviews = read_tables(spark, source, PRODUCTS, REVIEWS)
    reviewed = reviews.selectExpr("asin", "true AS has_reviews").distinct()
    return products.join(reviewed, "asin", "left").agg(
        *named_exprs(
            products="count(*)",
            categories="count(DISTINCT category)",
            **_COVERAGE_METRICS,
            pct_with_reviews="100 * avg(int(has_reviews IS TRUE))",
        )
    )


def category_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categories by product count, with detail and price history coverage percentages."""
    products = read_table(spark, source, PRODUCTS)
    coverage = products.groupBy("category").agg(
        *named_exprs(products="count(*)", **_COVERAGE_METRICS)
    )
    ranked, _ = number_rows(coverage, desc("products"), "category", number="position")
    return ranked.select("category", "position", "products", *_COVERAGE_METRICS)


def product_rank_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rank mean, median, standard deviation and range per known product, across categories.

    Ranks are pre-aggregated by position, so the input to each product's exact median is bounded by
    the length of the top list rather than the number of observations.
    """
    history, products = read_tables(spark, source, RANK_HISTORY, PRODUCTS)
    moments = build_exact_rank_stats_sql("times")
    metrics = {
        "avg_rank": moments["avg_rank"],
        "median_rank": "percentile(rank_position, 0.5, times)",
        "std_rank": moments["std_rank"],
        "rank_range": "max(rank_position) - min(rank_position)",
        "observations": "sum(times)",
    }
    return (
        history.groupBy("asin", "rank_position")
        .agg(*named_exprs(times="count(*)"))
        .groupBy("asin")
        .agg(*named_exprs(**metrics))
        .join(products, "asin")
        .select("asin", "product_name", "category", *metrics)
    )


def most_volatile_products(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the `count` products with the highest rank standard deviation."""
    stats = product_rank_stats(spark, source)
    order = (F.round("std_rank", 9).desc(), "asin")
    return top_rows(stats, count, *order, position="position").select(
        "position", *stats.columns
    )
