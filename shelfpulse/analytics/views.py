"""Analytics views consumed by dashboards.

A product has one detail row per scrape, so views that join product details fan out to one row per
matching detail row. Use `product_snapshot_latest` for a single row per product.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from shelfpulse.analytics.bases import (
    latest_details,
    filter_to_latest_scrape,
    select_short_names,
    get_top_products,
)
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.text import short_name
from shelfpulse.operators.joins import grid_join, salted_join
from shelfpulse.settings import TOP_RANK
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    REVIEWS,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, read_table, read_tables, resolve

_DETAIL_COLUMNS = ["brand", "price", "avg_rating", "total_reviews"]


def product_rank_timeseries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rank history of each known product by date, with its short name."""
    history, products = read_tables(spark, source, RANK_HISTORY, PRODUCTS)
    return salted_join(
        history, select_short_names(products), ["asin"], salt="id"
    ).selectExpr(
        "asin", "product_name", "category", "rank_position", "date(scraped_at) AS date"
    )


def product_price_timeseries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price history by product and date, without filling missing dates."""
    return read_table(spark, source, PRICE_HISTORY).select(
        "asin", "price_date", "price"
    )


def product_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return all products with their load flags, left-joined to all of their detail rows."""
    products, details = read_tables(spark, source, PRODUCTS, PRODUCT_DETAILS)
    flag_columns = ["has_price_history", "has_details"]
    short_name_col = short_name("product_name").alias("product_name")
    products = products.select("asin", short_name_col, "category", *flag_columns)
    detail_rows = details.select("id", "asin", *_DETAIL_COLUMNS)
    snapshot = _append_unmatched_products(
        salted_join(detail_rows, products, ["asin"], salt="id"), products, detail_rows
    )
    return snapshot.select(
        "asin", "product_name", "category", *_DETAIL_COLUMNS, *flag_columns
    )


def product_snapshot_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per product with its latest details; nulls are not filled from older rows."""
    products, details = read_tables(spark, source, PRODUCTS, PRODUCT_DETAILS)
    return products.join(
        latest_details(details, *_DETAIL_COLUMNS, "scraped_at"), "asin", "left"
    ).select(
        "asin",
        short_name("product_name").alias("product_name"),
        "category",
        *_DETAIL_COLUMNS,
        *named_exprs(details_at="scraped_at"),
    )


def category_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's all-time distinct product count, average rank and average price."""
    return (
        read_table(spark, source, RANK_HISTORY)
        .groupBy("category")
        .agg(
            *named_exprs(
                products="count(DISTINCT asin)",
                avg_rank="avg(rank_position)",
                avg_price="double(sum(price_on_date)) / nullif(count(price_on_date), 0)",
            )
        )
    )


def latest_product_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest rank and price per product and category, with each detail row's brand."""
    history, products, details = read_tables(
        spark, source, RANK_HISTORY, PRODUCTS, PRODUCT_DETAILS
    )
    columns = [
        "asin",
        "product_name",
        "category",
        "rank_position",
        "scraped_at",
        "price_on_date",
    ]
    latest_ranks = filter_to_latest_scrape(history, "asin", "category")
    ranks = salted_join(
        latest_ranks, select_short_names(products), ["asin"], salt="id"
    ).select("id", *columns)
    brands = details.selectExpr("id AS visit_id", "asin", "brand")
    return grid_join(brands, ranks, ["asin"], salts=("visit_id", "id")).select(
        *columns, "brand"
    )


def times_in_top(
    spark: SparkSession, source: Source, top_rank: int = TOP_RANK
) -> DataFrame:
    """Count each product's top-10 appearances per category and join its latest scraped details.

    `top_rank` sets both the rank cutoff and the count column's name, e.g. 3 gives `times_top_3`.
    """
    history, products, details = read_tables(
        spark, source, RANK_HISTORY, PRODUCTS, PRODUCT_DETAILS
    )
    latest_detail_rows = filter_to_latest_scrape(details, "asin")
    top_products = get_top_products(history, top_rank).join(
        select_short_names(products), "asin"
    )
    columns = ["asin", "product_name", f"times_top_{top_rank:d}", "category"]
    return grid_join(
        latest_detail_rows, top_products, ["asin"], salts=("id", "category")
    ).select(*columns, *_DETAIL_COLUMNS, "rating_distribution")


def top_ranked_products_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join `times_in_top` to product reviews to get the country of each review.

    `asin` comes from the review, so it is null for a product without reviews.
    """
    source = resolve(spark, source)
    top_products = times_in_top(spark, source).select(
        "asin", "product_name", "category"
    )
    top_products = materialize(
        top_products.withColumn("copy", monotonically_increasing_id())
    )
    reviews = read_table(spark, source, REVIEWS).select("id", "asin", "country")
    matched = grid_join(reviews, top_products, ["asin"], salts=("id", "copy"))
    return _append_unmatched_products(matched, top_products, reviews).selectExpr(
        "if(id IS NULL, NULL, asin) AS asin", "country", "product_name", "category"
    )


PUBLISHED_VIEWS = (
    product_rank_timeseries,
    product_price_timeseries,
    product_snapshot,
    category_metrics,
    latest_product_rank,
    times_in_top,
    top_ranked_products_reviews,
)


def _append_unmatched_products(
    matched: DataFrame, products: DataFrame, rows: DataFrame
) -> DataFrame:
    """Append products with no matching `asin` in `rows` to the inner join result `matched`.

    This gives left join semantics while using an inner join, which can be salted on either side.
    """
    unmatched = products.join(rows.select("asin").distinct(), "asin", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
