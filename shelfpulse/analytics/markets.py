"""Category market analytics: size, prices, brands, review countries and rank-to-sales curves."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shelfpulse.analytics.bases import (
    deduplicate_category_reviews,
    daily_ranks,
    get_daily_ranks_by_product,
    latest_details,
)
from shelfpulse.analytics.spellings import brand_names, country_names
from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.distributions import describe
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.picks import top_rows_per_key
from shelfpulse.settings import TOP_RANK
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCT_SALES,
    RANK_HISTORY,
    REVIEWS,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, publish, read_tables

MARKET_REPORT = Table("analytics", "category_market_report", split_by="category")


def category_market_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each category's size, rank volatility, price stats, top brand and top review countries.

    A category includes every product ever ranked in it. `brand_concentration` is the Herfindahl
    index of top-10 days by brand. Brand and country names are canonicalized first.
    """
    history, prices, details, reviews = read_tables(
        spark, source, RANK_HISTORY, PRICE_HISTORY, PRODUCT_DETAILS, REVIEWS
    )
    rank_aggs = named_exprs(
        volatility="stddev_pop(rank_position)",
        top_days=f"count_if(rank_position <= {TOP_RANK})",
    )
    category_products = materialize(
        get_daily_ranks_by_product(history).groupBy("category", "asin").agg(*rank_aggs)
    )
    category_stats = category_products.groupBy("category").agg(
        *named_exprs(products="count(*)", avg_volatility="avg(volatility)")
    )
    metric_dfs = run_in_parallel(
        spark,
        lambda: _compute_price_stats(category_products, prices),
        lambda: _get_top_brands(category_products, details),
        lambda: _get_top_countries(category_products, reviews),
    )
    report = reduce(
        lambda acc, df: acc.join(df, "category", "left"), metric_dfs, category_stats
    )
    return publish(source, output_dir, MARKET_REPORT, report)


def rank_sales_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a power law of seller-reported daily units against rank for each category.

    `leader_daily_units` and `rank_decay` are inputs to `revenue_dashboard`; both are null with fewer
    than two distinct ranks. Uses the latest report per product and day, if its units are positive.
    """
    history, sales = read_tables(spark, source, RANK_HISTORY, PRODUCT_SALES)
    daily_sales = sales.groupBy("asin", *named_exprs(rank_date="sale_date")).agg(
        *named_exprs(units="max_by(units_sold, id)")
    )
    regression_args = "ln(units), ln(rank_position)"
    return (
        daily_ranks(history)
        .join(daily_sales, ["asin", "rank_date"])
        .where("units > 0 AND rank_position > 0")
        .groupBy("category")
        .agg(
            *named_exprs(
                reported_days="count(*)",
                leader_daily_units=f"exp(regr_intercept({regression_args}))",
                rank_decay=f"-regr_slope({regression_args})",
                explained_share=f"regr_r2({regression_args})",
            )
        )
    )


def _compute_price_stats(category_products: DataFrame, prices: DataFrame) -> DataFrame:
    latest_prices = (
        prices.where("price > 0")
        .groupBy("asin")
        .agg(*named_exprs(value="max_by(price, struct(price_date, id))", weight="1L"))
    )
    category_prices = materialize(
        category_products.join(latest_prices, "asin").select(
            "category", "value", "weight"
        )
    )
    return describe(category_prices, ["category"]).select(
        "category",
        *named_exprs(
            median_price="double(median)",
            price_range_ratio="double(max_value) / double(min_value)",
        ),
    )


def _get_top_brands(category_products: DataFrame, details: DataFrame) -> DataFrame:
    top_products = category_products.where("top_days > 0").join(
        latest_details(details, "brand"), "asin"
    )
    return (
        salted_join(top_products, brand_names(details).dropna(), ["brand"], salt="asin")
        .groupBy("category", "canonical_brand")
        .agg(*named_exprs(days="sum(top_days)"))
        .groupBy("category")
        .agg(
            *named_exprs(
                leading_brand="min(struct(-days, canonical_brand)).canonical_brand",
                brand_concentration="sum(pow(days, 2)) / pow(sum(days), 2)",
            )
        )
    )


def _get_top_countries(category_products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each category's top review country and the review share of its top five countries.

    Reviews are deduplicated within each category because product variants share them.
    """
    deduped_reviews = deduplicate_category_reviews(
        reviews.select("id", "asin", "review_id", "country"), category_products
    )
    country_counts = materialize(
        salted_join(
            deduped_reviews.groupBy("category", "country").count(),
            materialize(country_names(reviews).dropna()),
            ["country"],
            salt="category",
        )
        .groupBy("category", "canonical_country")
        .agg(*named_exprs(reviews="sum(count)"))
    )
    order_by = desc("reviews"), "canonical_country"
    return (
        top_rows_per_key(country_counts, ["category"], 5, *order_by, position="place")
        .groupBy("category")
        .agg(
            *named_exprs(
                leading_country="min_by(canonical_country, place)",
                top_five="sum(reviews)",
            )
        )
        .join(
            country_counts.groupBy("category").agg(*named_exprs(total="sum(reviews)")),
            "category",
        )
        .select(
            "category",
            "leading_country",
            *named_exprs(top_five_country_share="top_five / total"),
        )
    )
