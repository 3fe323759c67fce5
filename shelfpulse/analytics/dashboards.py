"""Tables for the brand, top product and revenue dashboards.

A product's brand is taken from its latest detail row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from shelfpulse.analytics.bases import (
    IN_TOP,
    daily_ranks,
    get_daily_ranks_by_product,
    build_daily_timeline,
    latest_details,
    select_short_names,
)
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import salted_join, with_share
from shelfpulse.operators.picks import top_rows_per_key
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, publish, read_table, read_tables

BRAND_DAILY = Table("analytics", "dashboard_brand_daily", monthly_by="rank_date")


def dashboard_brand_daily(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish rank and price metrics at the dashboard filter grain: category, brand and day."""
    history, details = read_tables(spark, source, RANK_HISTORY, PRODUCT_DETAILS)
    daily_metrics = (
        get_daily_ranks_by_product(history, "price_on_date")
        .join(latest_details(details, "brand"), "asin", "left")
        .groupBy("category", "brand", "rank_date")
        .agg(
            *named_exprs(
                products="count(*)",
                top_ten_products=f"count_if({IN_TOP})",
                best_rank="min(rank_position)",
                avg_rank="avg(rank_position)",
                avg_price="avg(double(price_on_date))",
            )
        )
    )
    return publish(source, output_dir, BRAND_DAILY, daily_metrics)


def dashboard_product_evolution(
    spark: SparkSession,
    source: Source,
    categories: Sequence[str] | None = None,
    brands: Sequence[str] | None = None,
    first_day: date = date(2026, 2, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Return daily ranks and forward-filled prices for the selected products.

    `categories` defaults to all categories, and `brands` to the brand with the most products.
    """
    history, details, prices = read_tables(
        spark, source, RANK_HISTORY, PRODUCT_DETAILS, PRICE_HISTORY
    )
    selected = materialize(
        _filter_to_largest_brands(latest_details(details, "brand"), brands)
    )
    history = history.where(col("scraped_at").cast("date").between(first_day, last_day))
    prices = prices.where(col("price_date") <= last_day)
    timeline = build_daily_timeline(
        *(
            salted_join(df, selected, ["asin"], "left_semi", salt="id")
            for df in (history, prices)
        )
    )
    if categories is not None:
        timeline = timeline.where(col("listing.category").isin(list(categories)))
    return (
        timeline.where("listing IS NOT NULL")
        .join(selected, "asin")
        .selectExpr(
            "asin",
            "day AS rank_date",
            "listing.category",
            "brand",
            "listing.rank_position",
            "last_price.price",
            "last_price.price_date",
        )
    )


def monthly_top_performers(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top products per category and month, by days in the top 10, then mean rank."""
    metrics = {
        "days_top_10": f"count_if({IN_TOP})",
        "days_listed": "count(*)",
        "best_rank": "min(rank_position)",
        "avg_rank": "avg(rank_position)",
    }
    monthly_metrics = (
        daily_ranks(read_table(spark, source, RANK_HISTORY))
        .groupBy(
            "category", *named_exprs(month_start="trunc(rank_date, 'month')"), "asin"
        )
        .agg(*named_exprs(**metrics))
    )
    order = (desc("days_top_10"), "avg_rank", "asin")
    top_products = top_rows_per_key(
        monthly_metrics, ["category", "month_start"], count, *order, position="position"
    )
    return top_products.select("category", "month_start", "position", "asin", *metrics)


def brand_strength(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each brand's share of top-10 days and its average rank volatility, per category."""
    history, details = read_tables(spark, source, RANK_HISTORY, PRODUCT_DETAILS)
    product_metrics = (
        daily_ranks(history)
        .groupBy("category", "asin")
        .agg(
            *named_exprs(
                days="count(*)",
                top_days=f"count_if({IN_TOP})",
                std="stddev_pop(rank_position)",
            )
        )
    )
    product_brands = latest_details(details, "brand").where("brand IS NOT NULL")
    brand_metrics = materialize(
        product_metrics.join(product_brands, "asin")
        .groupBy("category", "brand")
        .agg(
            *named_exprs(
                products="count(*)",
                listed_days="sum(days)",
                top_ten_days="sum(top_days)",
                avg_volatility="avg(std)",
            )
        )
    )
    shares = with_share(
        brand_metrics, ["category"], "top_ten_days", "top_ten_share", salt="brand"
    )
    return shares.select(*brand_metrics.columns[:-1], "top_ten_share", "avg_volatility")


def revenue_dashboard(
    spark: SparkSession,
    source: Source,
    leader_daily_units: float = 100.0,
    rank_decay: float = 0.8,
) -> DataFrame:
    """Estimate units and revenue by category, brand and day, with the top product by revenue.

    Top lists provide ranks, not sales. Sales roughly follow a power law in rank (Chevalier and
    Goolsbee, 2003), so daily units are estimated as `leader_daily_units / rank ** rank_decay`.
    Calibrate `leader_daily_units` for absolute values; it does not affect `revenue_share` within a
    category and day. The price comes from the rank row, falling back to the last known price.
    Products with neither contribute only to `products` and `estimated_units`.
    """
    history, details, prices, products = read_tables(
        spark, source, RANK_HISTORY, PRODUCT_DETAILS, PRICE_HISTORY, PRODUCTS
    )
    units = (
        f"{leader_daily_units} * pow(greatest(listing.rank_position, 1), {-rank_decay})"
    )
    sales = (
        build_daily_timeline(history, prices)
        .where("listing IS NOT NULL")
        .join(latest_details(details, "brand"), "asin", "left")
        .join(select_short_names(products), "asin", "left")
        .select(
            "*",
            *named_exprs(
                price="if(listing.price_on_date > 0, listing.price_on_date, last_price.price)",
                units=units,
            ),
        )
    )
    brand_metrics = sales.groupBy(
        "listing.category", "brand", *named_exprs(rank_date="day")
    ).agg(
        *named_exprs(
            products="count(*)",
            priced_products="count(price)",
            avg_price="avg(double(price))",
            estimated_units="sum(units)",
            estimated_revenue="sum(units * price)",
            top="min(if(price IS NULL, NULL, struct(-units * price, asin, product_name)))",
        )
    )
    group_keys = ["category", "rank_date"]
    shares = with_share(
        materialize(brand_metrics),
        group_keys,
        "estimated_revenue",
        "revenue_share",
        salt="brand",
    )
    return shares.select(
        *brand_metrics.columns[:-1],
        "revenue_share",
        *named_exprs(top_asin="top.asin", top_product_name="top.product_name"),
    )


def _filter_to_largest_brands(
    product_brands: DataFrame, brands: Sequence[str] | None
) -> DataFrame:
    if brands is not None:
        return product_brands.where(col("brand").isin(list(brands)))
    product_brands = product_brands.where("brand IS NOT NULL")
    largest_brand = (
        product_brands.groupBy("brand").count().orderBy(desc("count"), "brand").limit(1)
    )
    return product_brands.join(broadcast(largest_brand), "brand", "left_semi")
