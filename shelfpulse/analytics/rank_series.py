"""Time series analytics on daily ranks.

All windows run over rows already reduced to daily grain, so partition size is bounded by the number
of days rather than by how often a product or category was scraped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag

from shelfpulse.analytics.bases import IN_TOP, daily_ranks, build_daily_timeline
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import with_size_stats, salted_join
from shelfpulse.rules.ranks import with_rank_date
from shelfpulse.sources.schemas import PRICE_HISTORY, RANK_HISTORY, Table
from shelfpulse.sources.tables import Source, publish, read_table, read_tables

DAILY_PANEL = Table("analytics", "daily_product_panel", monthly_by="panel_date")

# Window over the daily ranks of one product in one category.
SERIES_WINDOW = "PARTITION BY asin, category ORDER BY unix_date(rank_date)"


def daily_product_panel(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one row per product and calendar day from its first to its last ranked date.

    Rank is null on unranked days. Price is forward-filled, with its age in `price_age_days`.
    """
    history, prices = read_tables(spark, source, RANK_HISTORY, PRICE_HISTORY)
    ranked_day = "if(listing IS NULL, NULL, day)"
    intervals = build_daily_timeline(history, prices).select(
        "*",
        *named_exprs(
            first_day=f"greatest(day, min({ranked_day}) OVER (PARTITION BY asin))",
            last_ranked=f"max({ranked_day}) OVER (PARTITION BY asin)",
            next_day="lead(day) OVER (PARTITION BY asin ORDER BY day)",
        ),
    )
    panel = (
        intervals.where("day = first_day AND day <= last_ranked")
        .selectExpr(
            "*",
            "explode(sequence(day, least(next_day - 1, last_ranked))) AS panel_date",
        )
        .select(
            "asin",
            "panel_date",
            *named_exprs(
                category="if(panel_date = day, listing.category, NULL)",
                rank_position="if(panel_date = day, listing.rank_position, NULL)",
                price="last_price.price",
                price_age_days="datediff(panel_date, last_price.price_date)",
            ),
        )
    )
    return publish(source, output_dir, DAILY_PANEL, panel)


def rank_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily ranks with the gain since the previous listing and a 7-day moving average."""
    return daily_ranks(read_table(spark, source, RANK_HISTORY)).select(
        "*",
        *named_exprs(
            previous_rank=f"lag(rank_position) OVER ({SERIES_WINDOW})",
            gap_days=f"datediff(rank_date, lag(rank_date) OVER ({SERIES_WINDOW}))",
            places_gained=f"lag(rank_position) OVER ({SERIES_WINDOW}) - rank_position",
            avg_rank_7d=f"avg(rank_position) OVER ({SERIES_WINDOW} RANGE 6 PRECEDING)",
        ),
    )


def top_ten_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each product's streaks of consecutive days in a category's top 10.

    Only days on which the category was scraped count, so a missed crawl does not break a streak.
    """
    history = with_rank_date(read_table(spark, source, RANK_HISTORY))
    scrape_dates = (
        history.select("category", "rank_date")
        .distinct()
        .select(
            "*",
            *named_exprs(
                age="row_number() OVER (PARTITION BY category ORDER BY rank_date DESC)"
            ),
        )
    )
    top_ten_days = (
        history.where(IN_TOP).select("category", "rank_date", "asin").distinct()
    )
    # Gaps and islands: `age` minus the product's row number is constant within a streak.
    streak_id = "age - row_number() OVER (PARTITION BY category, asin ORDER BY age)"
    return (
        salted_join(
            top_ten_days,
            with_size_stats(scrape_dates),
            ["category", "rank_date"],
            salt="asin",
        )
        .select("*", *named_exprs(streak=streak_id))
        .groupBy("category", "asin", "streak")
        .agg(
            *named_exprs(
                start_date="min(rank_date)",
                end_date="max(rank_date)",
                list_days="count(*)",
                ongoing="min(age) = 1",
            )
        )
        .drop("streak")
    )


def list_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Count product entries, exits and first appearances per category and scrape date.

    Avoids set comparisons by computing each product's last-seen date. A product counts as retained
    if that date equals the category's previous scrape date.
    """
    history = with_rank_date(read_table(spark, source, RANK_HISTORY))
    category_window = Window.partitionBy("category").orderBy("rank_date")
    retained_count = "if(latest.last_seen = previous_date, latest.products, 0)"
    return (
        history.select("category", "asin", "rank_date")
        .distinct()
        .select(
            "category",
            "rank_date",
            *named_exprs(last_seen=f"lag(rank_date) OVER ({SERIES_WINDOW})"),
        )
        .groupBy("category", "rank_date", "last_seen")
        .agg(*named_exprs(products="count(*)"))
        .groupBy("category", "rank_date")
        .agg(
            *named_exprs(
                latest="max(struct(last_seen, products))",
                debuts="sum(if(last_seen IS NULL, products, 0))",
                products="sum(products)",
            )
        )
        .withColumns(
            {
                "previous_date": lag("rank_date").over(category_window),
                "previous_products": lag("products").over(category_window),
            }
        )
        .select(
            "category",
            "rank_date",
            "previous_date",
            "products",
            *named_exprs(
                entered=f"if(previous_date IS NULL, NULL, products - {retained_count})",
                exited=f"previous_products - {retained_count}",
            ),
            "debuts",
        )
    )
