"""Tables for the exploratory charts of prices, brands and review countries.

They summarise the views `latest_product_rank` and `times_in_top`, which join a product's ranks to
its detail rows. To avoid that fan-out, each row is kept once with its match count as `weight`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from shelfpulse.analytics.bases import (
    count_reviews_by_country,
    filter_to_latest_scrape,
    get_top_products,
    join_product_category,
)
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.distributions import (
    box_plot,
    describe,
    flag_outliers,
    histogram,
)
from shelfpulse.operators.joins import with_size_stats, salted_join
from shelfpulse.operators.picks import top_rows
from shelfpulse.sources.schemas import (
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    REVIEWS,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, publish, read_tables

PRICE_OUTLIERS = Table("analytics", "price_outliers")

TOP_COUNTRY_COUNT = 5

# Source tables of the two views.
VIEW_TABLES = (RANK_HISTORY, PRODUCTS, PRODUCT_DETAILS)

_SUMMARY_KEYS = ["scope", "category", "measure"]
_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def latest_rank_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for the latest ranks and prices, overall and by category."""
    return summarize_latest(
        get_weighted_latest_ranks(*read_tables(spark, source, *VIEW_TABLES))
    )


def price_histogram_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Build a histogram of the latest prices by brand, with separate bins for each category."""
    history, products, details = read_tables(spark, source, *VIEW_TABLES)
    return histogram_by_brand(
        get_weighted_latest_ranks(history, products, details), details
    )


def price_histogram_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Build a histogram of the latest prices by category, with bins shared across categories."""
    return histogram_by_category(
        get_weighted_latest_ranks(*read_tables(spark, source, *VIEW_TABLES))
    )


def price_boxplot(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return quartiles and whiskers of each category's latest prices, and publish the outliers."""
    latest = get_weighted_latest_ranks(*read_tables(spark, source, *VIEW_TABLES))
    box_stats, outliers = compute_box_plots_and_outliers(latest)
    publish(source, output_dir, PRICE_OUTLIERS, outliers)
    return box_stats


def top_ten_price_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Bin the current prices of products that reached a top 10, by category on shared bins."""
    return TopProductCharts(*read_tables(spark, source, *VIEW_TABLES)).price_histogram()


def top_ten_brand_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count products by brand and number of top-10 appearances."""
    return TopProductCharts(*read_tables(spark, source, *VIEW_TABLES)).brand_frequency()


def top_products_review_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Count reviews of products that reached a top 10, by category, for the top countries."""
    *tables, reviews = read_tables(spark, source, *VIEW_TABLES, REVIEWS)
    return TopProductCharts(*tables).review_countries(reviews)


def all_products_review_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Count reviews of all known products, by category, for the top countries."""
    products, reviews = read_tables(spark, source, PRODUCTS, REVIEWS)
    return _filter_top_countries(
        join_product_category(
            count_reviews_by_country(reviews), products, salt="country"
        )
    )


def get_weighted_latest_ranks(
    history: DataFrame, products: DataFrame, details: DataFrame
) -> DataFrame:
    """Materialize the rank rows of `latest_product_rank`, with their price as `value`.

    `weight` counts the product's detail rows and `branded_visits` those with a non-null brand.
    """
    detail_counts = details.groupBy("asin").agg(
        *named_exprs(weight="count(*)", branded_visits="count(brand)")
    )
    latest = filter_to_latest_scrape(history, "asin", "category")
    weighted = salted_join(
        latest, detail_counts.join(products, "asin", "left_semi"), ["asin"], salt="id"
    )
    return materialize(
        weighted.selectExpr(
            *detail_counts.columns,
            "category",
            "rank_position",
            "price_on_date AS value",
        )
    )


def summarize_latest(latest: DataFrame) -> DataFrame:
    """Compute rank and price statistics per group. Groups with no values are kept with `n` = 0."""
    values = latest.selectExpr(
        "weight",
        "stack(2, 'all', '', 'category', category) AS (scope, category)",
        """stack(2, 'rank_position', CAST(rank_position AS decimal(12,2)),
            'price_on_date', CAST(value AS decimal(12,2))) AS (measure, value)""",
    )
    overall = "VALUES ('all', '', 'rank_position'), ('all', '', 'price_on_date')"
    groups = (
        values.select(*_SUMMARY_KEYS).union(latest.sparkSession.sql(overall)).distinct()
    )
    return groups.join(describe(values, _SUMMARY_KEYS), _SUMMARY_KEYS, "left").select(
        "scope",
        *named_exprs(
            category="if(scope = 'all', NULL, category)",
            measure="measure",
            n="coalesce(n, 0)",
        ),
        *named_exprs(**{name: f"double({name})" for name in _STATISTICS}),
    )


def histogram_by_brand(latest: DataFrame, details: DataFrame) -> DataFrame:
    """Bin prices per product, then allocate the counts across the brands in its detail rows."""
    branded = latest.where("branded_visits > 0").selectExpr(
        "category",
        "struct(asin, branded_visits) AS product",
        "value",
        "branded_visits AS weight",
    )
    bin_columns = ["bin", "bin_low", "bin_high"]
    rank_counts = histogram(branded, ["category"], hue="product").selectExpr(
        "category",
        "product.asin",
        *bin_columns,
        "row_count div product.branded_visits AS ranks",
    )
    brand_counts = details.where("brand IS NOT NULL").groupBy("asin", "brand").count()
    return (
        salted_join(
            with_size_stats(rank_counts), brand_counts, ["asin"], salt="category, bin"
        )
        .groupBy("category", "brand", *bin_columns)
        .agg(*named_exprs(row_count="sum(ranks * count)"))
    )


def histogram_by_category(prices: DataFrame) -> DataFrame:
    return histogram(prices, [], hue="category")


def compute_box_plots_and_outliers(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    prices = latest.groupBy("category", "asin", "value").agg(
        *named_exprs(weight="sum(weight)")
    )
    flagged = flag_outliers(prices, ["category"], salt="asin, value")
    outliers = flagged.where("is_outlier").selectExpr(
        "category", "asin", "value AS price"
    )
    return box_plot(flagged, ["category"]), outliers


class TopProductCharts:
    """Builds the `times_in_top` chart tables, reusing both sides of that view's join."""

    def __init__(self, history: DataFrame, products: DataFrame, details: DataFrame):
        self._leaders = get_top_products(history).join(products, "asin", "left_semi")
        detail_rows = details.select(
            "id", "asin", "scraped_at", "brand", *named_exprs(value="price")
        )
        self._last_visits = filter_to_latest_scrape(detail_rows, "asin")

    def price_histogram(self) -> DataFrame:
        return histogram_by_category(materialize(self._weighted_by("value")))

    def brand_frequency(self) -> DataFrame:
        branded = self._weighted_by("brand").where("brand IS NOT NULL")
        return branded.groupBy("brand", "times_top_10").agg(
            *named_exprs(row_count="sum(weight)")
        )

    def review_countries(self, reviews: DataFrame) -> DataFrame:
        counts = count_reviews_by_country(reviews)
        joined = salted_join(counts, self._weighted_by(), ["asin"], salt="country")
        return _filter_top_countries(
            joined.withColumn("reviews", expr("reviews * weight"))
        )

    def _weighted_by(self, *columns: str) -> DataFrame:
        weights = self._last_visits.groupBy("asin", *columns).agg(
            *named_exprs(weight="count(*)")
        )
        return salted_join(self._leaders, weights, ["asin"], salt="category")


def _filter_top_countries(counts: DataFrame) -> DataFrame:
    category_counts = materialize(
        counts.groupBy("country", "category").agg(
            *named_exprs(review_count="sum(reviews)")
        )
    )
    totals = category_counts.groupBy("country").agg(
        *named_exprs(total="sum(review_count)")
    )
    order = (desc("total"), "country")
    top_countries = top_rows(
        totals, TOP_COUNTRY_COUNT, *order, position="country_position"
    )
    return category_counts.join(broadcast(top_countries), "country").select(
        "country", "category", "country_position", "review_count"
    )
