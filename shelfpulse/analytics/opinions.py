"""Tables for the reviews dashboard: star ratings, review volume, countries and shared reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, posexplode

from shelfpulse.analytics.bases import (
    IN_TOP,
    latest_details,
    count_reviews_by_country,
    join_product_category,
)
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.numbers import parse_star_shares
from shelfpulse.operators.graphs import connected_components
from shelfpulse.operators.joins import salted_join, with_share
from shelfpulse.sources.schemas import PRODUCT_DETAILS, PRODUCTS, RANK_HISTORY, REVIEWS
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, read_table, read_tables


def star_distribution_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's mean star distribution, unweighted and weighted by rating count.

    Includes only products whose latest detail row has a complete distribution that is not all zero.
    """
    products, details = read_tables(spark, source, PRODUCTS, PRODUCT_DETAILS)
    weight = "if(total_reviews > 0, total_reviews, NULL)"
    return (
        latest_details(details, "rating_distribution", "total_reviews")
        .join(products, "asin")
        .select(
            "category",
            "total_reviews",
            posexplode(parse_star_shares("rating_distribution")),
        )
        .groupBy("category", *named_exprs(stars="pos + 1"))
        .agg(
            *named_exprs(
                products="count(*)",
                avg_pct="avg(col)",
                weighted_pct=f"sum(col * {weight}) / sum({weight})",
            )
        )
    )


def review_rating_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate review counts, ratings and verified-purchase share by category and review month."""
    reviews, products = read_tables(spark, source, REVIEWS, PRODUCTS)
    valid_rating = "if(rating BETWEEN 1 AND 5, rating, NULL)"
    return (
        join_product_category(reviews.where("review_date IS NOT NULL"), products)
        .groupBy("category", *named_exprs(month_start="trunc(review_date, 'month')"))
        .agg(
            *named_exprs(
                review_count="count(*)",
                positive="count_if(rating IN (4, 5))",
                neutral="count_if(rating = 3)",
                negative="count_if(rating IN (1, 2))",
                unrated=f"count(*) - count({valid_rating})",
                avg_rating=f"avg({valid_rating})",
                verified_share="count_if(verified_purchase) / count(*)",
            )
        )
    )


def rating_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratings gained per day between each product's first and last scrape.

    Rating counts track sales, so this is a rank-independent proxy for demand. Requires scrapes on
    at least two distinct days.
    """
    return (
        read_table(spark, source, PRODUCT_DETAILS)
        .where("total_reviews IS NOT NULL AND scraped_at IS NOT NULL")
        .groupBy("asin")
        .agg(
            *named_exprs(
                first_date="date(min(scraped_at))",
                last_date="date(max(scraped_at))",
                first_ratings="min_by(total_reviews, struct(scraped_at, id))",
                last_ratings="max_by(total_reviews, struct(scraped_at, id))",
                ratings_per_day="""try_divide(
                    double(last_ratings) - first_ratings, datediff(last_date, first_date))""",
            )
        )
        .where("first_date < last_date")
    )


def country_category_preference(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's review share and top-10 product review count by category.

    A `lift` above 1 means the category's review share is higher in that country than overall.
    """
    reviews, products, history = read_tables(
        spark, source, REVIEWS, PRODUCTS, RANK_HISTORY
    )
    top_products = (
        history.where(IN_TOP).selectExpr("asin", "true AS reached_top").distinct()
    )
    catalog = products.select("asin", "category").join(top_products, "asin", "left")
    review_counts = materialize(
        salted_join(
            count_reviews_by_country(reviews), catalog, ["asin"], salt="country"
        )
        .groupBy("country", "category")
        .agg(
            *named_exprs(
                review_count="sum(reviews)",
                top_ten_reviews="sum(if(reached_top, reviews, 0))",
            )
        )
    )
    category_totals = review_counts.groupBy("category").agg(
        *named_exprs(reviews="sum(review_count)")
    )
    baseline_shares = with_share(
        category_totals, [], "reviews", "usual_share", salt="category"
    )
    country_shares = with_share(
        review_counts, ["country"], "review_count", "country_share", salt="category"
    )
    return salted_join(
        country_shares, baseline_shares, ["category"], salt="country"
    ).select(
        *review_counts.columns,
        "country_share",
        *named_exprs(lift="country_share / usual_share"),
    )


def review_sharing_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group products that share reviews (e.g. variants) and count distinct reviews per family.

    A family is a connected component identified by its minimum ASIN. Products sharing a review are
    linked only to their minimum ASIN, not pairwise, so a widely shared review adds just one edge
    per product.
    """
    reviews = read_table(spark, source, REVIEWS)
    reviews_with_id = reviews.where("review_id <> ''")
    review_owners = materialize(
        reviews_with_id.groupBy("review_id").agg(
            *named_exprs(owner="min(asin)", is_shared="count(*) > 1")
        )
    )
    edges = salted_join(
        reviews_with_id, review_owners.where("is_shared"), ["review_id"], salt="id"
    )
    components = connected_components(edges.selectExpr("asin AS a", "owner AS b"))

    family_members = materialize(
        reviews.selectExpr("asin", "1 AS shown", "0 AS owned")
        .union(review_owners.selectExpr("owner", "0", "1"))
        .groupBy("asin")
        .agg(*named_exprs(own_reviews="sum(shown)", owned="sum(owned)"))
        .join(components.toDF("asin", "family"), "asin", "left")
        .withColumn("family", coalesce("family", "asin"))
    )
    family_totals = family_members.groupBy("family").agg(
        *named_exprs(family_size="count(*)", family_reviews="sum(owned)")
    )
    return salted_join(family_members, family_totals, ["family"], salt="asin").select(
        "asin", "family", "family_size", "own_reviews", "family_reviews"
    )
