"""The product master: one row per product with its latest listing and scrape status."""

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import named_exprs

LISTING_COLUMNS = [
    "asin",
    "product_name",
    "product_url",
    "category",
    "created_at",
    "updated_at",
]

# Maximum product key length that the warehouse accepts, in characters.
MAX_ASIN_LENGTH = 20


def upsert_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert `feed` into the product master and return it with each product's `action`.

    Name, URL and category are updated at most once a day, from that day's first row, so only the
    first row of a product's latest day matters. Timestamps use event time rather than load time,
    so the result does not depend on when or in how many batches the rows are loaded.
    """
    listing_struct = "struct(product_name, coalesce(product_url, '') AS product_url, category, scraped_at)"
    listings = feed.groupBy("asin").agg(
        *named_exprs(
            listed=f"max_by({listing_struct}, struct(date(scraped_at), -id))",
            first_listed_at="min_by(scraped_at, id)",
        )
    )
    action = """CASE
        WHEN updated_at IS NULL THEN 'inserted'
        WHEN date(listed.scraped_at) > date(updated_at) THEN 'updated'
        ELSE 'unchanged'
    END"""
    return (
        products.join(listings, "asin", "full")
        .select("*", *named_exprs(action=action))
        .select(
            "asin",
            *named_exprs(
                product_name="if(action = 'unchanged', product_name, listed.product_name)",
                product_url="if(action = 'unchanged', product_url, listed.product_url)",
                category="if(action = 'unchanged', category, listed.category)",
                has_details="coalesce(has_details, false)",
                has_price_history="coalesce(has_price_history, false)",
                last_details_scrape="last_details_scrape",
                last_price_scrape="last_price_scrape",
                created_at="coalesce(created_at, first_listed_at)",
                updated_at="if(action = 'unchanged', updated_at, listed.scraped_at)",
            ),
            "action",
        )
    )


def update_scrape_status(
    products: DataFrame, details: DataFrame, prices: DataFrame
) -> DataFrame:
    """Update product flags and timestamps monotonically from the saved `details` and `prices`."""
    scrape_summary = (
        details.selectExpr("asin", "true AS is_detail", "scraped_at AS saved_at")
        .union(prices.selectExpr("asin", "false", "inserted_at"))
        .groupBy("asin")
        .agg(
            *named_exprs(
                any_detail="bool_or(is_detail)",
                any_price="bool_or(NOT is_detail)",
                detail_at="max(if(is_detail, saved_at, NULL))",
                price_at="max(if(is_detail, NULL, saved_at))",
            )
        )
    )
    update_exprs = {
        "has_details": "has_details OR any_detail IS TRUE",
        "has_price_history": "has_price_history OR any_price IS TRUE",
        "last_details_scrape": "greatest(last_details_scrape, detail_at)",
        "last_price_scrape": "greatest(last_price_scrape, price_at)",
        "updated_at": """greatest(
            updated_at, last_details_scrape, last_price_scrape, detail_at, price_at)""",
    }
    columns = {name: update_exprs.get(name, name) for name in products.columns}
    return products.join(scrape_summary, "asin", "left").select(*named_exprs(**columns))
