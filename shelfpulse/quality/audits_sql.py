"""DuckDB reference queries for the `audits` jobs."""

_RULES = (
    ("feed_asin", "best_sellers", "length(asin) NOT BETWEEN 1 AND 20"),
    ("feed_name", "best_sellers", "coalesce(product_name, '') = ''"),
    ("feed_time", "best_sellers", "scraped_at IS NULL"),
    ("review_rating", "reviews", "rating < 1 OR rating > 5"),
    ("review_id_length", "reviews", "length(review_id) > 50"),
    ("review_country_length", "reviews", "length(country) > 100"),
    ("price_missing", "price_history", "coalesce(price, 0) = 0"),
    (
        "rank_price_flag",
        "product_rank_history",
        "has_price_this_date = (price_on_date IS NULL)",
    ),
    ("details_flag", "products", "has_details = (last_details_scrape IS NULL)"),
    ("price_flag", "products", "has_price_history = (last_price_scrape IS NULL)"),
)
_KEYS = {
    "products": "asin",
    "reviews": "asin, review_id",
    "price_history": "asin, price_date",
    "product_rank_history": "asin, CAST(scraped_at AS DATE)",
    "product_details": "asin, CAST(scraped_at AS DATE)",
    "best_sellers": "category, scraped_at, rank_position",
}

CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rule}' AS rule, count(*) AS checked, count(*) FILTER ({is_violated}) AS violations
    FROM {table}"""
    for rule, table, is_violated in _RULES
)

DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) FILTER (copy = 1) AS distinct_keys, count(*) FILTER (copy = 2) AS repeated_keys,
        count(*) FILTER (copy > 1) AS extra_rows, coalesce(max(copy), 0) AS max_copies
    FROM (SELECT row_number() OVER (PARTITION BY {key}) AS copy FROM {table})"""
    for table, key in _KEYS.items()
)

ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, asin, count(*) AS row_count, min(id) AS first_id
    FROM {table} WHERE asin NOT IN (SELECT asin FROM products) GROUP BY asin"""
    for table in _KEYS
    if table != "products"
)

CATEGORY_LAST_SCRAPE_STATS_SQL = """
WITH newest AS (
    SELECT * FROM best_sellers QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY category)
)
SELECT category, count(id) AS total_products, max(scraped_at) AS last_scrape,
    min(rank_position) AS min_rank, max(rank_position) AS max_rank
FROM (SELECT category FROM category_lists UNION SELECT category FROM best_sellers)
LEFT JOIN newest USING (category)
GROUP BY category
"""
