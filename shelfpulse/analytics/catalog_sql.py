"""DuckDB reference queries for the `catalog` jobs."""

CATALOG_OVERVIEW_SQL = """
SELECT count(*) AS products, count(DISTINCT category) AS categories,
    100 * count(*) FILTER (has_details) / nullif(count(*), 0) AS pct_with_details,
    100 * count(*) FILTER (has_price_history) / nullif(count(*), 0) AS pct_with_price_history,
    100 * count(*) FILTER (asin IN (SELECT asin FROM reviews)) / nullif(count(*), 0)
        AS pct_with_reviews
FROM products
"""

CATEGORY_COVERAGE_SQL = """
SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) AS position,
    count(*) AS products, 100 * count(*) FILTER (has_details) / count(*) AS pct_with_details,
    100 * count(*) FILTER (has_price_history) / count(*) AS pct_with_price_history
FROM products GROUP BY category
"""

PRODUCT_RANK_STATS_SQL = """
WITH ranks AS (
    SELECT asin, avg(rank_position) AS avg_rank, median(rank_position) AS median_rank,
        stddev_pop(rank_position) AS std_rank,
        max(rank_position) - min(rank_position) AS rank_range, count(*) AS observations
    FROM product_rank_history GROUP BY asin
)
SELECT asin, product_name, category, ranks.* EXCLUDE (asin) FROM products JOIN ranks USING (asin)
"""

MOST_VOLATILE_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(std_rank, 9) DESC, asin) AS INTEGER) AS position, *
FROM ({PRODUCT_RANK_STATS_SQL}) QUALIFY position <= 5
"""
