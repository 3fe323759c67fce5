"""DuckDB reference query for the `setup` job."""

WAREHOUSE_INIT_SQL = """
SELECT 'raw.price_history' AS table_name, strftime(price_date, '%Y-%m') AS partition_name,
    count(*) AS row_count, count(DISTINCT asin) AS products
FROM price_history GROUP BY 2
UNION ALL SELECT 'raw.best_sellers', 'all', count(*), count(DISTINCT asin) FROM best_sellers
UNION ALL SELECT 'raw.product_details', 'all', count(*), count(DISTINCT asin) FROM product_details
UNION ALL SELECT 'raw.reviews', 'all', count(*), count(DISTINCT asin) FROM reviews
UNION ALL SELECT 'core.products', 'all', count(*), count(DISTINCT asin) FROM products
UNION ALL
SELECT 'core.product_rank_history', 'all', count(*), count(DISTINCT asin) FROM product_rank_history
"""
