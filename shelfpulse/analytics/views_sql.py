"""Plain DuckDB SQL equivalents of the jobs in `views`."""

from shelfpulse.analytics.bases_sql import LATEST_DETAILS

_SHORT_NAME = "regexp_extract(products.product_name, '^[^,]*') AS product_name"

PRODUCT_RANK_TIMESERIES_SQL = f"""
SELECT asin, {_SHORT_NAME}, h.category, rank_position, CAST(scraped_at AS DATE) AS date
FROM product_rank_history h JOIN products USING (asin)
"""

PRODUCT_PRICE_TIMESERIES_SQL = "SELECT asin, price_date, price FROM price_history"

PRODUCT_SNAPSHOT_SQL = f"""
SELECT asin, {_SHORT_NAME}, category, brand, price, avg_rating, total_reviews,
    has_price_history, has_details
FROM products LEFT JOIN product_details USING (asin)
"""

PRODUCT_SNAPSHOT_LATEST_SQL = f"""
WITH {LATEST_DETAILS}
SELECT asin, {_SHORT_NAME}, category, brand, price, avg_rating, total_reviews,
    scraped_at AS details_at
FROM products LEFT JOIN latest_details USING (asin)
"""

CATEGORY_METRICS_SQL = """
SELECT category, count(DISTINCT asin) AS products, sum(rank_position) / count(*) AS avg_rank,
    CAST(sum(price_on_date) AS DOUBLE) / count(price_on_date) AS avg_price
FROM product_rank_history GROUP BY category
"""

LATEST_PRODUCT_RANK_SQL = f"""
WITH newest AS (
    SELECT * FROM product_rank_history
    QUALIFY rank() OVER (PARTITION BY asin, category ORDER BY scraped_at DESC) = 1
)
SELECT asin, {_SHORT_NAME}, newest.category, rank_position, newest.scraped_at, price_on_date, brand
FROM newest JOIN products USING (asin) JOIN product_details USING (asin)
"""

TIMES_IN_TOP_SQL = f"""
WITH leaders AS (
    SELECT asin, category, count(*) AS times_top_10
    FROM product_rank_history WHERE rank_position <= 10 GROUP BY asin, category
),
last_visits AS (
    SELECT * FROM product_details QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY asin)
)
SELECT asin, {_SHORT_NAME}, times_top_10, leaders.category, brand, price, avg_rating,
    total_reviews, rating_distribution
FROM leaders JOIN products USING (asin) JOIN last_visits USING (asin)
"""

TOP_RANKED_PRODUCTS_REVIEWS_SQL = f"""
SELECT r.asin, country, product_name, category
FROM ({TIMES_IN_TOP_SQL}) leader LEFT JOIN reviews r ON r.asin = leader.asin
"""
