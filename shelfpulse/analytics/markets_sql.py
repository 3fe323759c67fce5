"""DuckDB reference queries for the `markets` jobs with default parameters."""

from shelfpulse.analytics.bases_sql import DAILY_RANKS, LATEST_DETAILS, PRICES
from shelfpulse.analytics.spellings_sql import BRAND_NAMES, COUNTRY_NAMES

CATEGORY_MARKET_REPORT_SQL = f"""
WITH {DAILY_RANKS}, {LATEST_DETAILS}, {PRICES}, {BRAND_NAMES}, {COUNTRY_NAMES},
members AS (
    SELECT category, asin, stddev_pop(rank_position) AS volatility, (
        SELECT CAST(price AS DOUBLE) FROM prices p WHERE p.asin = r.asin
        ORDER BY price_date DESC, id DESC LIMIT 1
    ) AS price
    FROM daily_ranks r GROUP BY category, asin
),
brands AS (
    SELECT category, canonical_brand AS name,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
    FROM daily_ranks JOIN latest_details USING (asin) JOIN brand_names USING (brand)
    WHERE rank_position <= 10 AND canonical_brand IS NOT NULL GROUP BY category, name
),
markets AS (
    SELECT category, canonical_country AS name,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
    FROM (
        SELECT category, country FROM reviews JOIN members USING (asin)
        QUALIFY row_number() OVER (PARTITION BY category, review_id ORDER BY id) = 1
    ) JOIN country_names USING (country)
    WHERE canonical_country IS NOT NULL GROUP BY category, name
)
SELECT * FROM (
    SELECT category, count(*) AS products, avg(volatility) AS avg_volatility,
        median(price) AS median_price, max(price) / min(price) AS price_range_ratio
    FROM members GROUP BY category
) LEFT JOIN (
    SELECT category, first(name ORDER BY share DESC, name) AS leading_brand,
        sum(share * share) AS brand_concentration
    FROM brands GROUP BY category
) USING (category) LEFT JOIN (
    SELECT category, first(name ORDER BY share DESC, name) AS leading_country,
        list_sum(max(share, 5)) AS top_five_country_share
    FROM markets GROUP BY category
) USING (category)
"""

RANK_SALES_CURVE_SQL = f"""
WITH {DAILY_RANKS},
reports AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY asin, sale_date ORDER BY id DESC) = 1
),
points AS (
    SELECT category, ln(units_sold) AS y, ln(rank_position) AS x
    FROM daily_ranks r JOIN reports s ON s.asin = r.asin AND sale_date = rank_date
    WHERE units_sold > 0 AND rank_position > 0
)
SELECT category, count(*) AS reported_days,
    exp(avg(y) - avg(x) * covar_pop(x, y) / nullif(var_pop(x), 0)) AS leader_daily_units,
    -covar_pop(x, y) / nullif(var_pop(x), 0) AS rank_decay, regr_r2(y, x) AS explained_share
FROM points GROUP BY category
"""
