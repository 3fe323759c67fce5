"""DuckDB reference queries for the `dashboards` jobs with default parameters."""

from shelfpulse.analytics.bases_sql import DAILY_RANKS, LATEST_DETAILS, PRICES

DASHBOARD_BRAND_DAILY_SQL = f"""
WITH {DAILY_RANKS}, {LATEST_DETAILS}
SELECT category, brand, rank_date, count(*) AS products,
    count(*) FILTER (rank_position <= 10) AS top_ten_products, min(rank_position) AS best_rank,
    avg(rank_position) AS avg_rank, avg(CAST(price_on_date AS DOUBLE)) AS avg_price
FROM daily_ranks LEFT JOIN latest_details USING (asin) GROUP BY ALL
"""

DASHBOARD_PRODUCT_EVOLUTION_SQL = f"""
WITH {DAILY_RANKS}, {LATEST_DETAILS}, {PRICES},
largest AS (
    SELECT brand FROM latest_details WHERE brand IS NOT NULL
    GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1
)
SELECT r.asin, rank_date, category, brand, rank_position, p.price, p.price_date
FROM daily_ranks r
JOIN latest_details d ON d.asin = r.asin
ASOF LEFT JOIN prices p ON p.asin = r.asin AND r.rank_date >= p.price_date
WHERE brand IN (SELECT brand FROM largest)
    AND rank_date BETWEEN DATE '2026-02-01' AND DATE '2026-03-31'
"""

MONTHLY_TOP_PERFORMERS_SQL = f"""
WITH {DAILY_RANKS},
months AS (
    SELECT category, CAST(date_trunc('month', rank_date) AS DATE) AS month_start, asin,
        count(*) FILTER (rank_position <= 10) AS days_top_10, count(*) AS days_listed,
        min(rank_position) AS best_rank, avg(rank_position) AS avg_rank
    FROM daily_ranks GROUP BY ALL
)
SELECT category, month_start,
    CAST(row_number() OVER (
        PARTITION BY category, month_start ORDER BY days_top_10 DESC, avg_rank, asin
    ) AS INTEGER) AS position,
    asin, days_top_10, days_listed, best_rank, avg_rank
FROM months QUALIFY position <= 10
"""

BRAND_STRENGTH_SQL = f"""
WITH {DAILY_RANKS}, {LATEST_DETAILS},
per_product AS (
    SELECT category, brand, asin, count(*) AS days, count(*) FILTER (rank_position <= 10) AS top,
        stddev_pop(rank_position) AS volatility
    FROM daily_ranks JOIN latest_details USING (asin) WHERE brand IS NOT NULL GROUP BY ALL
)
SELECT category, brand, count(*) AS products, CAST(sum(days) AS BIGINT) AS listed_days,
    CAST(sum(top) AS BIGINT) AS top_ten_days,
    sum(top) / nullif(sum(sum(top)) OVER (PARTITION BY category), 0) AS top_ten_share,
    avg(volatility) AS avg_volatility
FROM per_product GROUP BY category, brand
"""

REVENUE_DASHBOARD_SQL = f"""
WITH {DAILY_RANKS}, {LATEST_DETAILS}, {PRICES},
sales AS (
    SELECT r.category, d.brand, rank_date, r.asin, split_part(m.product_name, ',', 1) AS name,
        CAST(CASE WHEN price_on_date > 0 THEN price_on_date ELSE p.price END AS DOUBLE) AS paid,
        100 * pow(greatest(rank_position, 1), -0.8) AS units
    FROM daily_ranks r
    ASOF LEFT JOIN prices p ON p.asin = r.asin AND r.rank_date >= p.price_date
    LEFT JOIN latest_details d ON d.asin = r.asin
    LEFT JOIN products m ON m.asin = r.asin
)
SELECT category, brand, rank_date, count(*) AS products, count(paid) AS priced_products,
    avg(paid) AS avg_price, sum(units) AS estimated_units, sum(units * paid) AS estimated_revenue,
    sum(units * paid) / sum(sum(units * paid)) OVER (PARTITION BY category, rank_date)
        AS revenue_share,
    first(asin ORDER BY units * paid DESC, asin) FILTER (paid IS NOT NULL) AS top_asin,
    first(name ORDER BY units * paid DESC, asin) FILTER (paid IS NOT NULL) AS top_product_name
FROM sales GROUP BY category, brand, rank_date
"""
