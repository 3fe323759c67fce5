"""DuckDB reference queries for the `anomalies` jobs with default parameters."""

from shelfpulse.analytics.bases_sql import PRICES, PRICES_WITH_MEDIAN

PRICE_ANOMALY_AUDIT_SQL = f"""
WITH {PRICES}, {PRICES_WITH_MEDIAN}
SELECT asin, price_date, price, usual / 100 AS median_price,
    CASE WHEN cents BETWEEN 50 * usual AND 200 * usual
        THEN CAST((cents + 50) // 100 * 0.01 AS DECIMAL(10, 2)) END AS likely_price
FROM prices_with_usual WHERE greatest(cents, usual) >= 10 * least(cents, usual)
"""

CRAWL_GAP_REPORT_SQL = """
WITH days AS (SELECT DISTINCT category, CAST(scraped_at AS DATE) AS day FROM product_rank_history),
gaps AS (
    SELECT a.category, a.day AS last_listed_on, b.day AS resumed_on,
        CAST(coalesce(b.day, (SELECT max(day) FROM days)) - a.day AS INTEGER) AS gap_days,
        median(b.day - a.day) OVER (PARTITION BY a.category) AS usual_gap_days
    FROM days a ASOF LEFT JOIN days b ON a.category = b.category AND a.day < b.day
)
SELECT *, CAST(floor(gap_days / usual_gap_days - 0.5) AS INTEGER) AS missed_runs
FROM gaps WHERE gap_days >= 1.5 * usual_gap_days
"""
