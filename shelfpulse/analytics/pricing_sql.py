"""DuckDB reference queries for the `pricing` jobs."""

from shelfpulse.analytics.bases_sql import DAILY_RANKS, PRICES, PRICES_WITH_MEDIAN

PRICE_CHANGE_EVENTS_SQL = f"""
WITH {PRICES}
SELECT p.asin, p.price_date, p.price, b.price_date AS previous_date, b.price AS previous_price,
    100 * CAST(p.price - b.price AS DOUBLE) / b.price AS change_pct,
    NOT EXISTS (
        SELECT 1 FROM prices e
        WHERE e.asin = p.asin AND e.price_date < p.price_date AND e.price <= p.price) AS is_new_low
FROM prices p ASOF JOIN prices b ON p.asin = b.asin AND p.price_date > b.price_date
WHERE p.price - b.price <> 0
"""

DISCOUNT_EPISODES_SQL = f"""
WITH {PRICES}, {PRICES_WITH_MEDIAN},
cuts AS (
    SELECT *, (
        SELECT min(n.price_date) FROM prices_with_usual n
        WHERE n.asin = p.asin AND n.price_date > p.price_date AND 10 * n.cents >= 9 * n.usual
    ) AS ended_by
    FROM prices_with_usual p WHERE 10 * cents < 9 * usual
)
SELECT asin, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS observations,
    min(price) AS lowest_price, max(100 * (1 - cents / usual)) AS deepest_cut_pct,
    ended_by IS NULL AS ongoing
FROM cuts GROUP BY asin, ended_by
"""

CATEGORY_PRICE_TREND_SQL = f"""
WITH {PRICES},
weeks AS (
    SELECT category, CAST(date_trunc('week', price_date) AS DATE) AS week_start,
        count(*) AS observations, count(DISTINCT asin) AS products,
        avg(CAST(price AS DOUBLE)) AS avg_price, median(CAST(price AS DOUBLE)) AS median_price
    FROM prices JOIN products USING (asin) GROUP BY ALL
)
SELECT w.*, w.median_price / b.median_price AS median_ratio
FROM weeks w LEFT JOIN weeks b ON b.category = w.category AND b.week_start = w.week_start - 7
"""

WEEKDAY_PRICE_SEASONALITY_SQL = f"""
WITH {PRICES},
indexed AS (
    SELECT category, CAST(isodow(price_date) AS INTEGER) AS weekday,
        CAST(price * 100 AS BIGINT) AS cents, median(cents) OVER (PARTITION BY asin) AS usual
    FROM prices JOIN products USING (asin)
)
SELECT category, weekday, count(*) AS observations, exp(avg(ln(cents / usual))) AS price_index,
    count(*) FILTER (10 * cents < 9 * usual) / count(*) AS discount_share
FROM indexed GROUP BY ALL
"""

PRICE_CHANGE_RANK_RESPONSE_SQL = f"""
WITH {DAILY_RANKS},
steps AS (
    SELECT category, price_on_date AS later, lag(price_on_date) OVER series AS earlier,
        lag(rank_position) OVER series - rank_position AS gain,
        rank_date - lag(rank_date) OVER series AS gap
    FROM daily_ranks WINDOW series AS (PARTITION BY asin, category ORDER BY rank_date)
)
SELECT category,
    CASE sign(later - earlier) WHEN -1 THEN 'cut' WHEN 1 THEN 'raise' ELSE 'same' END AS direction,
    count(*) AS pairs, avg(gain) AS avg_places_gained,
    count(*) FILTER (gain > 0) / count(*) AS improved_share,
    avg(CAST(later AS DOUBLE) / earlier) AS avg_price_ratio
FROM steps WHERE gap <= 7 AND later > 0 AND earlier > 0 GROUP BY ALL
"""
