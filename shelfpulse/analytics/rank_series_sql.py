"""DuckDB reference queries for the `rank_series` jobs."""

from shelfpulse.analytics.bases_sql import DAILY_RANKS, PRICES

DAILY_PRODUCT_PANEL_SQL = f"""
WITH {DAILY_RANKS}, {PRICES},
days AS (
    SELECT asin,
        CAST(unnest(generate_series(min(rank_date), max(rank_date), INTERVAL 1 DAY)) AS DATE)
            AS panel_date
    FROM daily_ranks GROUP BY asin
)
SELECT d.asin, panel_date, category, rank_position, price,
    CAST(panel_date - price_date AS INTEGER) AS price_age_days
FROM days d
ASOF LEFT JOIN prices p ON p.asin = d.asin AND panel_date >= price_date
LEFT JOIN daily_ranks r ON r.asin = d.asin AND rank_date = panel_date
"""

RANK_MOVES_SQL = f"""
WITH {DAILY_RANKS}
SELECT asin, rank_date, category, rank_position, lag(rank_position) OVER series AS previous_rank,
    CAST(rank_date - lag(rank_date) OVER series AS INTEGER) AS gap_days,
    previous_rank - rank_position AS places_gained,
    (SELECT avg(w.rank_position) FROM daily_ranks w
     WHERE w.asin = r.asin AND w.category = r.category
        AND r.rank_date - w.rank_date BETWEEN 0 AND 6) AS avg_rank_7d
FROM daily_ranks r WINDOW series AS (PARTITION BY asin, category ORDER BY rank_date)
"""

TOP_TEN_STREAKS_SQL = """
WITH numbered AS (
    SELECT *, CAST(scraped_at AS DATE) AS day,
        dense_rank() OVER (PARTITION BY category ORDER BY day) AS list_day,
        max(day) OVER (PARTITION BY category) AS last_day
    FROM product_rank_history
),
in_top AS (
    SELECT *, list_day - dense_rank() OVER (PARTITION BY category, asin ORDER BY day) AS streak
    FROM numbered WHERE rank_position <= 10
)
SELECT category, asin, min(day) AS start_date, max(day) AS end_date,
    count(DISTINCT day) AS list_days, max(day) = max(last_day) AS ongoing
FROM in_top GROUP BY category, asin, streak
"""

LIST_CHURN_SQL = """
WITH lists AS (
    SELECT category, CAST(scraped_at AS DATE) AS rank_date, list(DISTINCT asin) AS today
    FROM product_rank_history GROUP BY ALL
),
compared AS (
    SELECT *, lag(rank_date) OVER days AS previous_date, lag(today) OVER days AS previous,
        flatten(list(today) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier
    FROM lists WINDOW days AS (PARTITION BY category ORDER BY rank_date)
)
SELECT category, rank_date, previous_date, len(today) AS products,
    CASE WHEN previous IS NOT NULL THEN len(today) - len(list_intersect(today, previous)) END
        AS entered,
    len(previous) - len(list_intersect(today, previous)) AS exited,
    len(today) - coalesce(len(list_intersect(today, earlier)), 0) AS debuts
FROM compared
"""
