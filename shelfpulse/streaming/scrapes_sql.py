"""DuckDB reference queries for the final output of the `scrapes` jobs that do not parse HTML."""

from shelfpulse.plans.scrape_load_sql import NEW_REVIEWS, PRICE_HISTORY_UPSERT_SQL
from shelfpulse.rules.rules_sql import SCRAPES, is_present_sql

STREAM_PRICE_UPSERT_SQL = f"SELECT * EXCLUDE (action) FROM ({PRICE_HISTORY_UPSERT_SQL})"

STREAM_NEW_REVIEWS_SQL = f"""
WITH {NEW_REVIEWS}
SELECT asin, review_id, scrape_id, rating, review_date, country, review_text FROM new_reviews
"""

STREAM_QUALITY_MONITOR_SQL = f"""
WITH {SCRAPES}
SELECT date_trunc('hour', scraped_at) AS hour_start, count(*) AS attempts,
    count(error_kind) AS errors, count(*) FILTER (status = 'success') AS valid,
    count(*) FILTER (error_kind IS NULL AND status = 'server_error') AS blocked,
    count(*) FILTER (error_kind IS NULL AND NOT {is_present_sql("price")}) AS missing_price,
    valid / attempts AS valid_share, 2 * valid < attempts AS alert
FROM scrapes GROUP BY 1
"""
