"""DuckDB reference queries for the `scrapes` jobs."""

from shelfpulse.rules.rules_sql import SCRAPED_REVIEWS, SCRAPES, is_present_sql

PRICE_TEXT_PARSE_SQL = f"""
WITH {SCRAPES}
SELECT scrape_id, asin, scrapes.price AS price_text, amount AS price,
    CASE WHEN NOT {is_present_sql("scrapes.price")} THEN 'missing' WHEN NOT is_number THEN 'invalid'
        WHEN amount IS NULL THEN 'overflow' ELSE 'ok' END AS outcome
FROM scrapes
"""

REVIEW_DATES_PARSE_SQL = f"""
WITH {SCRAPES}, {SCRAPED_REVIEWS}
SELECT scrape_id, position, date_text, review_date,
    CASE WHEN review_date IS NOT NULL THEN 'ok' WHEN stated IS NULL THEN 'none'
        ELSE 'impossible' END AS outcome
FROM scraped_reviews
"""

SCRAPE_STATUS_CLASSIFY_SQL = f"""
WITH {SCRAPES}
SELECT scrape_id, asin, status, status IN ('server_error', 'network_error') AS should_retry
FROM scrapes
"""

DETAIL_RUN_REPORT_SQL = f"""
WITH {SCRAPES}
SELECT run_id, count(*) AS total,
    count(*) FILTER (status = 'success') AS success,
    count(*) FILTER (status = 'no_data') AS no_data,
    count(*) FILTER (status = 'server_error') AS server_errors,
    count(*) FILTER (status = 'network_error') AS network_errors,
    count(*) FILTER (status = 'unknown_error') AS other_errors,
    count(DISTINCT asin) AS products,
    min(scraped_at) AS first_scrape, max(scraped_at) AS last_scrape
FROM scrapes GROUP BY run_id
"""

REVIEW_LOAD_COUNTS_SQL = f"""
WITH {SCRAPES}, {SCRAPED_REVIEWS},
checked AS (
    SELECT asin, reason,
        EXISTS (SELECT 1 FROM reviews s WHERE s.asin = o.asin AND s.review_id = o.review_id)
        OR count(*) FILTER (reason IS NULL) OVER (
            PARTITION BY asin, review_id ORDER BY scrape_id, position
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS known
    FROM offers o
)
SELECT asin, count(*) AS offered, count(*) FILTER (NOT known AND reason IS NULL) AS inserted,
    count(*) FILTER (known) AS skipped,
    count(*) FILTER (NOT known AND reason IS NOT NULL) AS rejected
FROM checked GROUP BY asin
"""
