"""DuckDB reference queries for the `queues` jobs."""

from shelfpulse.rules.rules_sql import IS_DUE, SCRAPES
from shelfpulse.settings import AS_OF

DETAILS_DUE_QUEUE_SQL = f"""
SELECT asin,
    row_number() OVER (ORDER BY has_details, last_details_scrape NULLS FIRST, asin)
        AS queue_position,
    product_url, category, has_details, last_details_scrape,
    coalesce(CAST(last_details_scrape AS DATE) = DATE '{AS_OF.date()}', false) AS done_today
FROM products WHERE {IS_DUE}
"""

RETRY_QUEUE_SQL = f"""
WITH {SCRAPES},
placed AS (
    SELECT *, max(scrape_id) FILTER (status = 'success') OVER (PARTITION BY asin) AS last_success
    FROM scrapes
)
SELECT asin, scrape_id, status, error_message,
    count(*) FILTER (last_success IS NULL OR scrape_id > last_success) OVER (PARTITION BY asin)
        AS failures
FROM placed
QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY asin)
    AND status IN ('server_error', 'network_error')
"""
