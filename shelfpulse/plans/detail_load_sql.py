"""DuckDB reference queries for the `detail_load` jobs that do not parse HTML."""

from shelfpulse.plans.scrape_load_sql import TYPED_DETAILS
from shelfpulse.rules.rules_sql import IS_DUE, SCRAPED_REVIEWS, SCRAPES
from shelfpulse.settings import AS_OF

LATEST_LIST_DETAILS_LOAD_SQL = f"""
WITH {SCRAPES},
newest_list AS (
    SELECT asin FROM best_sellers WHERE scraped_at <= TIMESTAMP '{AS_OF}'
    QUALIFY scraped_at = max(scraped_at) OVER ()
),
queue AS (
    SELECT asin, CAST(row_number() OVER (ORDER BY has_details, asin) AS INTEGER) AS queue_position,
        category
    FROM products SEMI JOIN newest_list USING (asin)
    WHERE NOT has_details OR last_details_scrape IS NULL
        OR CAST(last_details_scrape AS DATE) < DATE '{AS_OF.date()}'
),
next_scrapes AS (
    SELECT * FROM scrapes WHERE scraped_at >= TIMESTAMP '{AS_OF}'
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY scrape_id) = 1
)
SELECT asin, queue_position, category, scrape_id, coalesce(status, 'pending') AS status
FROM queue LEFT JOIN next_scrapes USING (asin) WHERE queue_position <= 100
"""

DETAILS_RETRY_LOAD_SQL = f"""
WITH {SCRAPES},
due AS (SELECT asin FROM products WHERE {IS_DUE}),
attempts AS (
    SELECT asin, status, row_number() OVER (PARTITION BY asin ORDER BY scrape_id) AS pass_number
    FROM scrapes SEMI JOIN due USING (asin) WHERE scraped_at >= TIMESTAMP '{AS_OF}'
),
queued AS (
    SELECT * FROM (SELECT asin, unnest([1, 2, 3, 4, 5]) AS pass_number FROM due) turn
    WHERE NOT EXISTS (
        SELECT 1 FROM attempts a
        WHERE a.asin = turn.asin AND a.status = 'success' AND a.pass_number < turn.pass_number)
),
passes AS (
    SELECT pass_number, count(asin) AS queued, count(status) AS attempted,
        count(*) FILTER (status = 'success') AS success,
        count(*) FILTER (status = 'no_data') AS no_data,
        count(*) FILTER (status = 'server_error') AS server_error,
        count(*) FILTER (status = 'network_error') AS network_error,
        count(*) FILTER (status = 'unknown_error') AS unknown_error
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS pass_number)
    LEFT JOIN (SELECT * FROM queued LEFT JOIN attempts USING (asin, pass_number))
        USING (pass_number)
    GROUP BY pass_number
)
SELECT * FROM passes p
WHERE NOT EXISTS (
    SELECT 1 FROM passes e
    WHERE e.pass_number < p.pass_number AND e.server_error + e.network_error + e.unknown_error = 0)
"""

_ATTEMPTS = f"""{TYPED_DETAILS},
flagged AS (
    SELECT s.*, CAST(scraped_at AS DATE) AS scrape_date, last_details_scrape,
        scrape_id IN (SELECT scrape_id FROM typed_details) AS gives_details,
        (error_kind IS NULL AND amount > 0) IS TRUE AS gives_price
    FROM scrapes s JOIN products USING (asin)
),
attempts AS (
    SELECT *, (scrape_date <= CAST(last_details_scrape AS DATE)) IS TRUE OR EXISTS (
        SELECT 1 FROM flagged e WHERE e.asin = f.asin AND e.scrape_date = f.scrape_date
            AND e.scrape_id < f.scrape_id AND (e.gives_details OR e.gives_price)) AS skipped
    FROM flagged f
)"""

DETAILS_SAVE_REPORT_SQL = f"""
WITH {_ATTEMPTS}, {SCRAPED_REVIEWS},
added AS (
    SELECT scrape_id FROM offers ANTI JOIN reviews USING (asin, review_id)
    WHERE reason IS NULL AND scrape_id IN (SELECT scrape_id FROM attempts WHERE NOT skipped)
    QUALIFY row_number() OVER (PARTITION BY asin, review_id ORDER BY scrape_id, position) = 1
)
SELECT scrape_id, asin,
    CASE WHEN skipped THEN 'skipped'
        WHEN status = 'success' AND NOT (gives_details OR gives_price) THEN 'no_data'
        ELSE status END AS status,
    gives_details AND NOT skipped AS details_saved, gives_price AND NOT skipped AS price_saved,
    (SELECT count(*) FROM added WHERE added.scrape_id = a.scrape_id) AS reviews_added
FROM attempts a
"""

DETAILS_BACKLOG_LOAD_SQL = f"""
WITH {_ATTEMPTS}
SELECT asin, scrape_date, scrape_id, scraped_at, nullif(brand, 'N/A') AS brand
FROM attempts WHERE NOT skipped AND (gives_details OR gives_price)
"""

DETAILS_LOAD_RESUME_SQL = DETAILS_BACKLOG_LOAD_SQL
