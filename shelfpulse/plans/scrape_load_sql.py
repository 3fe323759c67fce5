"""DuckDB reference queries for the `scrape_load` jobs."""

from shelfpulse.rules.rules_sql import SCRAPED_REVIEWS, SCRAPES, to_hundredths_sql

_REVIEW_COLUMNS = """asin, review_id, rating, review_date, country, title, review_text,
    verified_purchase, helpful_count, scraped_at"""

TYPED_DETAILS = rf"""{SCRAPES},
numbers AS (
    SELECT *, nullif(regexp_extract(rating, '[0-9]+\.?[0-9]*'), '') AS stars,
        nullif(regexp_replace(total_reviews, '[^0-9]', '', 'g'), '') AS ratings
    FROM scrapes WHERE status = 'success'
),
typed AS (
    SELECT *, TRY_CAST(ratings AS INTEGER) AS rating_count,
        CASE WHEN {to_hundredths_sql("stars")} <= 999
            THEN CAST(CAST({to_hundredths_sql("stars")} AS INTEGER) * 0.01 AS DECIMAL(3, 2))
        END AS avg_rating
    FROM numbers
),
typed_details AS (
    SELECT scrape_id, asin, nullif(brand, 'N/A') AS brand, amount AS price, avg_rating,
        rating_count AS total_reviews, scraped_at
    FROM typed
    WHERE (amount IS NOT NULL OR NOT is_number) AND (avg_rating IS NOT NULL OR stars IS NULL)
        AND (rating_count IS NOT NULL OR ratings IS NULL)
)"""

DETAILS_NORMALIZE_SQL = f"WITH {TYPED_DETAILS} SELECT * FROM typed_details"

PRICE_HISTORY_UPSERT_SQL = f"""
WITH {SCRAPES},
winners AS (
    SELECT asin, CAST(scraped_at AS DATE) AS price_date, amount, scraped_at
    FROM scrapes WHERE error_kind IS NULL AND amount <> 0
    QUALIFY row_number() OVER (PARTITION BY asin, price_date ORDER BY scrape_id DESC) = 1
)
SELECT asin, price_date, amount AS price,
    CASE WHEN id IS NULL THEN 'product_page' ELSE source END AS source, scraped_at AS inserted_at,
    CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM winners LEFT JOIN price_history USING (asin, price_date)
UNION ALL
SELECT asin, price_date, price, source, inserted_at, 'unchanged'
FROM price_history ANTI JOIN winners USING (asin, price_date)
"""

REVIEW_REJECTS_SQL = f"""
WITH {SCRAPES}, {SCRAPED_REVIEWS}
SELECT scrape_id, position, asin, review_id, reason FROM offers WHERE reason IS NOT NULL
"""

NEW_REVIEWS = f"""{SCRAPES}, {SCRAPED_REVIEWS},
new_reviews AS (
    SELECT * FROM offers ANTI JOIN reviews USING (asin, review_id) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY asin, review_id ORDER BY scrape_id, position) = 1
)"""

REVIEWS_INSERT_NEW_SQL = f"WITH {NEW_REVIEWS} SELECT {_REVIEW_COLUMNS} FROM new_reviews"

REVIEWS_OVERWRITE_UPSERT_SQL = f"""
WITH {SCRAPES}, {SCRAPED_REVIEWS}
SELECT {_REVIEW_COLUMNS},
    CASE WHEN EXISTS (SELECT 1 FROM reviews s WHERE s.asin = o.asin AND s.review_id = o.review_id)
        THEN 'updated' ELSE 'inserted' END AS action
FROM offers o WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY asin, review_id ORDER BY scrape_id DESC, position DESC) = 1
"""
