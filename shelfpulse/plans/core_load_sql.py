"""Plain DuckDB SQL queries that reproduce the results of the `core_load` jobs."""

from shelfpulse.rules.rules_sql import (
    BATCH_VALIDATED_FEED,
    MERGED_PRODUCTS,
    SAME_DAY_PRICE,
    build_disposition_ctes,
)

LIST_BATCH_GATE_SQL = f"""
WITH {BATCH_VALIDATED_FEED}
SELECT category, scraped_at, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
    NOT bool_or(bad) AS accepted, min(id) FILTER (bad) AS first_bad_id,
    arg_min(CASE WHEN asin = '' THEN 'empty_asin' ELSE 'missing_name' END, id) FILTER (bad)
        AS reason
FROM timed_feed GROUP BY category, scraped_at
"""

RANK_FEED_DISPOSITIONS_SQL = f"""
WITH {BATCH_VALIDATED_FEED}, {build_disposition_ctes(stored=True)}
SELECT id, asin, rank_date, previous_date,
    CASE WHEN previous_date IS NULL OR previous_date < rank_date THEN 'kept'
        WHEN previous_date = rank_date THEN 'same_day' ELSE 'late' END AS disposition
FROM judged
UNION ALL SELECT id, asin, rank_date, NULL, 'rejected' FROM timed_feed ANTI JOIN feed USING (id)
"""

PRODUCT_MASTER_UPSERT_SQL = (
    f"WITH {BATCH_VALIDATED_FEED}, {MERGED_PRODUCTS} SELECT * FROM merged_products"
)

PRODUCT_STATUS_REFRESH_SQL = """
WITH refreshed AS (
    SELECT asin,
        has_details OR asin IN (SELECT asin FROM product_details) AS has_details,
        greatest(last_details_scrape,
            (SELECT max(scraped_at) FROM product_details d WHERE d.asin = p.asin))
            AS last_details_scrape,
        has_price_history OR asin IN (SELECT asin FROM price_history WHERE price <> 0)
            AS has_price_history,
        greatest(last_price_scrape,
            (SELECT max(inserted_at) FROM price_history h WHERE h.asin = p.asin AND price <> 0))
            AS last_price_scrape,
        updated_at
    FROM products p
)
SELECT * REPLACE (greatest(updated_at, last_details_scrape, last_price_scrape) AS updated_at)
FROM refreshed
"""

RANK_PRICE_AS_OF_SQL = """
SELECT b.id, b.asin, b.scraped_at, d.id AS detail_id, d.price, d.price IS NOT NULL AS has_price
FROM best_sellers b
LEFT JOIN product_details d ON d.asin = b.asin AND d.scraped_at < b.scraped_at
    AND CAST(d.scraped_at AS DATE) = CAST(b.scraped_at AS DATE)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY d.scraped_at DESC, d.id DESC) = 1
"""

RANK_PRICE_BACKFILL_SQL = """
SELECT h.id, h.asin, CAST(h.scraped_at AS DATE) AS rank_date,
    h.has_price_this_date OR d.id IS NOT NULL AS has_price_this_date,
    coalesce(d.price, h.price_on_date) AS price_on_date, d.id IS NOT NULL AS filled
FROM (
    SELECT *, CASE WHEN NOT has_price_this_date OR price_on_date IS NULL THEN asin END AS open_asin
    FROM product_rank_history
) h
LEFT JOIN (SELECT * FROM product_details WHERE price IS NOT NULL) d
    ON d.asin = h.open_asin AND CAST(d.scraped_at AS DATE) = CAST(h.scraped_at AS DATE)
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY d.id) = 1
"""

RANK_HISTORY_REPAIR_SQL = """
SELECT id, asin, CAST(scraped_at AS DATE) AS rank_date, category, rank_position,
    min(id) OVER (PARTITION BY asin, rank_date) AS kept_id
FROM product_rank_history QUALIFY id <> kept_id
"""

RAW_TO_CORE_LOAD_SQL = f"""
WITH {BATCH_VALIDATED_FEED}, {build_disposition_ctes(stored=True)}
SELECT asin, rank_date, category, rank_position, scraped_at,
    price_on_date IS NOT NULL AS has_price_this_date, price_on_date
FROM (SELECT *, {SAME_DAY_PRICE} AS price_on_date FROM kept)
"""

CORE_REBUILD_FROM_RAW_SQL = f"""
WITH {BATCH_VALIDATED_FEED}, {build_disposition_ctes(stored=False)},
last_kept AS (
    SELECT *,
        first_value(scraped_at) OVER (PARTITION BY asin ORDER BY id) AS created_at,
        count(*) OVER (PARTITION BY asin) AS rank_days,
        (SELECT max(scraped_at) FROM product_details d WHERE d.asin = kept.asin) AS detail_at,
        (SELECT max(inserted_at) FROM price_history h WHERE h.asin = kept.asin) AS price_at
    FROM kept QUALIFY row_number() OVER (PARTITION BY asin ORDER BY id DESC) = 1
)
SELECT asin, product_name, coalesce(product_url, '') AS product_url, category,
    detail_at IS NOT NULL AS has_details, price_at IS NOT NULL AS has_price_history,
    detail_at AS last_details_scrape, price_at AS last_price_scrape, created_at,
    greatest(scraped_at, detail_at, price_at) AS updated_at, rank_days
FROM last_kept
"""
