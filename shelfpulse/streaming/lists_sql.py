"""DuckDB reference queries for the final output of the streaming jobs in `lists`."""

from shelfpulse.plans.core_load_sql import RANK_PRICE_BACKFILL_SQL
from shelfpulse.rules.rules_sql import (
    ROW_VALIDATED_FEED,
    MERGED_PRODUCTS,
    SAME_DAY_PRICE,
    build_disposition_ctes,
)

STREAM_RANK_HISTORY_SQL = f"""
WITH {ROW_VALIDATED_FEED}, {build_disposition_ctes(stored=True)}
SELECT asin, rank_date, id, category, rank_position, scraped_at FROM kept
"""

STREAM_PRODUCT_MASTER_SQL = f"""
WITH {ROW_VALIDATED_FEED}, {MERGED_PRODUCTS} SELECT * EXCLUDE (action) FROM merged_products
"""

STREAM_PRICE_BACKFILL_SQL = RANK_PRICE_BACKFILL_SQL

STREAM_RANK_WITH_PRICES_SQL = f"""
WITH {ROW_VALIDATED_FEED}, {build_disposition_ctes(stored=False)}
SELECT asin, rank_date, category, rank_position, scraped_at, {SAME_DAY_PRICE} AS price_on_date
FROM kept
"""

STREAM_CURRENT_RANKS_SQL = """
SELECT category, asin, first(b.rank_position ORDER BY b.scraped_at DESC, id) AS rank_position,
    max(b.scraped_at) AS scraped_at, min(b.rank_position) AS best_rank,
    count(DISTINCT b.scraped_at) AS sightings
FROM best_sellers b WHERE b.scraped_at IS NOT NULL AND asin <> '' AND product_name <> ''
GROUP BY category, asin
"""
