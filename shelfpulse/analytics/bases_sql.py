"""The shared intermediate tables as DuckDB common table expressions."""

DAILY_RANKS = """
daily_ranks AS (
    SELECT *, CAST(scraped_at AS DATE) AS rank_date FROM product_rank_history
    QUALIFY row_number() OVER (PARTITION BY asin, rank_date ORDER BY id) = 1
)"""

LATEST_DETAILS = """
latest_details AS (
    SELECT * FROM product_details
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY scraped_at DESC NULLS LAST, id DESC) = 1
)"""

PRICES = "prices AS (SELECT * FROM price_history WHERE price > 0)"

# Depends on the PRICES CTE.
PRICES_WITH_MEDIAN = """
prices_with_usual AS (
    SELECT *, CAST(price * 100 AS BIGINT) AS cents,
        quantile_disc(cents, 0.5) OVER (PARTITION BY asin) AS usual
    FROM prices
)"""
