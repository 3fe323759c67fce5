"""DuckDB reference query for the `reconciliation` job."""

PRICE_RECONCILIATION_SQL = """
WITH visits AS (
    SELECT asin, CAST(scraped_at AS DATE) AS price_date, list(price) AS seen,
        last(price ORDER BY scraped_at, id) AS detail_price
    FROM product_details WHERE price > 0 AND scraped_at IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT asin, price_date, last(CASE WHEN price > 0 THEN price END ORDER BY id) AS history_price
    FROM price_history GROUP BY ALL
),
listed AS (
    SELECT asin, CAST(scraped_at AS DATE) AS price_date, count(*) AS ranks,
        first(CASE WHEN price_on_date > 0 THEN price_on_date END ORDER BY id) AS rank_price
    FROM product_rank_history GROUP BY ALL
),
findings AS (
    SELECT asin, price_date, unnest([
        CASE WHEN detail_price IS NULL AND coalesce(history_price, rank_price) IS NOT NULL
            THEN 'detail_missing' END,
        CASE WHEN history_price IS NULL AND coalesce(detail_price, rank_price) IS NOT NULL
            THEN 'history_missing' END,
        CASE WHEN ranks > 0 AND rank_price IS NULL
            AND coalesce(detail_price, history_price) IS NOT NULL THEN 'rank_missing' END,
        CASE WHEN history_price <> detail_price THEN 'history_differs' END,
        CASE WHEN rank_price IS NOT NULL AND coalesce(detail_price, history_price) IS NOT NULL
            AND rank_price IS DISTINCT FROM history_price
            AND list_contains(seen, rank_price) IS NOT TRUE THEN 'rank_differs' END
    ]) AS finding, detail_price, history_price, rank_price
    FROM visits FULL JOIN stored USING (asin, price_date) FULL JOIN listed USING (asin, price_date)
)
SELECT * FROM findings WHERE finding IS NOT NULL
"""
