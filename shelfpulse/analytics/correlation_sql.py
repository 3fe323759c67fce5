"""DuckDB reference query for the `correlation` job."""

from shelfpulse.analytics.bases_sql import LATEST_DETAILS

PRICE_REVIEW_RANK_CORRELATION_SQL = f"""
WITH {LATEST_DETAILS},
ranks AS (SELECT category, asin, avg(rank_position) AS y FROM product_rank_history GROUP BY ALL),
points AS (
    SELECT category, y, unnest(['price', 'avg_rating', 'total_reviews']) AS factor,
        unnest([CAST(price AS DOUBLE), avg_rating, total_reviews]) AS x
    FROM ranks LEFT JOIN latest_details USING (asin)
),
placed AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_place,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_place
    FROM points WHERE x IS NOT NULL
    WINDOW by_x AS (PARTITION BY category, factor ORDER BY x),
        by_y AS (PARTITION BY category, factor ORDER BY y)
),
coefficients AS (
    SELECT category, factor, round(corr(x, y), 9) AS pearson,
        round(corr(x_place, y_place), 9) AS spearman
    FROM placed GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT category, factor, n, pearson, spearman
FROM (SELECT category, factor, count(x) AS n FROM points GROUP BY ALL)
LEFT JOIN coefficients USING (category, factor)
"""
