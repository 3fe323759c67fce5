"""DuckDB reference queries for the `opinions` jobs."""

from shelfpulse.analytics.bases_sql import LATEST_DETAILS

STAR_DISTRIBUTION_BY_CATEGORY_SQL = rf"""
WITH {LATEST_DETAILS},
bars AS (
    SELECT asin, category, total_reviews, unnest([1, 2, 3, 4, 5]) AS stars,
        CASE WHEN json_valid(rating_distribution) THEN rating_distribution END AS distribution
    FROM products JOIN latest_details USING (asin)
),
shares AS (
    SELECT *, TRY_CAST(regexp_extract(
        json_extract_string(distribution, '$."' || stars || '_star"'), '^([0-9]+(\.[0-9]+)?)%$', 1
    ) AS DOUBLE) AS pct
    FROM bars
),
usable AS (
    SELECT * FROM shares
    QUALIFY count(pct) OVER (PARTITION BY asin) = 5 AND sum(pct) OVER (PARTITION BY asin) > 0
)
SELECT category, stars, count(*) AS products, avg(pct) AS avg_pct,
    sum(pct * total_reviews) FILTER (total_reviews > 0)
        / sum(total_reviews) FILTER (total_reviews > 0) AS weighted_pct
FROM usable GROUP BY ALL
"""

REVIEW_RATING_TREND_SQL = """
SELECT category, CAST(date_trunc('month', review_date) AS DATE) AS month_start,
    count(*) AS review_count,
    count(*) FILTER (rating IN (4, 5)) AS positive,
    count(*) FILTER (rating = 3) AS neutral,
    count(*) FILTER (rating IN (1, 2)) AS negative,
    count(*) FILTER (coalesce(rating, 0) NOT BETWEEN 1 AND 5) AS unrated,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    count(*) FILTER (verified_purchase) / count(*) AS verified_share
FROM reviews JOIN products USING (asin) WHERE review_date IS NOT NULL GROUP BY ALL
"""

RATING_VELOCITY_SQL = """
SELECT asin, min(CAST(scraped_at AS DATE)) AS first_date,
    max(CAST(scraped_at AS DATE)) AS last_date,
    first(total_reviews ORDER BY scraped_at, id) AS first_ratings,
    last(total_reviews ORDER BY scraped_at, id) AS last_ratings,
    (CAST(last_ratings AS DOUBLE) - first_ratings) / (last_date - first_date) AS ratings_per_day
FROM product_details WHERE total_reviews IS NOT NULL AND scraped_at IS NOT NULL
GROUP BY asin HAVING first_date < last_date
"""

COUNTRY_CATEGORY_PREFERENCE_SQL = """
SELECT country, category, count(*) AS review_count,
    count(*) FILTER (asin IN (SELECT asin FROM product_rank_history WHERE rank_position <= 10))
        AS top_ten_reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share,
    country_share / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS lift
FROM reviews JOIN products USING (asin) WHERE country IS NOT NULL GROUP BY country, category
"""

REVIEW_SHARING_FAMILIES_SQL = """
WITH RECURSIVE
links AS (
    SELECT DISTINCT a.asin, b.asin AS other
    FROM reviews a JOIN reviews b USING (review_id) WHERE review_id <> ''
),
reached(asin, origin) AS (
    SELECT DISTINCT asin, asin FROM reviews
    UNION SELECT other, origin FROM reached JOIN links USING (asin) WHERE origin < other
),
members AS (SELECT asin, min(origin) AS family FROM reached GROUP BY asin),
families AS (
    SELECT family, count(DISTINCT asin) AS family_size,
        count(DISTINCT nullif(review_id, '')) AS family_reviews
    FROM reviews JOIN members USING (asin) GROUP BY family
)
SELECT asin, family, family_size, count(*) AS own_reviews, family_reviews
FROM reviews JOIN members USING (asin) JOIN families USING (family) GROUP BY ALL
"""
