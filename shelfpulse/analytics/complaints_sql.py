"""DuckDB reference query for the `complaints` job with default parameters."""

REVIEW_COMPLAINT_TERMS_SQL = r"""
WITH counted AS (
    SELECT category, r.* FROM reviews r JOIN products USING (asin)
    QUALIFY row_number() OVER (PARTITION BY category, review_id ORDER BY id) = 1
),
fields AS (
    SELECT *, regexp_extract_all(lower(field), '[\pL\pM\pN]+') AS words
    FROM (SELECT category, id, rating, unnest([title, review_text]) AS field FROM counted)
),
terms AS (
    SELECT DISTINCT category, id, rating,
        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM fields
),
totals AS (
    SELECT category, count(*) FILTER (rating IN (1, 2)) AS n,
        count(*) FILTER (rating IN (4, 5)) AS p
    FROM counted GROUP BY category
),
counts AS (
    SELECT category, term, count(*) FILTER (rating IN (1, 2)) AS negative_reviews,
        count(*) FILTER (rating IN (4, 5)) AS positive_reviews
    FROM terms GROUP BY category, term HAVING negative_reviews >= 5
)
SELECT category, CAST(row_number() OVER (
        PARTITION BY category
        ORDER BY (negative_reviews + 1) / (positive_reviews + 1) DESC, negative_reviews DESC, term
    ) AS INTEGER) AS position,
    term, negative_reviews, positive_reviews,
    ((negative_reviews + 1) / (n + 2)) / ((positive_reviews + 1) / (p + 2)) AS lift
FROM counts JOIN totals USING (category) QUALIFY position <= 20
"""
