"""DuckDB reference query for the only `sketches` job with an exact result."""

APPROX_MOST_REVIEWED_SQL = """
SELECT asin, count(*) AS review_count, (SELECT count(*) FROM reviews) AS total_reviews
FROM reviews GROUP BY asin HAVING 1000 * count(*) > (SELECT count(*) FROM reviews)
"""
