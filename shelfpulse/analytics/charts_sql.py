"""DuckDB reference queries for the `charts` jobs, using the fully joined views, not weights."""

from shelfpulse.analytics.views_sql import LATEST_PRODUCT_RANK_SQL, TIMES_IN_TOP_SQL


def _build_histogram_sql(prices_sql: str, bin_by: str, group_by: str) -> str:
    """Build `price` histogram SQL with bin edges per `bin_by` and counts per `group_by` and bin."""
    return f"""
WITH cents AS (
    SELECT *, {bin_by} AS scale, CAST(price * 100 AS BIGINT) AS cents
    FROM ({prices_sql}) WHERE price IS NOT NULL
),
spreads AS (
    SELECT scale, count(*) AS n, min(cents) AS low, max(cents) - min(cents) AS span,
        quantile_cont(cents, 0.75) - quantile_cont(cents, 0.25) AS iqr
    FROM cents GROUP BY scale
),
binned AS (
    SELECT *,
        CAST(CASE WHEN span = 0 THEN 1 ELSE greatest(ceil(log2(n)) + 1,
            CASE WHEN iqr > 0 THEN ceil(span * round(cbrt(n), 12) / (2 * iqr)) END)
        END AS HUGEINT) AS k,
        CASE WHEN cents = low + span THEN k - 1 ELSE k * (cents - low) // span END AS place
    FROM cents JOIN spreads USING (scale)
)
SELECT {group_by}, CAST(place AS BIGINT) AS bin, min(low + span * place / k) / 100 AS bin_low,
    min(low + span * (place + 1) / k) / 100 AS bin_high, count(*) AS row_count
FROM binned GROUP BY {group_by}, place
"""


def _build_top_countries_sql(products: str) -> str:
    return f"""
WITH pairs AS (
    SELECT country, category FROM {products} JOIN reviews USING (asin) WHERE country IS NOT NULL
),
places AS (
    SELECT country,
        CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS country_position
    FROM pairs GROUP BY country
)
SELECT country, category, country_position, count(*) AS review_count
FROM pairs JOIN places USING (country) WHERE country_position <= 5 GROUP BY ALL
"""


_LATEST_PRICES = (
    f"SELECT category, brand, price_on_date AS price FROM ({LATEST_PRODUCT_RANK_SQL})"
)

LATEST_RANK_SUMMARY_SQL = f"WITH latest AS ({LATEST_PRODUCT_RANK_SQL})" + "\nUNION ALL".join(
    f"""
    SELECT {scope}, '{measure}' AS measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT category, CAST({measure} AS DOUBLE) AS x FROM latest) {grouping}"""
    for scope, grouping in (
        ("'category' AS scope, category", "GROUP BY 2"),
        ("'all', NULL", ""),
    )
    for measure in ("rank_position", "price_on_date")
)

PRICE_HISTOGRAM_BY_BRAND_SQL = _build_histogram_sql(
    f"{_LATEST_PRICES} WHERE brand IS NOT NULL", "category", "category, brand"
)

PRICE_HISTOGRAM_BY_CATEGORY_SQL = _build_histogram_sql(
    _LATEST_PRICES, "'shared'", "category"
)

TOP_TEN_PRICE_HISTOGRAM_SQL = _build_histogram_sql(
    TIMES_IN_TOP_SQL, "'shared'", "category"
)

PRICE_BOXPLOT_SQL = f"""
WITH cents AS (
    SELECT category, CAST(price * 100 AS BIGINT) AS cents
    FROM ({_LATEST_PRICES}) WHERE price IS NOT NULL
),
boxes AS (
    SELECT category, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.5) AS middle,
        quantile_cont(cents, 0.75) AS high
    FROM cents GROUP BY category
),
fenced AS (
    SELECT *, cents BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM cents JOIN boxes USING (category)
)
SELECT category, count(*) AS n, low / 100 AS q1, middle / 100 AS median, high / 100 AS q3,
    least(low, min(cents) FILTER (inside)) / 100 AS whisker_low,
    greatest(high, max(cents) FILTER (inside)) / 100 AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY category, low, middle, high
"""

TOP_TEN_BRAND_FREQUENCY_SQL = f"""
SELECT brand, times_top_10, count(*) AS row_count
FROM ({TIMES_IN_TOP_SQL}) WHERE brand IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS_REVIEW_COUNTRIES_SQL = _build_top_countries_sql(f"({TIMES_IN_TOP_SQL})")

ALL_PRODUCTS_REVIEW_COUNTRIES_SQL = _build_top_countries_sql("products")
