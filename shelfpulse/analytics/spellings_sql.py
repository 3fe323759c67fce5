"""DuckDB reference queries for the `spellings` jobs with default parameters."""

from shelfpulse.analytics.spellings import KNOWN_COUNTRIES

_NORMALIZE_WHITESPACE = r"trim(regexp_replace({}, '[\s\v\x85\p{{Z}}]+', ' ', 'g'))"
_CLEANED_BRAND = _NORMALIZE_WHITESPACE.format(
    r"nfc_normalize(regexp_replace(brand, '\p{Cf}', '', 'g'))"
)
_UNACCENTED_COUNTRY = _NORMALIZE_WHITESPACE.format(
    r"regexp_replace(strip_accents(lower(country)), '\p{Cf}', '', 'g')"
)
_NORMALIZED_COUNTRY = f"regexp_replace({_UNACCENTED_COUNTRY}, '^the ', '')"

BRAND_NAMES = f"""
cleaned AS (
    SELECT asin, brand, {_CLEANED_BRAND} AS clean, upper(replace(clean, 'ß', 'ss')) AS folded
    FROM product_details WHERE brand IS NOT NULL
),
usual_forms AS (
    SELECT folded, clean AS canonical_brand FROM cleaned WHERE folded NOT IN ('', 'N/A')
    GROUP BY folded, clean
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, clean DESC) = 1
),
brand_names AS (
    SELECT brand, canonical_brand, count(*) AS detail_rows, folded
    FROM cleaned LEFT JOIN usual_forms USING (folded) GROUP BY ALL
)"""

COUNTRY_NAMES = f"""
aliases AS (
    SELECT split_part(names, '|', 1) AS name, unnest(string_split(names, '|')) AS country
    FROM unnest({list(KNOWN_COUNTRIES)}) AS known(names)
),
country_names AS (
    SELECT country, coalesce(name, nullif(nullif(plain, ''), 'n/a')) AS canonical_country,
        name IS NOT NULL AS is_known, count(*) AS review_count
    FROM (SELECT country, {_NORMALIZED_COUNTRY} AS plain FROM reviews WHERE country IS NOT NULL)
    LEFT JOIN (SELECT name, {_NORMALIZED_COUNTRY} AS plain FROM aliases) USING (plain) GROUP BY ALL
)"""

BRAND_NAME_CANONICAL_SQL = f"""
WITH {BRAND_NAMES}
SELECT brand, canonical_brand, detail_rows, CASE WHEN canonical_brand IS NOT NULL
    THEN (SELECT count(DISTINCT asin) FROM cleaned c WHERE c.folded = n.folded)
    END AS brand_products
FROM brand_names n
"""

COUNTRY_NAME_CANONICAL_SQL = f"""
WITH {COUNTRY_NAMES}
SELECT *, (
    SELECT CAST(sum(review_count) AS BIGINT) FROM country_names o
    WHERE o.canonical_country = n.canonical_country
) AS country_reviews
FROM country_names n
"""
