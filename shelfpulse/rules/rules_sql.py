"""DuckDB SQL fragments for the parsing and merge rules, shared by the `*_sql` modules.

Those modules are straightforward reference implementations, not optimized for scale, against which
the tests compare each job's output. The constants here define common table expressions (CTEs).
"""

from shelfpulse.functions.dates import ENGLISH_MONTHS, SPANISH_MONTHS
from shelfpulse.settings import AS_OF, LOADED_AT


def is_present_sql(text_expr: str) -> str:
    return f"(coalesce({text_expr}, '') NOT IN ('', 'N/A'))"


def to_hundredths_sql(number_expr: str) -> str:
    """Build SQL converting an unsigned decimal string to integer hundredths, rounding half up."""
    fraction = f"rpad(split_part({number_expr}, '.', 2), 3, '0')"
    return f"((TRY_CAST(split_part({number_expr}, '.', 1) || {fraction} AS HUGEINT) + 5) // 10)"


IS_DUE = f"""(NOT has_details OR last_details_scrape IS NULL
    OR last_details_scrape < TIMESTAMP '{AS_OF}' - INTERVAL 24 HOUR)"""

SCRAPES = rf"""
marked_scrapes AS (
    SELECT DISTINCT ON (scrape_id) *, regexp_replace(price, '[^0-9.,]', '', 'g') AS marked
    FROM scraped_products
),
pointed_scrapes AS (
    SELECT *,
        CASE
            WHEN contains(marked, ',') AND contains(marked, '.') THEN
                CASE WHEN instr(reverse(marked), ',') < instr(reverse(marked), '.')
                    THEN replace(replace(marked, '.', ''), ',', '.')
                    ELSE replace(marked, ',', '') END
            WHEN instr(reverse(marked), ',') = 3 THEN replace(marked, ',', '.')
            ELSE replace(marked, ',', '')
        END AS pointed,
        coalesce(regexp_full_match(pointed, '[0-9]*\.?[0-9]*') AND pointed NOT IN ('', '.'), false)
            AS is_number
    FROM marked_scrapes
),
scrapes AS (
    SELECT *,
        CASE WHEN is_number AND {to_hundredths_sql("pointed")} <= 9999999999
            THEN CAST(CAST({to_hundredths_sql("pointed")} AS BIGINT) * 0.01 AS DECIMAL(10, 2))
        END AS amount,
        CASE
            WHEN error_kind IN ('connection', 'timeout') THEN 'network_error'
            WHEN error_kind IS NOT NULL AND regexp_matches(
                lower(error_message), 'captcha|503|429|rate|blocked|denied|forbidden')
                THEN 'server_error'
            WHEN error_kind IS NOT NULL THEN 'unknown_error'
            WHEN {is_present_sql("price")} OR {is_present_sql("rating")} THEN 'success'
            WHEN {is_present_sql("brand")} OR {is_present_sql("total_reviews")} THEN 'no_data'
            ELSE 'server_error'
        END AS status
    FROM pointed_scrapes
)"""

_SPACE = r"[\s\p{Z}]+"
_WORD = r"([\p{L}\p{M}\p{Nd}_]+)"
_DAY = "([0-9]{1,2})"
_YEAR = "([0-9]{4})"

# Requires the CTEs in SCRAPES.
SCRAPED_REVIEWS = rf"""
listed_reviews AS (
    SELECT scrape_id, asin, scraped_at, status, unnest(reviews) AS r,
        CAST(generate_subscripts(reviews, 1) AS INTEGER) AS position
    FROM scrapes
),
date_forms AS (
    SELECT *,
        regexp_extract(lower(r.date), '{_DAY}{_SPACE}de{_SPACE}{_WORD}{_SPACE}de{_SPACE}{_YEAR}',
            ['d', 'm', 'y']) AS es,
        regexp_extract(lower(r.date), '{_WORD}{_SPACE}{_DAY},?{_SPACE}{_YEAR}',
            ['m', 'd', 'y']) AS en,
        regexp_extract(r.date, '{_DAY}/{_DAY}/{_YEAR}', ['m', 'd', 'y']) AS us
    FROM listed_reviews
),
stated_dates AS (
    SELECT *, coalesce(
        es.y || '-' || list_position(string_split('{SPANISH_MONTHS}', ','), es.m) || '-' || es.d,
        en.y || '-' || list_position(string_split('{ENGLISH_MONTHS}', ','), en.m) || '-' || en.d,
        nullif(us.y, '') || '-' || us.m || '-' || us.d) AS stated
    FROM date_forms
),
scraped_reviews AS (
    SELECT scrape_id, position, asin, scraped_at, status, stated, r.review_id, r.date AS date_text,
        CASE WHEN regexp_full_match(r.stars, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(round_even(greatest(1, least(5, TRY_CAST(r.stars AS DOUBLE))), 0) AS INTEGER)
        END AS rating,
        CASE WHEN stated NOT LIKE '0000%' THEN TRY_CAST(stated AS DATE) END AS review_date,
        nullif(r.location, 'N/A') AS country,
        nullif(r.title, 'N/A') AS title,
        nullif(r.text, 'N/A') AS review_text,
        r.verified_purchase,
        nullif(r.helpful_count, '') AS helpful_count,
        CASE
            WHEN r.review_id IS NULL THEN 'missing_id'
            WHEN length(r.review_id) > 50 THEN 'long_id'
            WHEN length(r.location) > 100 THEN 'long_country'
            WHEN stated IS NOT NULL AND review_date IS NULL THEN 'impossible_date'
        END AS reason
    FROM stated_dates
),
offers AS (SELECT * FROM scraped_reviews WHERE status = 'success')"""

_TIMED_FEED = f"""
timed_feed AS (
    SELECT * REPLACE (coalesce(scraped_at, TIMESTAMP '{LOADED_AT}') AS scraped_at),
        CAST(coalesce(scraped_at, TIMESTAMP '{LOADED_AT}') AS DATE) AS rank_date,
        asin = '' OR coalesce(product_name, '') = '' AS bad
    FROM best_sellers
)"""

# Both define the `feed` CTE, which holds the rows that pass validation.
BATCH_VALIDATED_FEED = f"""{_TIMED_FEED},
feed AS (
    SELECT * FROM timed_feed QUALIFY NOT bool_or(bad) OVER (PARTITION BY category, scraped_at)
)"""
ROW_VALIDATED_FEED = f"{_TIMED_FEED}, feed AS (SELECT * FROM timed_feed WHERE NOT bad)"


def build_disposition_ctes(stored: bool) -> str:
    """Build the `judged` and `kept` CTEs over `feed`, using the rank history only if `stored`."""
    return f"""
judged AS (
    SELECT *, greatest(
        max(rank_date) OVER (
            PARTITION BY asin ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        (SELECT max(CAST(h.scraped_at AS DATE)) FROM product_rank_history h
         WHERE {stored} AND h.asin = feed.asin)) AS previous_date
    FROM feed
),
kept AS (SELECT * FROM judged WHERE previous_date IS NULL OR previous_date < rank_date)"""


SAME_DAY_PRICE = """coalesce(
    (SELECT d.price FROM product_details d
     WHERE d.asin = kept.asin AND CAST(d.scraped_at AS DATE) = kept.rank_date
        AND d.scraped_at < kept.scraped_at
     ORDER BY d.scraped_at DESC, d.id DESC LIMIT 1),
    (SELECT d.price FROM product_details d
     WHERE d.asin = kept.asin AND CAST(d.scraped_at AS DATE) = kept.rank_date
        AND d.scraped_at >= kept.scraped_at AND d.price IS NOT NULL
     ORDER BY d.scraped_at, d.id LIMIT 1))"""

# Requires the `feed` CTE.
MERGED_PRODUCTS = """
candidates AS (
    SELECT *, first_value(scraped_at) OVER (PARTITION BY asin ORDER BY id) AS first_listed_at
    FROM feed QUALIFY row_number() OVER (PARTITION BY asin ORDER BY rank_date DESC, id) = 1
),
changed_products AS (
    SELECT c.asin, c.product_name, coalesce(c.product_url, '') AS product_url, c.category,
        coalesce(p.created_at, c.first_listed_at) AS created_at, c.scraped_at AS updated_at,
        CASE WHEN p.asin IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM candidates c LEFT JOIN products p ON p.asin = c.asin
    WHERE p.asin IS NULL OR c.rank_date > CAST(p.updated_at AS DATE)
),
merged_products AS (
    SELECT * FROM changed_products
    UNION ALL
    SELECT asin, product_name, product_url, category, created_at, updated_at, 'unchanged'
    FROM products ANTI JOIN changed_products USING (asin)
)"""
