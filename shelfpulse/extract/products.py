"""Extract offers and ratings from raw product pages.

Sites serve several layouts. The mappings below list the candidate selectors for each field, and
the column expressions use the first that matches. Values remain strings and default to `N/A`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, struct

from shelfpulse.extract.pages import deduplicate_pages, extract_html_fields
from shelfpulse.extract.reviews import parse_page_reviews, build_review_html_fields
from shelfpulse.functions import html
from shelfpulse.functions.numbers import rating_digits
from shelfpulse.functions.text import (
    first_match,
    null_if_not_found,
    or_not_found,
    trim_white_space,
)
from shelfpulse.sources.schemas import PRODUCT_PAGES, Table
from shelfpulse.sources.tables import Source, publish, read_checked, read_table

PAGE_RECORDS = Table("raw", "product_page_records")

# Rating histogram bars in display order.
STAR_BARS = ("five_star", "four_star", "three_star", "two_star", "one_star")

_PRICE_FIELDS = {
    "price_whole": html.text("span.a-price-whole"),
    "price_fraction": html.text("span.a-price-fraction"),
}
_BRAND_FIELDS = {
    "headers": html.select_all(
        "th", label=html.sole_text(), cell=html.sibling_text("td")
    ),
    "overview_brand": html.text("tr.po-brand td.a-span9"),
    "byline": html.text("a#bylineInfo"),
}
_ASIN_FIELDS = {
    "headers": _BRAND_FIELDS["headers"],
    "detail_rows": html.select_all(
        "table#productDetails_detailBullets_sections1 tr",
        label=html.text("th"),
        cell=html.text("td"),
    ),
}
_RATING_FIELDS = {
    "average_icon": html.text("i[data-hook=average-star-rating] span.a-icon-alt"),
    "average_caption": html.text("span[data-hook=rating-out-of-text]"),
    "icons": html.select_all("span.a-icon-alt", label=html.sole_text()),
    "count_caption": html.text("span[data-hook=total-review-count]"),
    "count_link": html.text("a#acrCustomerReviewLink"),
}
_HISTOGRAM_FIELDS = {
    "bars": html.select_all(
        "ul#histogramTable li",
        meter=html.attribute("div[role=progressbar]", "aria-valuenow"),
        caption=html.text("a"),
    ),
}

# Matches star-rating labels: "stars" in English, or "estrellas" after a number on the same line.
_STAR_LABEL_PATTERN = r"(?iu)stars|[0-9][^\n0-9]*estrellas"


def parse_product_pages(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with all extracted fields, using the scraped product schema.

    Stateless, so it also supports streaming DataFrames. Redelivered pages are not deduplicated.
    """
    fields = (
        _PRICE_FIELDS
        | _BRAND_FIELDS
        | _RATING_FIELDS
        | _HISTOGRAM_FIELDS
        | build_review_html_fields()
    )
    return extract_html_fields(pages, **fields).select(
        *(name for name in pages.columns if name != "html"),
        _extract_price_text().alias("price"),
        _extract_brand().alias("brand"),
        _extract_rating_text().alias("rating"),
        _extract_total_reviews_text().alias("total_reviews"),
        struct(*_extract_star_shares()).alias("star_histogram"),
        parse_page_reviews().alias("reviews"),
    )


def parse_page_prices(pages: DataFrame) -> DataFrame:
    """Parse pages like `parse_product_pages`, but extract only `price_text`."""
    parsed = extract_html_fields(pages, **_PRICE_FIELDS)
    return parsed.withColumn("price_text", _extract_price_text()).drop(*_PRICE_FIELDS)


def product_offer_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's price text, ASIN and brand, and check it against the requested ASIN."""
    parsed = extract_html_fields(
        _read_fetched_pages(spark, source),
        **(_PRICE_FIELDS | _BRAND_FIELDS | _ASIN_FIELDS),
    )
    offers = parsed.select(
        "page_id",
        "asin",
        _extract_price_text().alias("price_text"),
        _extract_page_asin().alias("page_asin"),
        _extract_brand().alias("brand"),
    )
    asin_matches = (null_if_not_found("page_asin") == col("asin")).alias("asin_matches")
    return deduplicate_pages(offers).select(
        "page_id", "asin", "price_text", "page_asin", asin_matches, "brand"
    )


def product_rating_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's average rating and rating count as displayed text."""
    parsed = extract_html_fields(_read_fetched_pages(spark, source), **_RATING_FIELDS)
    rating_columns = [
        _extract_rating_text().alias("rating_text"),
        _extract_total_reviews_text().alias("total_reviews_text"),
    ]
    return deduplicate_pages(parsed.select("page_id", "asin", *rating_columns))


def star_histogram_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's five rating histogram percentages; unparseable bars default to `0%`."""
    parsed = extract_html_fields(
        _read_fetched_pages(spark, source), **_HISTOGRAM_FIELDS
    )
    return deduplicate_pages(parsed.select("page_id", "asin", *_extract_star_shares()))


def product_page_records(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one nested record per page, including reviews, to avoid parsing pages again."""
    pages = read_checked(spark, source, PRODUCT_PAGES).where("html IS NOT NULL")
    records = parse_product_pages(
        pages.select("page_id", "asin", "url", "fetched_at", "html")
    )
    return publish(source, output_dir, PAGE_RECORDS, deduplicate_pages(records))


def _read_fetched_pages(spark: SparkSession, source: Source) -> DataFrame:
    pages = read_table(spark, source, PRODUCT_PAGES)
    return pages.where("html IS NOT NULL").select("page_id", "asin", "html")


def _extract_price_text() -> Column:
    return or_not_found(expr("price_whole || coalesce(price_fraction, '')"))


def _find_cell_by_label(rows: str, label: str) -> Column:
    """Return the cell of the first row in `rows` whose header contains `label`."""
    return expr(f"get(filter({rows}, r -> contains(r.label, '{label}')), 0).cell")


def _extract_page_asin() -> Column:
    complete_rows = "filter(detail_rows, r -> r.cell IS NOT NULL)"
    return or_not_found(
        _find_cell_by_label("headers", "ASIN"),
        _find_cell_by_label(complete_rows, "ASIN"),
    )


def _extract_brand() -> Column:
    byline_brand = expr("""if(contains(byline, 'Visit the'),
            replace(replace(byline, 'Visit the'), 'Store'),
            replace(byline, 'Brand:'))""")
    return or_not_found(
        _find_cell_by_label("headers", "Brand"),
        "overview_brand",
        trim_white_space(byline_brand),
    )


def _extract_rating_text() -> Column:
    first_star_label = get(
        F.filter("icons.label", lambda label: label.rlike(_STAR_LABEL_PATTERN)), 0
    )
    return or_not_found(
        *map(rating_digits, ("average_icon", "average_caption", first_star_label))
    )


def _extract_total_reviews_text() -> Column:
    return or_not_found(
        *(first_match(column, "[0-9,.]+") for column in ("count_caption", "count_link"))
    )


def _extract_star_shares() -> list[Column]:
    shares = []
    for index, name in enumerate(STAR_BARS):
        meter = expr(f"nullif(get(bars, {index}).meter, '') || '%'")
        caption = first_match(expr(f"get(bars, {index}).caption"), "[0-9]+%")
        shares.append(coalesce(meter, caption, lit("0%")).alias(name))
    return shares
