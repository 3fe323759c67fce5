"""Extract customer reviews from raw product pages."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    get,
    lit,
    posexplode,
    struct,
    transform,
)

from shelfpulse.extract.pages import deduplicate_pages, extract_html_fields
from shelfpulse.functions import html
from shelfpulse.functions.columns import evaluate_once
from shelfpulse.functions.numbers import rating_digits
from shelfpulse.functions.text import first_match, or_not_found, trim_white_space
from shelfpulse.sources.schemas import PRODUCT_PAGES
from shelfpulse.sources.tables import Source, read_table

# Selectors for reviews and their fields.
_REVIEW_SELECTOR = "li[data-hook=review]"
_LOCAL_LIST_SELECTOR = "ul#cm-cr-dp-review-list"
_GLOBAL_LIST_SELECTOR = "ul#cm-cr-global-review-list"
_STARS_SELECTOR = "i[data-hook=review-star-rating] span.a-icon-alt"
_DATE_LINE_SELECTOR = "span[data-hook=review-date]"
_TITLE_SELECTOR = "a[data-hook=review-title]"
_BODY_SELECTOR = "span[data-hook=review-body]"
_ORIGINAL_TEXT_SELECTOR = "span.cr-original-review-content"
_VERIFIED_BADGE_SELECTOR = "span[data-hook=avp-badge-linkless]"
_HELPFUL_VOTES_SELECTOR = "span[data-hook=helpful-vote-statement]"

# Patterns for "Reviewed in Spain on May 4, 2026" and its Spanish variants, in priority order.
PLACE_PATTERNS = (
    r"(?:Calificado en|Reviewed in|Revisado en)\s+(.+?)\s+(?:el|on)",
    r"(?:in|en)\s+(.+?)\s+(?:el|on)",
)
DATE_PATTERNS = (
    r"(?:el|on)\s+(.+)$",
    r"(\d{1,2}\s+(?:de\s+)?\w+\s+(?:de\s+)?\d{4})",
    r"(\w+\s+\d{1,2},?\s+\d{4})",
)


class _FieldExtractor(NamedTuple):
    """The HTML fields a review field requires and the function that computes its value."""

    finds: dict[str, html.Field]
    value: Callable[[Column], Column]


def _build_date_line_extractor(patterns: Iterable[str]) -> _FieldExtractor:
    def extract_value(review: Column) -> Column:
        matches = (
            first_match(review["line"], f"(?idU){pattern}", 1) for pattern in patterns
        )
        return trim_white_space(or_not_found(*matches))

    return _FieldExtractor({"line": html.text(_DATE_LINE_SELECTOR)}, extract_value)


def _extract_title(review: Column) -> Column:
    """Return the untranslated title, falling back to the title link's first non-rating text."""

    def is_title_text(span: Column) -> Column:
        is_icon = coalesce(span["classes"], lit("")).rlike(r"(?<!\S)a-icon-alt(?!\S)")
        return (
            ~is_icon & (span["text"] != "") & ~span["text"].rlike("(?i)stars|estrellas")
        )

    fallback_title = get(F.filter(review["title_spans"], is_title_text), 0)["text"]
    return or_not_found(review["own_title"], fallback_title)


_FIELD_EXTRACTORS = {
    "stars": _FieldExtractor(
        {"icon": html.text(_STARS_SELECTOR)},
        lambda review: or_not_found(rating_digits(review["icon"])),
    ),
    "date": _build_date_line_extractor(DATE_PATTERNS),
    "location": _build_date_line_extractor(PLACE_PATTERNS),
    "title": _FieldExtractor(
        {
            "own_title": html.text(f"{_TITLE_SELECTOR} {_ORIGINAL_TEXT_SELECTOR}"),
            "title_spans": html.select_all(
                f"{_TITLE_SELECTOR} span",
                classes=html.attribute("", "class"),
                text=html.text(),
            ),
        },
        _extract_title,
    ),
    "text": _FieldExtractor(
        {
            "own_body": html.joined_text(
                f"{_BODY_SELECTOR} {_ORIGINAL_TEXT_SELECTOR}", " "
            ),
            "text_block": html.joined_text(f"{_BODY_SELECTOR} div.reviewText", " "),
            "body": html.joined_text(_BODY_SELECTOR, " "),
        },
        lambda review: or_not_found(
            review["own_body"], review["text_block"], review["body"]
        ),
    ),
    "verified_purchase": _FieldExtractor(
        {"badges": html.count(_VERIFIED_BADGE_SELECTOR)},
        lambda review: review["badges"] > 0,
    ),
    "helpful_count": _FieldExtractor(
        {"votes": html.text(_HELPFUL_VOTES_SELECTOR)},
        lambda review: coalesce(review["votes"], lit("")),
    ),
}


def build_review_html_fields(
    parts: Iterable[str] = _FIELD_EXTRACTORS,
) -> dict[str, html.Field]:
    """Return the HTML fields that `parse_page_reviews` requires for the same `parts`."""
    fields = {
        name: field
        for part in parts
        for name, field in _FIELD_EXTRACTORS[part].finds.items()
    }
    return {
        "reviews": html.select_all(
            _REVIEW_SELECTOR,
            id=html.attribute("", "id"),
            is_local=html.is_inside(_LOCAL_LIST_SELECTOR),
            is_global=html.is_inside(_GLOBAL_LIST_SELECTOR),
            **fields,
        )
    }


def parse_page_reviews(parts: Iterable[str] = _FIELD_EXTRACTORS) -> Column:
    """Return a page's reviews that have an ID, deduplicated by ID, local list before global.

    Falls back to reviews elsewhere on the page only if neither list has a review with an ID.
    """
    candidates = expr(
        """if(exists(reviews, r -> r.id <> '' AND (r.is_local OR r.is_global)),
            filter(reviews, r -> r.id <> '' AND r.is_local)
                || filter(reviews, r -> r.id <> '' AND r.is_global),
            filter(reviews, r -> r.id <> ''))"""
    )

    def deduplicate_by_id(reviews: Column) -> Column:
        return F.filter(
            reviews, lambda r, i: array_position(reviews["id"], r["id"]) == i + 1
        )

    def build_record(review: Column) -> Column:
        values = (_FIELD_EXTRACTORS[part].value(review).alias(part) for part in parts)
        return struct(review["id"].alias("review_id"), *values)

    return transform(evaluate_once(candidates, deduplicate_by_id), build_record)


def page_reviews_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract distinct reviews per page with position, stars, verified flag and helpful votes."""
    return _extract_review_rows(
        spark, source, "stars", "verified_purchase", "helpful_count"
    ).selectExpr(
        "page_id",
        "review_id",
        "asin",
        "position",
        "stars AS stars_text",
        "verified_purchase",
        "helpful_count AS helpful_text",
    )


def review_text_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each review's full original title and body, excluding the site's translation."""
    reviews = _extract_review_rows(spark, source, "title", "text")
    return reviews.selectExpr("page_id", "review_id", "title", "text AS review_text")


def review_origin_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each review's location and date from its English or Spanish date line."""
    reviews = _extract_review_rows(spark, source, "location", "date")
    return reviews.selectExpr("page_id", "review_id", "location", "date AS date_text")


def _extract_review_rows(spark: SparkSession, source: Source, *parts: str) -> DataFrame:
    pages = read_table(spark, source, PRODUCT_PAGES).where("html IS NOT NULL")
    parsed = extract_html_fields(
        pages.select("page_id", "asin", "html"), **build_review_html_fields(parts)
    )
    return (
        deduplicate_pages(
            parsed.select("page_id", "asin", parse_page_reviews(parts).alias("reviews"))
        )
        .select("page_id", "asin", posexplode("reviews").alias("index", "review"))
        .selectExpr("page_id", "asin", "index + 1 AS position", "review.*")
    )
