"""Extract items and pagination from raw top-list pages.

A run is a single crawl of one list, identified by `list_id` and `started_at`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, posexplode, struct, transform, when

from shelfpulse.extract.pages import deduplicate_pages, extract_html_fields
from shelfpulse.functions import html
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.text import or_not_found
from shelfpulse.operators.graphs import steps_from_start
from shelfpulse.operators.joins import salted_join
from shelfpulse.settings import SITE_URL
from shelfpulse.sources.schemas import CATEGORY_LISTS, LIST_PAGES
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, read_table, read_tables

RUN_KEYS = ["list_id", "started_at"]

# Selectors for list items, their fields and the next-page link.
_ITEM_SELECTOR = "div#gridItemRoot"
_ITEM_FIELDS = {
    "key": html.attribute("div[data-asin]", "data-asin"),
    "name": html.joined_text("div._cDEzb_p13n-sc-css-line-clamp-3_g3dy1", ""),
    "link": html.attribute("a.a-link-normal", "href"),
    "image": html.attribute("img", "src"),
}
_NEXT_LINK = html.attribute("li.a-last a", "href")


def parse_list_pages(pages: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Return one row per distinct page with its run keys and unfiltered `items` in page order."""

    def build_item(raw_item: Column) -> Column:
        return struct(
            or_not_found(raw_item["key"]).alias("asin"),
            or_not_found(raw_item["name"]).alias("product_name"),
            or_not_found(_to_absolute_url(raw_item["link"], site_url)).alias(
                "product_url"
            ),
            or_not_found(when(raw_item["image"] != "", raw_item["image"])).alias(
                "image_url"
            ),
        )

    parsed = extract_html_fields(
        pages, items=html.select_all(_ITEM_SELECTOR, **_ITEM_FIELDS)
    )
    return deduplicate_pages(
        parsed.select(
            "page_id", *RUN_KEYS, transform("items", build_item).alias("items")
        )
    )


def list_items_extract(
    spark: SparkSession, source: Source, site_url: str = SITE_URL
) -> DataFrame:
    """Extract each list item with its position on the page; missing fields default to `N/A`."""
    return (
        parse_list_pages(read_table(spark, source, LIST_PAGES), site_url)
        .select("page_id", posexplode("items").alias("index", "item"))
        .selectExpr("page_id", "index + 1 AS position", "item.*")
    )


def list_page_chain(
    spark: SparkSession, source: Source, site_url: str = SITE_URL
) -> DataFrame:
    """Validate each run's pagination by following next-page links from the list's first page.

    Each page gets its item count and page number (null if unreachable). On the last page,
    `chain_end` records why traversal stopped: the list is `complete`, the link forms a `loop`, or
    the next page is `missing`. If a URL was fetched more than once, traversal uses the first fetch.
    """
    raw_pages, lists = read_tables(spark, source, LIST_PAGES, CATEGORY_LISTS)
    parsed = extract_html_fields(
        raw_pages, item_count=html.count(_ITEM_SELECTOR), link=_NEXT_LINK
    )
    next_url = _to_absolute_url(col("link"), site_url).alias("next_url")
    pages = materialize(
        deduplicate_pages(
            parsed.select("page_id", *RUN_KEYS, "url", "item_count", next_url)
        )
    )
    linked = materialize(_link_pages(pages, lists, site_url))

    distances = steps_from_start(
        linked.selectExpr("page_id AS node", "successor", "is_start")
    )
    page_numbers = distances.selectExpr(
        "node AS page_id", "int(steps + 1) AS page_number"
    )
    next_numbers = page_numbers.toDF("successor", "next_number")
    numbered = salted_join(
        linked.join(page_numbers, "page_id", "left"),
        next_numbers,
        ["successor"],
        "left",
        salt="page_id",
    )
    chain_end = """CASE
        WHEN page_number IS NULL THEN NULL
        WHEN next_url IS NULL THEN 'complete'
        WHEN successor IS NULL THEN 'missing'
        WHEN next_number <= page_number THEN 'loop'
    END"""
    return numbered.select(
        "page_id",
        *RUN_KEYS,
        "item_count",
        "next_url",
        "page_number",
        *named_exprs(chain_end=chain_end)
    )


def _link_pages(pages: DataFrame, lists: DataFrame, site_url: str) -> DataFrame:
    """Add `successor`, the next page's ID within the run, and flag first pages with `is_start`."""
    first_fetches = pages.groupBy(*RUN_KEYS, "url").agg(
        *named_exprs(page_id="min(page_id)")
    )
    start_urls = lists.select(
        "list_id", concat(lit(site_url), "list_path").alias("url")
    )
    start_pages = salted_join(
        first_fetches, start_urls, ["list_id", "url"], "left_semi", salt="page_id"
    )
    successors = first_fetches.selectExpr(
        *RUN_KEYS, "url AS next_url", "page_id AS successor"
    )
    return salted_join(
        pages, successors, [*RUN_KEYS, "next_url"], "left", salt="page_id"
    ).join(start_pages.selectExpr("page_id", "true AS is_start"), "page_id", "left")


def _to_absolute_url(link: Column, site_url: str) -> Column:
    return when(link != "", concat(lit(site_url), link))
