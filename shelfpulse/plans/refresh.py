"""End-to-end refresh pipeline, from landed pages to curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.extract.pages import deduplicate_pages
from shelfpulse.extract.products import parse_product_pages
from shelfpulse.functions import status
from shelfpulse.plans.core_load import merge_into_core
from shelfpulse.plans.detail_load import pages_to_scrapes, build_writes_with_report
from shelfpulse.plans.list_load import build_raw_list_writes, read_lists
from shelfpulse.plans.scrape_load import SCRAPE_TABLES, plan_scrape_saves
from shelfpulse.rules.ranks import PRODUCT_DAY_KEY, with_rank_date
from shelfpulse.settings import SITE_URL
from shelfpulse.sources.schemas import BEST_SELLERS, PRODUCT_PAGES, RANK_HISTORY
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_checked
from shelfpulse.sources.warehouse import Warehouse

# This watermark holds the last rank id from before the refresh and is cleared on completion.
_RANK_WATERMARK_KEY = "ranks_before_refresh"


def weekly_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Load all list pages, then all product pages; return the new ranks with their prices.

    Each step is a single idempotent commit, so an interrupted refresh can safely be rerun.
    """
    warehouse = open_warehouse(
        spark, source, output_dir, *SCRAPE_TABLES, BEST_SELLERS, RANK_HISTORY
    )
    pages = read_checked(spark, source, PRODUCT_PAGES)
    rank_watermark, attempts = run_in_parallel(
        spark,
        lambda: refresh_lists(warehouse, source, site_url),
        lambda: materialize(
            pages_to_scrapes(deduplicate_pages(parse_product_pages(pages)))
        ),
    )
    _refresh_details(warehouse, attempts)
    new_ranks = with_rank_date(
        warehouse.read(RANK_HISTORY).where(col("id") > rank_watermark)
    )
    return new_ranks.select(
        *PRODUCT_DAY_KEY, "category", "rank_position", "price_on_date"
    )


def refresh_lists(
    warehouse: Warehouse, source: Source, site_url: str = SITE_URL
) -> int:
    """Load the list pages (the first step) and return the last rank id from before the refresh.

    New ranks get their prices from the stored details. The product page step fills in the rest.
    """
    rank_watermark = warehouse.mark(_RANK_WATERMARK_KEY)
    if rank_watermark is None:
        rank_watermark = warehouse.last_id(RANK_HISTORY)
    load = read_lists(warehouse, source, site_url=site_url)
    warehouse.commit(
        *build_raw_list_writes(warehouse, load),
        *merge_into_core(warehouse, load.ranked),
        marks={_RANK_WATERMARK_KEY: rank_watermark},
    )
    return rank_watermark


def _refresh_details(warehouse: Warehouse, attempts: DataFrame) -> None:
    attempts_with_status = attempts.withColumns(
        {"status": status.scrape_status(), "message": status.status_message()}
    )
    saves = plan_scrape_saves(warehouse, attempts.where(status.is_valid()))
    warehouse.commit(
        *build_writes_with_report(attempts_with_status, saves),
        marks={_RANK_WATERMARK_KEY: None},
    )
