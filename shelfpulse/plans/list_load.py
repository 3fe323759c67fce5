"""Load landed best-seller list pages into ranked raw rows and merge them into the core tables.

A run's pages may arrive in several batches. All parsed pages are stored, so when a page arrives
late, the whole run is revalidated and reranked, and its rows are replaced.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, transform, when

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.extract.lists import RUN_KEYS, parse_list_pages
from shelfpulse.extract.pages import deduplicate_pages
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.text import is_present
from shelfpulse.operators.joins import filter_new_keys, prefilter_by_keys, salted_join
from shelfpulse.operators.running import (
    RunningAggregate,
    id_block,
    with_running_aggregates,
)
from shelfpulse.plans.changes import (
    append_new,
    read_matching_months,
    upsert,
    with_new_ids,
)
from shelfpulse.plans.core_load import merge_into_core
from shelfpulse.rules.products import MAX_ASIN_LENGTH
from shelfpulse.settings import SITE_URL
from shelfpulse.sources.schemas import (
    BEST_SELLERS,
    CATEGORY_LISTS,
    LIST_PAGES,
    PRODUCTS,
    RANK_HISTORY,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_checked
from shelfpulse.sources.warehouse import Warehouse, Write

PARSED_PAGES = Table("raw", "list_page_items", monthly_by="started_at")
RUN_IDS = Table("reports", "list_run_ids")
LIST_RUNS = Table("reports", "list_runs")
DROPPED_ITEMS = Table("quarantine", "list_items")
REJECTED_RUNS = Table("quarantine", "list_runs")


@dataclass(frozen=True)
class ListLoad:
    """Parsed and validated data for the runs affected by a batch of list pages.

    `pages` holds all their pages so far, with a rejection `reason` on each invalid item. `runs`
    holds each run's counts and outcome, and `ranked` holds the raw list rows of the valid runs.
    """

    pages: DataFrame
    runs: DataFrame
    ranked: DataFrame


def all_categories_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    list_id: int | None = None,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Append runs for all lists, or only `list_id`, to the raw list table; return the run report.

    Each run is loaded atomically. Invalid runs are reported and do not block the others.
    """
    warehouse = open_warehouse(spark, source, output_dir, BEST_SELLERS)
    load = read_lists(warehouse, source, list_id, site_url)
    warehouse.commit(*build_raw_list_writes(warehouse, load))
    return load.runs


def best_sellers_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    list_id: int | None = None,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Load list pages into the raw list table, product master and rank history in one commit.

    Returns the ranked items. The load is idempotent.
    """
    warehouse = open_warehouse(
        spark, source, output_dir, BEST_SELLERS, PRODUCTS, RANK_HISTORY
    )
    load = read_lists(warehouse, source, list_id, site_url)
    warehouse.commit(
        *build_raw_list_writes(warehouse, load),
        *merge_into_core(warehouse, load.ranked),
    )
    return load.ranked.select(
        "list_id",
        "scraped_at",
        "rank_position",
        "category",
        "asin",
        "product_name",
        "product_url",
    )


def read_lists(
    warehouse: Warehouse,
    source: Source,
    list_id: int | None = None,
    site_url: str = SITE_URL,
) -> ListLoad:
    """Parse the landed list pages once, validate their runs and rank the items of valid runs."""
    raw_pages = read_checked(warehouse.spark, source, LIST_PAGES)
    if list_id is not None:
        raw_pages = raw_pages.where(col("list_id") == list_id)
    pages = materialize(_validate_items(parse_list_pages(raw_pages, site_url)))
    if warehouse.has(PARSED_PAGES):
        stored_pages = prefilter_by_keys(
            read_matching_months(warehouse, PARSED_PAGES, pages), pages, RUN_KEYS
        )
        incoming_runs = pages.select(*RUN_KEYS).distinct()
        previous_pages = salted_join(
            stored_pages, incoming_runs, RUN_KEYS, "left_semi", salt="page_id"
        )
        pages = materialize(deduplicate_pages(pages.unionByName(previous_pages)))
    runs = materialize(
        _validate_runs(pages, read_checked(warehouse.spark, source, CATEGORY_LISTS))
    )
    order_columns = ("scraped_at", "list_id", "rank_position")
    return ListLoad(
        pages,
        runs,
        with_new_ids(warehouse, BEST_SELLERS, _rank_items(pages, runs), *order_columns),
    )


def build_raw_list_writes(warehouse: Warehouse, load: ListLoad) -> list[Write]:
    """Build the writes for new or changed runs, their report and the quarantined records."""
    runs, ranked = load.runs, load.ranked
    if warehouse.has(LIST_RUNS):
        comparison_columns = [*RUN_KEYS, "pages_processed", "outcome"]
        runs = materialize(
            filter_new_keys(runs, warehouse.read(LIST_RUNS), comparison_columns)
        )
        ranked = salted_join(
            ranked, runs.select(*RUN_KEYS), RUN_KEYS, "left_semi", salt="id"
        )
    id_ranges = ranked.groupBy(*RUN_KEYS).agg(
        *named_exprs(first_id="min(id)", last_id="max(id)")
    )
    dropped_items = (
        load.pages.select("page_id", *RUN_KEYS, posexplode("items"))
        .where("col.reason IS NOT NULL")
        .selectExpr("page_id", "pos + 1 AS position", *RUN_KEYS, "col.*")
    )
    rejected_runs = runs.where("outcome <> 'loaded'").selectExpr(
        *RUN_KEYS, "outcome AS reason"
    )
    row_writes, *other_writes = run_in_parallel(
        warehouse.spark,
        lambda: _build_row_writes(warehouse, runs, ranked),
        lambda: upsert(warehouse, LIST_RUNS, runs, RUN_KEYS),
        lambda: upsert(warehouse, RUN_IDS, id_ranges, RUN_KEYS, displaced=runs),
        lambda: upsert(
            warehouse, REJECTED_RUNS, rejected_runs, RUN_KEYS, displaced=runs
        ),
        lambda: append_new(warehouse, PARSED_PAGES, load.pages, ["page_id"]),
        lambda: append_new(
            warehouse, DROPPED_ITEMS, dropped_items, ["page_id", "position"]
        ),
    )
    return [*row_writes, *other_writes]


def _build_row_writes(
    warehouse: Warehouse, runs: DataFrame, ranked: DataFrame
) -> list[Write]:
    """Build the writes that insert the `ranked` rows, replacing any existing rows of `runs`."""
    if not warehouse.has(RUN_IDS):
        return [Write(BEST_SELLERS, ranked, "append")]
    reprocessed_runs = warehouse.read(RUN_IDS).join(runs, RUN_KEYS, "left_semi")
    if reprocessed_runs.isEmpty():
        return [Write(BEST_SELLERS, ranked, "append")]
    stale_ids = reprocessed_runs.selectExpr(
        "list_id", "explode(sequence(first_id, last_id)) AS id"
    )
    stale_rows = materialize(
        prefilter_by_keys(warehouse.read(BEST_SELLERS), stale_ids, ["id"]).join(
            stale_ids, "id"
        )
    )
    writes = [upsert(warehouse, BEST_SELLERS, ranked, ["id"], displaced=stale_rows)]
    if warehouse.has(RANK_HISTORY):
        writes.append(_revise_ranks(warehouse, stale_rows, ranked))
    return writes


def _revise_ranks(
    warehouse: Warehouse, stale_rows: DataFrame, ranked: DataFrame
) -> Write:
    """Update the ranks derived from `stale_rows`, or delete them if their run has now failed."""
    listing_key = ["asin", "category", "scraped_at", "rank_position"]
    stored_ranks = prefilter_by_keys(
        read_matching_months(warehouse, RANK_HISTORY, stale_rows),
        stale_rows,
        listing_key,
    )
    source_lists = stale_rows.groupBy(*listing_key).agg(
        *named_exprs(list_id="min(list_id)")
    )
    affected_ranks = materialize(stored_ranks.join(source_lists, listing_key))
    item_key = ["list_id", "scraped_at", "asin"]
    new_positions = ranked.groupBy(*item_key).agg(
        *named_exprs(rank_position="min(rank_position)")
    )
    updated_ranks = affected_ranks.drop("rank_position").join(new_positions, item_key)
    return upsert(
        warehouse, RANK_HISTORY, updated_ranks, ["id"], displaced=affected_ranks
    )


def _validate_items(pages: DataFrame) -> DataFrame:
    def with_rejection_reason(item: Column) -> Column:
        reason = when(~is_present(item["asin"]), "missing_asin").when(
            ~is_present(item["product_name"]), "missing_name"
        )
        return item.dropFields("image_url").withField("reason", reason)

    valid_items = "filter(items, item -> item.reason IS NULL)"
    return pages.withColumn("items", transform("items", with_rejection_reason)).select(
        "*",
        *named_exprs(
            scraped="size(items)",
            valid=f"size({valid_items})",
            has_long_key=f"exists({valid_items}, item -> length(item.asin) > {MAX_ASIN_LENGTH})",
        ),
    )


def _validate_runs(pages: DataFrame, category_lists: DataFrame) -> DataFrame:
    count_exprs = {
        "pages_processed": "count(*)",
        "products_scraped": "sum(scraped)",
        "products_valid": "sum(valid)",
    }
    runs = pages.groupBy(*RUN_KEYS).agg(
        *named_exprs(**count_exprs, has_long_key="bool_or(has_long_key)")
    )
    outcome = """CASE
        WHEN category IS NULL THEN 'unknown_list'
        WHEN has_long_key THEN 'failed'
        WHEN products_valid = 0 THEN 'empty'
        ELSE 'loaded'
    END"""
    categories = category_lists.select("list_id", "category")
    return salted_join(runs, categories, ["list_id"], "left", salt="started_at").select(
        *RUN_KEYS,
        "category",
        *count_exprs,
        *named_exprs(
            products_loaded=f"if({outcome} = 'loaded', products_valid, 0)",
            outcome=outcome,
        ),
    )


def _rank_items(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank the valid items across each run's pages, using page offsets to avoid sorting items."""
    pages_with_offsets = with_running_aggregates(
        pages,
        RUN_KEYS,
        "page_id",
        id_block("page_id"),
        earlier_items=RunningAggregate("sum", "valid"),
    )
    valid_runs = runs.where("outcome = 'loaded'").select(*RUN_KEYS, "category")
    return (
        salted_join(pages_with_offsets, valid_runs, RUN_KEYS, salt="page_id")
        .selectExpr("*", "posexplode(filter(items, item -> item.reason IS NULL))")
        .selectExpr(
            *RUN_KEYS,
            "started_at AS scraped_at",
            "category",
            "int(earlier_items + pos + 1) AS rank_position",
            "col.asin",
            "col.product_name",
            "col.product_url",
        )
    )
