"""Streaming jobs that incrementally update the core tables from the list and detail feeds.

A stream cannot wait for a list to be complete, so it rejects individual rows, not whole batches.
Each `stream_*` function replays stored feeds through its job; `StreamJob.start` runs it live.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import with_size_stats, prefilter_by_keys, salted_join
from shelfpulse.plans.changes import (
    append_new,
    read_matching_months,
    upsert,
    with_new_ids,
)
from shelfpulse.plans.core_load import (
    BACKFILL_COLUMNS,
    append_ranks,
    get_backfilled_ranks,
    prefilter_by_product_day,
    quarantine_late,
    quarantine_rejected,
    read_recent_history,
    refresh_products,
)
from shelfpulse.rules.feed import filter_accepted, gate_rows
from shelfpulse.rules.products import LISTING_COLUMNS
from shelfpulse.rules.rank_prices import with_same_day_price
from shelfpulse.rules.ranks import (
    PRODUCT_DAY_KEY,
    RANK_COLUMNS,
    get_new_daily_ranks,
    with_dispositions,
    with_rank_date,
)
from shelfpulse.settings import LOADED_AT, REPLAY_BATCHES
from shelfpulse.sources.schemas import (
    BEST_SELLERS,
    PRODUCT_DETAILS,
    PRODUCTS,
    RANK_HISTORY,
    Table,
)
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse
from shelfpulse.sources.warehouse import Warehouse, Write
from shelfpulse.streaming.runner import StreamJob

KEPT_LIST_ROWS = Table(
    "reports",
    "kept_list_rows",
    """asin string, rank_date date, id bigint, category string, rank_position int,
    scraped_at timestamp_ntz""",
)
FILLED_RANKS = Table("reports", "filled_ranks", "id bigint, filled boolean")
CURRENT_RANKS = Table(
    "analytics",
    "current_ranks",
    """category string, asin string, rank_position int, scraped_at timestamp_ntz, best_rank int,
    sightings bigint, id bigint""",
)
RANK_OBSERVATIONS = Table(
    "reports",
    "sightings",
    "category string, asin string, scraped_at timestamp_ntz",
    monthly_by="scraped_at",
)

_CATEGORY_PRODUCT_KEY = ["category", "asin"]
_OBSERVATION_KEY = [*_CATEGORY_PRODUCT_KEY, "scraped_at"]
_DETAIL_PRICE_COLUMNS = ["id", "asin", "price", "scraped_at"]


def rank_history_job(loaded_at: datetime = LOADED_AT) -> StreamJob:
    """Append each product's first rank of every new day; quarantine late and invalid rows.

    Per-product state is its latest date in the history table, so the job can alternate with batch
    loads. Rows must arrive in id order.
    """

    def build_writes(warehouse: Warehouse, validated: DataFrame) -> list[Write]:
        rows = validated.select(*RANK_COLUMNS, "reason")
        classified = with_dispositions(rows, read_recent_history(warehouse, rows))
        ranks = with_new_ids(
            warehouse, RANK_HISTORY, classified.withColumnRenamed("id", "feed_id")
        )
        classified = ranks.drop("id").withColumnRenamed("feed_id", "id")
        return [
            append_ranks(warehouse, ranks.where("disposition = 'kept'")),
            Write(KEPT_LIST_ROWS, classified.where("disposition = 'kept'"), "append"),
            quarantine_late(warehouse, classified),
            quarantine_rejected(warehouse, validated),
        ]

    return StreamJob(
        "rank_history",
        (BEST_SELLERS,),
        partial(gate_rows, loaded_at=loaded_at),
        build_writes,
    )


def product_master_job(loaded_at: datetime = LOADED_AT) -> StreamJob:
    """Upsert products after every micro-batch. Rows must arrive in id order."""

    def prepare(feed: DataFrame) -> DataFrame:
        return filter_accepted(gate_rows(feed, loaded_at))

    def build_writes(warehouse: Warehouse, batch_df: DataFrame) -> list[Write]:
        return [refresh_products(warehouse, batch_df)]

    return StreamJob("product_master", (BEST_SELLERS,), prepare, build_writes)


def price_backfill_job() -> StreamJob:
    """Backfill missing rank prices from detail rows of any age. Rows must arrive in id order."""

    def prepare(details: DataFrame) -> DataFrame:
        return details.select("id", "asin", "price", "scraped_at").dropna()

    def build_writes(warehouse: Warehouse, details: DataFrame) -> list[Write]:
        backfilled = get_backfilled_ranks(warehouse, details)
        return [
            upsert(warehouse, RANK_HISTORY, backfilled, ["id"]),
            Write(FILLED_RANKS, backfilled, "append"),
        ]

    return StreamJob("price_backfill", (PRODUCT_DETAILS,), prepare, build_writes)


def priced_ranks_job(loaded_at: datetime = LOADED_AT) -> StreamJob:
    """Build priced daily ranks from both feeds, each in id order, however they interleave.

    Each detail row is stored on arrival and triggers repricing of that product's same-day rank. A
    stream-stream join would need a watermark, which would limit how late a detail row can arrive.
    """

    def prepare(feed: DataFrame, details: DataFrame) -> DataFrame:
        # Distinguishing the feeds by a null struct would force every scan to read all its fields.
        list_rows = gate_rows(feed, loaded_at).selectExpr(
            "true AS is_listed", "struct(*) AS listed"
        )
        detail_rows = details.selectExpr("false AS is_listed", "struct(*) AS visit")
        return list_rows.unionByName(detail_rows, allowMissingColumns=True)

    def get_new_ranks(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
        new_ranks = get_new_daily_ranks(
            filter_accepted(validated), read_recent_history(warehouse, validated)
        )
        return with_new_ids(warehouse, RANK_HISTORY, new_ranks).select(*RANK_COLUMNS)

    def get_ranks_to_reprice(warehouse: Warehouse, details: DataFrame) -> DataFrame:
        ranks_to_reprice = salted_join(
            with_rank_date(
                prefilter_by_product_day(
                    read_matching_months(warehouse, RANK_HISTORY, details), details
                )
            ),
            with_rank_date(details).select(*PRODUCT_DAY_KEY).distinct(),
            PRODUCT_DAY_KEY,
            "left_semi",
            salt="id",
        )
        return materialize(ranks_to_reprice.select(*RANK_COLUMNS))

    def build_writes(warehouse: Warehouse, batch_df: DataFrame) -> list[Write]:
        validated = batch_df.where("is_listed").select("listed.*")
        details = batch_df.where("NOT is_listed").select("visit.*")
        new_ranks, ranks_to_reprice = run_in_parallel(
            warehouse.spark,
            partial(get_new_ranks, warehouse, validated),
            partial(get_ranks_to_reprice, warehouse, details),
        )
        ranks = new_ranks.union(ranks_to_reprice)
        stored_details = prefilter_by_product_day(
            read_matching_months(warehouse, PRODUCT_DETAILS, ranks), ranks
        )
        stored_details = with_size_stats(stored_details.select(*_DETAIL_PRICE_COLUMNS))
        priced = with_same_day_price(
            ranks, stored_details.union(details.select(*_DETAIL_PRICE_COLUMNS))
        )
        return [
            upsert(
                warehouse,
                RANK_HISTORY,
                materialize(priced),
                ["id"],
                displaced=ranks_to_reprice,
            ),
            append_new(warehouse, PRODUCT_DETAILS, details, ["id"]),
            quarantine_rejected(warehouse, validated),
        ]

    return StreamJob(
        "priced_ranks", (BEST_SELLERS, PRODUCT_DETAILS), prepare, build_writes
    )


def current_ranks_job() -> StreamJob:
    """Track each product's current and best rank per category. Rows may arrive in any order."""

    def prepare(feed: DataFrame) -> DataFrame:
        accepted = filter_accepted(
            gate_rows(feed.where("scraped_at IS NOT NULL"), LOADED_AT)
        )
        return accepted.select(*RANK_COLUMNS)

    def build_writes(warehouse: Warehouse, batch_df: DataFrame) -> list[Write]:
        observations_write = append_new(
            warehouse,
            RANK_OBSERVATIONS,
            batch_df.select(*_OBSERVATION_KEY).distinct(),
            _OBSERVATION_KEY,
        )
        count_increments = observations_write.rows.selectExpr(
            *_CATEGORY_PRODUCT_KEY, "1L AS sightings"
        )
        merged = (
            prefilter_by_keys(
                warehouse.read(CURRENT_RANKS), batch_df, _CATEGORY_PRODUCT_KEY
            )
            .unionByName(
                batch_df.selectExpr(
                    "*", "rank_position AS best_rank", "0L AS sightings"
                )
            )
            .unionByName(count_increments, allowMissingColumns=True)
            .groupBy(*_CATEGORY_PRODUCT_KEY)
            .agg(
                *named_exprs(
                    newest="max_by(struct(rank_position, scraped_at, id), struct(scraped_at, -id))",
                    best_rank="min(best_rank)",
                    sightings="sum(sightings)",
                )
            )
        )
        updates = materialize(merged.select("*", "newest.*"))
        return [
            upsert(warehouse, CURRENT_RANKS, updates, _CATEGORY_PRODUCT_KEY),
            observations_write,
        ]

    return StreamJob(
        "current_ranks", (BEST_SELLERS,), prepare, build_writes, ordered=False
    )


def stream_rank_history(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Stream the list feed into the rank history; return the feed rows that became ranks."""
    warehouse = open_warehouse(spark, source, output_dir, RANK_HISTORY)
    rank_history_job(loaded_at).replay(warehouse, source, batches)
    return warehouse.read(KEPT_LIST_ROWS)


def stream_product_master(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Stream the list feed into the product master and return the updated table."""
    warehouse = open_warehouse(spark, source, output_dir, PRODUCTS)
    product_master_job(loaded_at).replay(warehouse, source, batches)
    return warehouse.read(PRODUCTS).select(*LISTING_COLUMNS)


def stream_price_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill prices from the detail stream; return the rank history with filled rows flagged."""
    warehouse = open_warehouse(spark, source, output_dir, RANK_HISTORY)
    price_backfill_job().replay(warehouse, source, batches)
    history = with_rank_date(warehouse.read(RANK_HISTORY))
    flagged = history.join(warehouse.read(FILLED_RANKS), "id", "left").fillna(
        {"filled": False}
    )
    return flagged.select(*BACKFILL_COLUMNS)


def stream_rank_with_prices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Stream both feeds into an initially empty rank history and return it."""
    warehouse = open_warehouse(spark, source, output_dir)
    priced_ranks_job(loaded_at).replay(warehouse, source, batches)
    history = with_rank_date(warehouse.read(RANK_HISTORY))
    return history.select(
        *PRODUCT_DAY_KEY, "category", "rank_position", "scraped_at", "price_on_date"
    )


def stream_current_ranks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the list feed into the table of current and best ranks and return it."""
    warehouse = open_warehouse(spark, source, output_dir)
    current_ranks_job().replay(warehouse, source, batches)
    return warehouse.read(CURRENT_RANKS).drop("id")
