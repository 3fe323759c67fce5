"""Product detail load jobs. Each selects different scrapes, but all share the same save logic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, when, xxhash64

from shelfpulse.extract.pages import deduplicate_pages
from shelfpulse.extract.products import parse_product_pages
from shelfpulse.functions import status
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.dates import timestamp_literal
from shelfpulse.functions.numbers import parse_price
from shelfpulse.operators.joins import prefilter_by_keys, salted_join
from shelfpulse.operators.picks import first_per_key, last_per_key, top_rows_per_key
from shelfpulse.plans.changes import upsert
from shelfpulse.plans.queues import (
    filter_due_products,
    latest_list_queue,
    rank_by_priority,
)
from shelfpulse.plans.scrape_load import (
    SAVED_SCRAPES,
    SCRAPE_TABLES,
    SavePlan,
    plan_scrape_saves,
)
from shelfpulse.rules.details import SAVE_FLAGS, HAS_DATA_TO_SAVE, with_save_flags
from shelfpulse.settings import AS_OF
from shelfpulse.sources.schemas import (
    BEST_SELLERS,
    PRODUCT_PAGES,
    PRODUCTS,
    RANK_HISTORY,
    SCRAPED_PRODUCTS,
    Table,
)
from shelfpulse.sources.scratch import materialize, scratch_scope
from shelfpulse.sources.tables import Source, open_warehouse, read_checked
from shelfpulse.sources.warehouse import Warehouse, Write

DETAIL_ATTEMPTS = Table("reports", "detail_attempts")
DETAIL_STATUS_COUNTS = Table("reports", "detail_status_counts")
RETRY_PASSES = Table("reports", "retry_passes")
STILL_FAILING = Table("reports", "still_failing")
BACKLOG_RUNS = Table(
    "reports", "backlog_runs", "run int, parts_left int, outcome string"
)

_DONE_MESSAGE = "done on that day"


def product_details_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_age_days: float = 1,
    limit: int | None = None,
    asin: str | None = None,
) -> DataFrame:
    """Load each due product's first page fetched since `as_of` and return the outcomes.

    `limit` restricts the load to the highest-priority products. `asin` loads only that product,
    even if it is not due or was already loaded that day. Only valid pages are saved.
    """
    warehouse = open_warehouse(spark, source, output_dir, *SCRAPE_TABLES, RANK_HISTORY)
    products = warehouse.read(PRODUCTS).select(
        "asin", "has_details", "last_details_scrape"
    )
    if asin is None:
        queue = filter_due_products(products, as_of, max_age_days)
        queue = queue if limit is None else rank_by_priority(queue, limit)
    else:
        queue = products.where(col("asin") == asin)

    pages = read_checked(spark, source, PRODUCT_PAGES)
    pages = pages.where(col("fetched_at") >= timestamp_literal(as_of))
    first_fetches = pages.groupBy("asin").agg(*named_exprs(page_id="min(page_id)"))
    page_keys = materialize(
        first_fetches.join(queue, "asin").select("page_id", "last_details_scrape")
    )
    already_loaded = lit(asin is None) & expr(
        "date(last_details_scrape) <=> date(fetched_at)"
    )
    parsed = deduplicate_pages(
        parse_product_pages(prefilter_by_keys(pages, page_keys, ["page_id"]))
    )
    attempts = materialize(
        pages_to_scrapes(
            parsed.join(page_keys, "page_id").withColumn("done", already_loaded)
        )
    )

    is_saved = ~col("done") & status.is_valid()
    attempts_with_status = attempts.withColumns(
        {
            "status": when(col("done"), status.SKIPPED).otherwise(
                status.scrape_status()
            ),
            "message": when(col("done"), _DONE_MESSAGE).otherwise(
                status.status_message()
            ),
        }
    )
    warehouse.commit(
        *build_writes_with_report(
            attempts_with_status, plan_scrape_saves(warehouse, attempts.where(is_saved))
        )
    )
    outcome = (
        when(col("done"), "skipped")
        .when(isnotnull("error_kind"), "error")
        .when(is_saved, "valid")
        .otherwise("invalid")
    )
    price = when(is_saved, parse_price("price"))
    return attempts.select(
        "asin",
        *named_exprs(page_id="scrape_id"),
        outcome.alias("outcome"),
        price.alias("price"),
    )


def latest_list_details_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    limit: int = 100,
) -> DataFrame:
    """Load the next scrape of each product on the latest list. Run this after a list load.

    Returns the queue with the status of each product; those not scraped yet are `pending`.
    """
    warehouse = open_warehouse(spark, source, output_dir, *SCRAPE_TABLES, BEST_SELLERS)
    queue = latest_list_queue(
        warehouse.read(BEST_SELLERS), warehouse.read(PRODUCTS), as_of, limit
    )
    queue = materialize(queue)
    scrapes = prefilter_by_keys(
        _read_scrapes_since(spark, source, as_of), queue, ["asin"]
    )
    attempts = materialize(
        queue.join(first_per_key(scrapes, ["asin"], "scrape_id"), "asin", "left")
    )
    is_scraped = isnotnull("scrape_id")
    attempts_with_status = attempts.withColumns(
        {
            "status": when(is_scraped, status.scrape_status()).otherwise(
                status.PENDING
            ),
            "message": when(is_scraped, status.status_message()),
        }
    )
    valid_scrapes = attempts.where(status.is_valid())
    warehouse.commit(
        *build_writes_with_report(
            attempts_with_status, plan_scrape_saves(warehouse, valid_scrapes)
        )
    )
    return attempts_with_status.select(
        "asin", "queue_position", "category", "scrape_id", "status"
    )


def details_retry_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_age_days: float = 1,
    max_passes: int = 5,
) -> DataFrame:
    """Retry due products until a pass has no errors, up to `max_passes`; return counts per pass.

    Pass n uses the nth scrape of every product that has not succeeded yet. Products are retried
    independently, so all passes are computed together and saved in one commit.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    warehouse = open_warehouse(spark, source, output_dir, *SCRAPE_TABLES)
    scrapes = _read_scrapes_since(spark, source, as_of)
    due_products = filter_due_products(warehouse.read(PRODUCTS), as_of, max_age_days)
    retry_passes = materialize(_build_retry_passes(due_products, scrapes, max_passes))

    failed_attempts = retry_passes.where(col("status").isin(*status.ERRORS))
    passes_with_errors = {
        row.pass_number
        for row in failed_attempts.select("pass_number").distinct().collect()
    }
    last_pass = min(set(range(1, max_passes)) - passes_with_errors, default=max_passes)
    retry_passes = retry_passes.where(col("pass_number") <= last_pass)

    successful_ids = retry_passes.where(col("status") == status.SUCCESS).select(
        "scrape_id"
    )
    warehouse.commit(
        *plan_scrape_saves(
            warehouse, _select_full_scrapes(scrapes, successful_ids)
        ).writes,
        Write(RETRY_PASSES, _count_by_pass(retry_passes)),
        Write(STILL_FAILING, _get_unresolved_failures(retry_passes)),
    )
    return warehouse.read(RETRY_PASSES)


def details_backlog_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    parts: int = 2,
    stop_after: int | None = None,
) -> DataFrame:
    """Backfill scrapes for each product's incomplete days; return all successful scrapes so far.

    A day is complete once a scrape saves details or a price; see `details_save_report`.
    Products are committed in `parts` batches. No rule spans multiple products, so restarting
    after a crash, or after `stop_after` batches, produces the same final tables.
    """
    warehouse = open_warehouse(spark, source, output_dir, *SCRAPE_TABLES)
    scrapes = read_checked(spark, source, SCRAPED_PRODUCTS)
    backlog = _build_backlog(scrapes, warehouse.read(PRODUCTS)).where("is_loaded")
    backlog = materialize(
        backlog.withColumn("part", pmod(xxhash64("asin"), lit(parts)))
    )
    pending_parts = sorted(
        row.part for row in backlog.select("part").distinct().collect()
    )
    run_id = warehouse.mark("backlog_run", 0) + 1

    for parts_processed, part in enumerate(pending_parts[:stop_after], 1):
        with scratch_scope():
            scrapes_to_load = _select_full_scrapes(
                scrapes, backlog.where(col("part") == part)
            )
            warehouse.commit(
                *plan_scrape_saves(
                    warehouse, scrapes_to_load, refuse_overflows=True
                ).writes,
                _record_run(
                    warehouse, run_id, parts_left=len(pending_parts) - parts_processed
                ),
                marks={"backlog_run": run_id},
            )
    return warehouse.read(SAVED_SCRAPES).selectExpr(
        "asin", "date(scraped_at) AS scrape_date", "scrape_id", "scraped_at", "brand"
    )


def details_load_resume(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    parts: int = 2,
    stop_after: int = 1,
) -> DataFrame:
    """Test recovery by stopping and resuming the backlog load; return both runs' saved scrapes."""
    output_dir = str(open_warehouse(spark, source, output_dir).root)
    details_backlog_load(spark, source, output_dir, parts, stop_after)
    return details_backlog_load(spark, source, output_dir, parts=1)


def details_save_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load all scrapes of known products and report what was saved from each.

    Details, price and new reviews are saved independently, even if one is rejected. A scrape
    succeeds if it saves details or a price; the product's later scrapes that day are skipped.
    """
    warehouse = open_warehouse(spark, source, output_dir, *SCRAPE_TABLES)
    scrapes = read_checked(spark, source, SCRAPED_PRODUCTS)
    attempts = materialize(_build_backlog(scrapes, warehouse.read(PRODUCTS)))
    scrapes_to_load = _select_full_scrapes(scrapes, attempts.where("is_loaded"))
    saves = plan_scrape_saves(warehouse, scrapes_to_load, refuse_overflows=True)
    warehouse.commit(*build_writes_with_report(attempts, saves))
    report = warehouse.read(DETAIL_ATTEMPTS)
    return report.select("scrape_id", "asin", "status", *SAVE_FLAGS, "reviews_added")


def pages_to_scrapes(parsed_pages: DataFrame) -> DataFrame:
    """Rename parsed product page columns to match the scraped products schema."""
    return parsed_pages.withColumnsRenamed(
        {"page_id": "scrape_id", "fetched_at": "scraped_at"}
    )


def build_writes_with_report(attempts: DataFrame, saves: SavePlan) -> list[Write]:
    """Build the writes for a detail load, including the per-attempt report and status counts."""
    report = (
        attempts.select("scrape_id", "asin", "scraped_at", "status", "message")
        .join(saves.outcomes, "scrape_id", "left")
        .fillna(dict.fromkeys(SAVE_FLAGS, False) | {"reviews_added": 0})
    )
    return [
        *saves.writes,
        Write(DETAIL_ATTEMPTS, report),
        Write(
            DETAIL_STATUS_COUNTS,
            attempts.groupBy("status").agg(*named_exprs(attempts="count(*)")),
        ),
    ]


def _read_scrapes_since(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    scrapes = read_checked(spark, source, SCRAPED_PRODUCTS)
    return scrapes.where(col("scraped_at") >= timestamp_literal(as_of))


def _select_full_scrapes(scrapes: DataFrame, scrape_keys: DataFrame) -> DataFrame:
    """Select and deduplicate scrapes by key. Other scrapes' reviews are dropped at the scan."""
    candidates = prefilter_by_keys(scrapes, scrape_keys, ["scrape_id"]).dropDuplicates(
        ["scrape_id"]
    )
    return materialize(candidates.join(scrape_keys, "scrape_id", "left_semi"))


def _build_retry_passes(
    due_products: DataFrame, scrapes: DataFrame, max_passes: int
) -> DataFrame:
    """Return one row per product and pass it is queued for, with that pass's attempt, if any."""
    attempts = scrapes.select(
        "asin",
        "scrape_id",
        status.scrape_status().alias("status"),
        status.status_message().alias("message"),
    ).dropDuplicates(["scrape_id"])
    attempts_by_product = (
        top_rows_per_key(
            attempts, ["asin"], max_passes, "scrape_id", position="attempt"
        )
        .groupBy("asin")
        .agg(
            *named_exprs(
                attempts="array_sort(collect_list(struct(scrape_id, status, message)))"
            )
        )
    )
    first_success = f"nullif(array_position(attempts.status, '{status.SUCCESS}'), 0)"
    pass_count = f"coalesce({first_success}, {max_passes})"
    return (
        due_products.join(attempts_by_product, "asin", "left")
        .selectExpr(
            "asin",
            "attempts",
            f"explode(sequence(1, int({pass_count}))) AS pass_number",
        )
        .selectExpr("asin", "pass_number", "get(attempts, pass_number - 1) AS attempt")
        .select("asin", "pass_number", "attempt.*")
    )


def _count_by_pass(retry_passes: DataFrame) -> DataFrame:
    outcomes = (status.SUCCESS, status.NO_DATA, *status.ERRORS)
    first_pass = retry_passes.sparkSession.sql("SELECT 1 AS pass_number")
    return (
        retry_passes.unionByName(first_pass, allowMissingColumns=True)
        .groupBy("pass_number")
        .agg(
            *named_exprs(queued="count(asin)", attempted="count(status)"),
            *named_exprs(
                **{outcome: f"count_if(status = '{outcome}')" for outcome in outcomes}
            ),
        )
    )


def _get_unresolved_failures(retry_passes: DataFrame) -> DataFrame:
    last_attempts = last_per_key(
        retry_passes.where("status IS NOT NULL"), ["asin"], "pass_number"
    )
    return last_attempts.where(col("status") != status.SUCCESS)


def _build_backlog(scrapes: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct scrapes of known products with their status, message and `is_loaded` flag."""
    product_day_key = ["asin", "scrape_date"]
    has_overflow = status.is_valid() & ~col("details_saved")
    attempts = materialize(
        with_save_flags(scrapes, refuse_overflows=True)
        .select(
            "scrape_id",
            "asin",
            "scraped_at",
            *named_exprs(scrape_date="date(scraped_at)", saves=HAS_DATA_TO_SAVE),
            status.is_valid().alias("is_valid"),
            status.scrape_status().alias("status"),
            when(has_overflow, "a number is too large to store")
            .otherwise(status.status_message())
            .alias("message"),
        )
        .distinct()
    )
    product_days = (
        attempts.groupBy(*product_day_key)
        .agg(*named_exprs(first_success="min(if(saves, scrape_id, NULL))"))
        .join(
            products.selectExpr("asin", "date(last_details_scrape) AS done_through"),
            "asin",
        )
    )
    is_skipped = "(scrape_date <= done_through OR scrape_id > first_success) IS TRUE"
    outcome = f"""CASE
        WHEN {is_skipped} THEN '{status.SKIPPED}'
        WHEN is_valid AND NOT saves THEN '{status.NO_DATA}'
        ELSE status
    END"""
    return salted_join(
        attempts, product_days, product_day_key, salt="scrape_id"
    ).select(
        "scrape_id",
        "asin",
        "scraped_at",
        *named_exprs(
            status=outcome,
            message=f"if({is_skipped}, '{_DONE_MESSAGE}', message)",
            is_loaded=f"is_valid AND NOT ({is_skipped})",
        ),
    )


def _record_run(warehouse: Warehouse, run_id: int, parts_left: int) -> Write:
    """Upsert the run status. It stays `interrupted` until the last commit, in case of a crash."""
    outcome = "interrupted" if parts_left else "completed"
    run_status = warehouse.spark.sql(
        "SELECT ? AS run, ? AS parts_left, ? AS outcome", [run_id, parts_left, outcome]
    )
    return upsert(warehouse, BACKLOG_RUNS, run_status, ["run"])
