"""Streams end in the same tables however their input is cut, ordered, repeated or interrupted."""

from collections import Counter
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.sources.schemas import (
    BEST_SELLERS,
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    PRODUCT_PAGES,
    PRODUCTS,
    RANK_HISTORY,
    SCRAPED_PRODUCTS,
    Table,
)
from shelfpulse.sources.warehouse import Warehouse
from shelfpulse.streaming import lists, lists_sql, scrapes, scrapes_sql
from shelfpulse.streaming.runner import StreamJob, read_stream
from tests import page_results
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    run_concurrently,
    read_stored_rows,
    write_parquet_file,
)

ORDER_INDEPENDENT_STREAMS = {
    lists.stream_current_ranks: partial(
        run_sql, sql=lists_sql.STREAM_CURRENT_RANKS_SQL
    ),
    scrapes.stream_price_upsert: partial(
        run_sql, sql=scrapes_sql.STREAM_PRICE_UPSERT_SQL
    ),
    scrapes.stream_quality_monitor: partial(
        run_sql, sql=scrapes_sql.STREAM_QUALITY_MONITOR_SQL
    ),
    scrapes.stream_page_ingest: page_results.stream_page_ingest,
}
STREAMS = ORDER_INDEPENDENT_STREAMS | {
    lists.stream_rank_with_prices: partial(
        run_sql, sql=lists_sql.STREAM_RANK_WITH_PRICES_SQL
    ),
    lists.stream_rank_history: partial(run_sql, sql=lists_sql.STREAM_RANK_HISTORY_SQL),
    lists.stream_product_master: partial(
        run_sql, sql=lists_sql.STREAM_PRODUCT_MASTER_SQL
    ),
    lists.stream_price_backfill: partial(
        run_sql, sql=lists_sql.STREAM_PRICE_BACKFILL_SQL
    ),
    scrapes.stream_new_reviews: partial(
        run_sql, sql=scrapes_sql.STREAM_NEW_REVIEWS_SQL
    ),
}
ORDER_INDEPENDENT_INPUTS = {
    lists.stream_current_ranks: BEST_SELLERS,
    scrapes.stream_price_upsert: SCRAPED_PRODUCTS,
    scrapes.stream_quality_monitor: SCRAPED_PRODUCTS,
    scrapes.stream_page_ingest: PRODUCT_PAGES,
}
LAYOUTS = {
    "file": "{0.name}.parquet",
    "folder": "{0.name}.parquet/{1}.parquet",
    "warehouse": "{0.layer}/{0.name}/{1}.parquet",
}


@pytest.fixture(scope="module")
def scattered_runs(spark, awkward, tmp_path_factory):
    """The streams over tables whose rows, copies included, lie in three files in no order."""
    folder = tmp_path_factory.mktemp("scattered")
    for table in (BEST_SELLERS, SCRAPED_PRODUCTS, PRODUCT_PAGES, PRICE_HISTORY):
        rows = read_stored_rows(awkward, table.name)
        for part in range(3):
            write_parquet_file(
                folder / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                rows[part::3],
            )
    return run_concurrently(
        {job: partial(job, spark, str(folder)) for job in ORDER_INDEPENDENT_STREAMS}
    )


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_STREAMS, ids=lambda job: job.__name__)
def test_order_of_arrival_does_not_matter(scattered_runs, awkward, job):
    assert_same_rows(
        scattered_runs[job].result(), ORDER_INDEPENDENT_STREAMS[job](awkward)
    )


def test_one_batch_gives_the_same_history_and_a_replay_adds_nothing(
    spark, awkward, tmp_path
):
    expected = run_sql(awkward, lists_sql.STREAM_RANK_HISTORY_SQL)
    for batches in (1, 4):
        assert_same_rows(
            lists.stream_rank_history(spark, awkward, str(tmp_path), batches), expected
        )
    warehouse = Warehouse(spark, tmp_path)
    stored = len(read_stored_rows(awkward, RANK_HISTORY.name))
    assert warehouse.read(RANK_HISTORY).select("id").distinct().count() == stored + len(
        expected
    )
    late = records(warehouse.read("quarantine.late_list_rows"))
    assert late and all(row["scraped_at"].date() < row["previous_date"] for row in late)
    bad = [
        row
        for row in read_stored_rows(awkward, "best_sellers")
        if not (row["asin"] and row["product_name"])
    ]
    assert warehouse.read("quarantine.list_rows").count() == len(bad)


@pytest.mark.parametrize(
    "first", [BEST_SELLERS, PRODUCT_DETAILS], ids=lambda table: table.name
)
def test_either_feed_may_run_far_ahead_of_the_other(spark, awkward, tmp_path, first):
    job = lists.priced_ranks_job()
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for table in job.inputs:
        (tmp_path / table.name).mkdir()
    streams = [read_stream(spark, tmp_path / table.name, table) for table in job.inputs]
    for table in sorted(job.inputs, key=lambda table: table != first):
        write_parquet_file(
            tmp_path / table.name / "all.parquet",
            table,
            read_stored_rows(awkward, table.name),
        )
        job.start(warehouse, *streams).awaitTermination()
    expected = (
        f"SELECT * EXCLUDE (rank_date) FROM ({lists_sql.STREAM_RANK_WITH_PRICES_SQL})"
    )
    columns = ["asin", "category", "rank_position", "scraped_at", "price_on_date"]
    assert_same_rows(
        warehouse.read(RANK_HISTORY).select(*columns), run_sql(awkward, expected)
    )


def test_a_large_batch_arrives_in_a_file_for_each_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    table = Table("raw", "notes", "id bigint, text binary")
    dice = Random(0)
    write_parquet_file(
        tmp_path / "notes.parquet",
        table,
        [(n, dice.randbytes(1000)) for n in range(6000)],
    )
    files, ids = [], []

    def writes(warehouse, batch):
        files.append(len(batch.inputFiles()))
        ids.extend(sorted(row.id for row in batch.select("id").collect()))
        return []

    job = StreamJob("notes", (table,), lambda notes: notes, writes)
    job.replay(Warehouse(spark, tmp_path / "warehouse"), str(tmp_path), 3)
    assert (files, ids) == ([2, 2, 2], list(range(6000)))


@pytest.fixture(scope="module")
def crashed_runs(spark, awkward, tmp_path_factory):
    """Every stream dies just after its first commit, then just before its second, and then ends."""
    folder = tmp_path_factory.mktemp("crashes")
    commit = Warehouse.commit
    crashes = Counter()

    def unreliable_commit(warehouse, *writes, marks):
        root = str(warehouse.root)
        if crashes[root] != 1:
            commit(warehouse, *writes, marks=marks)
        if crashes[root] < 2:
            crashes[root] += 1
            raise RuntimeError("power cut")

    def run(job):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, awkward, str(folder / job.__name__), batches=2)
        return records(job(spark, awkward, str(folder / job.__name__), batches=2))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", unreliable_commit)
        return run_concurrently({job: partial(run, job) for job in STREAMS})


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_crash_loses_and_repeats_nothing(crashed_runs, awkward, job):
    assert_same_rows(crashed_runs[job].result(), STREAMS[job](awkward))


@pytest.fixture(scope="module")
def resumed_runs(spark, awkward, tmp_path_factory):
    """The streams run on the higher half of the ids, and again once the lower half has landed."""
    base = tmp_path_factory.mktemp("late")

    def run(job, layout):
        folder = base / f"{job.__name__}-{layout}"
        table = ORDER_INDEPENDENT_INPUTS[job]
        rows = sorted(
            read_stored_rows(awkward, table.name),
            key=lambda row: next(iter(row.values())),
        )
        late = rows[: len(rows) // 2]
        early = rows[len(rows) // 2 :]

        def land(table, name, rows):
            write_parquet_file(
                folder / "source" / LAYOUTS[layout].format(table, name), table, rows
            )

        land(PRICE_HISTORY, "stored", read_stored_rows(awkward, PRICE_HISTORY.name))
        land(table, "early", early)
        job(spark, str(folder / "source"), str(folder / "output"), batches=1)
        land(table, "late", rows if layout == "file" else late)
        return records(
            job(spark, str(folder / "source"), str(folder / "output"), batches=1)
        )

    return run_concurrently(
        {
            case: partial(run, *case)
            for case in product(ORDER_INDEPENDENT_STREAMS, LAYOUTS)
        }
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("job", ORDER_INDEPENDENT_STREAMS, ids=lambda job: job.__name__)
def test_lower_ids_that_land_after_a_run_are_not_lost(
    resumed_runs, awkward, job, layout
):
    assert_same_rows(
        resumed_runs[job, layout].result(), ORDER_INDEPENDENT_STREAMS[job](awkward)
    )


def test_a_stream_whose_checkpoint_is_lost_refuses_to_start(spark, awkward, tmp_path):
    Warehouse(spark, tmp_path).commit(marks={"last_batch_of_product_master": 4})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        lists.stream_product_master(spark, awkward, str(tmp_path))


def test_a_live_stream_keeps_its_table_current_as_files_arrive(
    spark, awkward, tmp_path
):
    inbox = tmp_path / "inbox"
    root = tmp_path / "warehouse"
    inbox.mkdir()
    feed = sorted(
        read_stored_rows(awkward, BEST_SELLERS.name), key=lambda row: row["id"]
    )
    query = lists.product_master_job().start(
        Warehouse(spark, root),
        read_stream(spark, inbox, BEST_SELLERS),
        processingTime="1 second",
    )
    try:
        for start, end in ((0, 5), (5, len(feed))):
            write_parquet_file(tmp_path / "upload", BEST_SELLERS, feed[start:end])
            (tmp_path / "upload").rename(inbox / f"{start}.parquet")
            # The first call may be answered by a listing from just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            listed = {
                row["asin"] for row in feed[:end] if row["asin"] and row["product_name"]
            }
            assert {
                row.asin for row in Warehouse(spark, root).read(PRODUCTS).collect()
            } == listed
    finally:
        query.stop()
