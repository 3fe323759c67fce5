"""Tests for warehouse commits, seeding, schema validation and scratch storage."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.plans.changes import upsert, with_new_ids
from shelfpulse.plans.setup import warehouse_init
from shelfpulse.sources.files import Location
from shelfpulse.sources.schemas import PRICE_HISTORY, STORED_TABLES, Table
from shelfpulse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from shelfpulse.sources.tables import SchemaMismatchError
from shelfpulse.sources.warehouse import Warehouse, Write
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    records,
    read_stored_rows,
    write_parquet_file,
    write_tables,
)

EVENTS = Table("raw", "events", "id bigint, day date", monthly_by="day")
NOTES = Table("reports", "notes")
JANUARY = date(2026, 1, 5)
MARCH = date(2031, 3, 9)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(Write(NOTES, spark.range(1)))
    failing_df = spark.range(1).selectExpr(
        "id", "date(raise_error('disk full')) AS day"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(Write(NOTES, spark.range(5)), Write(EVENTS, failing_df))
    reopened = Warehouse(spark, tmp_path)
    assert reopened.table_names() == ["reports.notes"]
    assert ids(reopened.read("reports.notes")) == [0]


@pytest.mark.parametrize("moves_made", [1, 2, 4])
def test_recover_completes_interrupted_commit(spark, tmp_path, monkeypatch, moves_made):
    Warehouse(spark, tmp_path).commit(
        Write(NOTES, spark.range(0, 1, 1, 1)), marks={"step": 1}
    )
    move_to = Location.move_to
    allowed_moves = iter(range(moves_made))

    def failing_move(source, target):
        next(allowed_moves)
        move_to(source, target)

    events_write = Write(
        EVENTS, create_df(spark, EVENTS.columns, [(1, JANUARY), (2, MARCH)]), "append"
    )
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Location, "move_to", failing_move)
        Warehouse(spark, tmp_path).commit(
            Write(NOTES, spark.range(7, 8, 1, 1)), events_write
        )
    reopened = Warehouse(spark, tmp_path)
    reopened.recover()
    reopened.recover()
    assert (ids(reopened.read(NOTES)), ids(reopened.read(EVENTS))) == ([7], [1, 2])


def test_job_deletes_own_superseded_files_and_archives_preexisting_files(
    spark, tmp_path
):
    Warehouse(spark, tmp_path).commit(Write(NOTES, spark.range(1)))
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(3):
        warehouse.commit(
            Write(NOTES, warehouse.read(NOTES).selectExpr("id + 10 AS id"))
        )
    assert ids(warehouse.read(NOTES)) == [30]
    assert pq.read_table(tmp_path / "_replaced/reports/notes").to_pylist() == [
        {"id": 0}
    ]


@pytest.mark.parametrize("session", ["spark", "as_if_huge"])
def test_upsert_rewrites_only_files_with_matching_keys(session, request, tmp_path):
    spark = request.getfixturevalue(session)
    seed_path = tmp_path / "events.parquet"
    write_parquet_file(
        seed_path, EVENTS, [(1, JANUARY), (2, MARCH), (3, MARCH), (4, None)]
    )
    seed_bytes = seed_path.read_bytes()
    root = tmp_path / "a warehouse"
    warehouse = Warehouse(spark, root)
    warehouse.seed(EVENTS, spark.read.parquet(str(seed_path)))
    assert ids(warehouse.read(EVENTS, ["2031-03", "undated"])) == [2, 3, 4]
    assert "GreaterThanOrEqual(day" in get_query_plan(
        warehouse.read(EVENTS, ["2031-03"]), "formatted"
    )
    warehouse.commit(
        Write(EVENTS, create_df(spark, EVENTS.columns, [(9, MARCH)]), "append")
    )

    files = root.glob("raw/events/*/*.parquet")
    ids_by_file = {file: pq.read_table(file)["id"].to_pylist() for file in files}
    changes_df = create_df(spark, EVENTS.columns, [(3, MARCH), (5, MARCH)])
    warehouse.commit(upsert(warehouse, EVENTS, changes_df, ["id"]))
    assert ids(spark.read.parquet(str(root / "raw/events"))) == [1, 2, 3, 4, 5, 9]
    assert ids(warehouse.read(EVENTS, ["2031-03"])) == [2, 3, 5, 9]
    assert [
        file_ids for file, file_ids in ids_by_file.items() if not file.exists()
    ] == [[2, 3]]
    assert seed_path.read_bytes() == seed_bytes


def test_similar_categories_get_distinct_partition_directories(spark, tmp_path):
    categories = [
        "家電",
        "玩具",
        "a/b",
        "a_b",
        "A_b",
        "",
        "x" * 300 + "1",
        "x" * 300 + "2",
    ]
    table = Table("analytics", "by_category", split_by="category")
    df = create_df(spark, "category string", zip(categories))
    Warehouse(spark, tmp_path).commit(Write(table, df))
    partition_dirs = tmp_path.glob("analytics/by_category/part=*")
    actual = [pq.read_table(path)["category"].to_pylist() for path in partition_dirs]
    assert sorted(actual) == sorted([category] for category in categories)


def by_category(spark, num_categories: int) -> Write:
    df = spark.range(0, 200, 1, 4).selectExpr(
        "id", f"string(id % {num_categories}) AS category"
    )
    return Write(Table("analytics", "by_category", split_by="category"), df)


def test_partitioned_write_uses_one_file_per_partition_and_one_move(
    spark, tmp_path, monkeypatch
):
    move_to, targets = Location.move_to, []

    def record_move(source, target):
        targets.append(str(target))
        move_to(source, target)

    monkeypatch.setattr(Location, "move_to", record_move)
    Warehouse(spark, tmp_path).commit(by_category(spark, 20))
    files = list(tmp_path.glob("analytics/by_category/part=*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) == 20
    assert sum("by_category" in target for target in targets) == 1


@pytest.mark.parametrize("moves_made", [1, 2, 3])
def test_partitioned_table_overwrite_recovers_from_crash(
    spark, tmp_path, monkeypatch, moves_made
):
    Warehouse(spark, tmp_path).commit(by_category(spark, 3))
    move_to = Location.move_to
    allowed_moves = iter(range(moves_made - 1))

    def failing_move(source, target):
        move_to(source, target)
        next(allowed_moves)

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Location, "move_to", failing_move)
        Warehouse(spark, tmp_path).commit(by_category(spark, 2))
    reopened = Warehouse(spark, tmp_path)
    reopened.recover()
    assert ids(reopened.read("analytics.by_category")) == list(range(200))
    assert len(list(tmp_path.glob("analytics/by_category/part=*"))) == 2
    assert len(list(tmp_path.glob("_replaced/analytics/by_category/*/part=*"))) == 3


def test_generated_ids_continue_after_explicit_ids(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    days_df = create_df(spark, "day date", [(MARCH,), (JANUARY,)])
    warehouse.commit(
        Write(EVENTS, with_new_ids(warehouse, EVENTS, days_df, "day"), "append")
    )
    warehouse.commit(
        Write(EVENTS, create_df(spark, EVENTS.columns, [(50, MARCH)]), "append")
    )
    warehouse.commit(
        Write(EVENTS, with_new_ids(warehouse, EVENTS, days_df, "day"), "append")
    )
    assert ids(warehouse.read(EVENTS)) == [1, 2, 50, 51, 52]


def test_init_copies_all_rows_and_is_idempotent(spark, awkward, tmp_path):
    first_result = records(warehouse_init(spark, awkward, str(tmp_path)))
    assert_same_rows(warehouse_init(spark, awkward, str(tmp_path)), first_result)
    for table in STORED_TABLES:
        parquet_df = spark.read.parquet(f"{tmp_path}/{table.layer}/{table.name}")
        assert_same_rows(
            parquet_df.drop("month"), read_stored_rows(awkward, table.name)
        )
    month_df = Warehouse(spark, tmp_path).read(PRICE_HISTORY, ["2025-12"])
    assert re.search(
        r"PartitionFilters: .*= 2025-12", get_query_plan(month_df, "formatted")
    )
    assert {row.price_date for row in month_df.collect()} == {date(2025, 12, 31)}


@pytest.mark.parametrize("fault", ["missing", "string"])
def test_init_rejects_schema_mismatch_before_writing(spark, tmp_path, fault):
    source = write_tables(tmp_path / "source")
    reviews = pq.read_table(f"{source}/reviews.parquet").drop_columns("rating")
    if fault == "string":
        reviews = reviews.append_column("rating", pa.array([], pa.string()))
    pq.write_table(reviews, f"{source}/reviews.parquet")
    with pytest.raises(
        SchemaMismatchError, match=f"rating should be int but is {fault}"
    ):
        warehouse_init(spark, source, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
