"""Build idempotent writes that read and rewrite as little of a table as possible."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.dates import month_label
from shelfpulse.operators.joins import filter_new_keys, prefilter_by_keys
from shelfpulse.operators.running import number_rows
from shelfpulse.sources.schemas import Table
from shelfpulse.sources.warehouse import Warehouse, Write


def get_distinct_months(df: DataFrame, column: str) -> list[str]:
    """Return the distinct months in `column`, which determine the partitions a load must read."""
    return sorted(row[0] for row in df.select(month_label(column)).distinct().collect())


def with_new_ids(
    warehouse: Warehouse, table: Table, df: DataFrame, *order_by: str
) -> DataFrame:
    """Materialize `df` and add the next ids of `table` as `id`. Passing `order_by` adds a sort."""
    (numbered, row_count), last_id = run_in_parallel(
        warehouse.spark,
        lambda: number_rows(df, *order_by, number="_number"),
        lambda: warehouse.last_id(table),
    )
    warehouse.set_last_id(table, last_id + row_count)
    return numbered.withColumn("id", col("_number") + last_id).drop("_number")


def read_matching_months(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Read the partitions that may contain the keys in `df`, given that a key's month is fixed."""
    return warehouse.read(
        table, get_distinct_months(df, table.monthly_by) if table.monthly_by else None
    )


def append_new(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: Sequence[str]
) -> Write:
    """Build a write that appends the rows of `df` whose key is not yet in the table."""
    if warehouse.has(table):
        df = filter_new_keys(df, read_matching_months(warehouse, table, df), keys)
    return Write(table, df, "append")


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    displaced: DataFrame | None = None,
) -> Write:
    """Build a write that inserts `df` and deletes the stored rows with matching keys.

    If `displaced` is given, its keys are deleted instead. Only files that contain a deleted row are
    rewritten.
    """
    if not warehouse.has(table):
        return Write(table, df)
    displaced, keys = df if displaced is None else displaced, list(keys)

    def merge_into(stored: DataFrame) -> DataFrame:
        unchanged = stored.join(displaced.select(*keys), keys, "left_anti")
        return df.select(*stored.columns).unionByName(unchanged)

    if not warehouse.holds(table):
        return Write(table, merge_into(warehouse.read(table)))
    candidates = read_matching_months(warehouse, table, displaced)
    key_files = prefilter_by_keys(
        candidates.select(*keys, "_metadata.file_path"), displaced, keys
    )
    matched = key_files.join(displaced.select(*keys), keys, "left_semi")
    files = [
        unquote(uri) for (uri,) in matched.select("file_path").distinct().collect()
    ]
    stored = warehouse.read_files(table, files) if files else candidates.limit(0)
    return Write(table, merge_into(stored), "append", instead_of=files)
