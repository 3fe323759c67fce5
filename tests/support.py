"""Helpers for writing small tables and comparing results."""

import io
import math
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.operators.joins import ROWS_PER_SALT_SETTING
from shelfpulse.sources.schemas import LANDED_TABLES, STORED_TABLES, Table
from shelfpulse.sources.warehouse import Warehouse

INPUT_TABLES = (*LANDED_TABLES, *STORED_TABLES)

# Force large-data query plans on small tables: no broadcasts, salted joins, multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    ROWS_PER_SALT_SETTING: "2",
}


def create_session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def run_concurrently(actions: dict[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run all `actions` to completion in a thread pool, since small Spark jobs are mostly idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def to_arrow_table(schema_ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def write_parquet_file(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table.columns, rows), path)


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write every input table to `folder`. Tables not specified in `rows` are written empty."""
    for table in INPUT_TABLES:
        write_parquet_file(
            folder / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(folder)


def read_stored_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def values(rows: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated `columns` as tuples, sorted by `repr`."""
    return sorted(
        (tuple(row.values()) for row in records(rows.select(*columns.split()))),
        key=repr,
    )


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        result = conn.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def contents(warehouse: Warehouse, *tables: Table | str) -> list[list[dict]]:
    """Return the rows of each table, sorted for deterministic comparison."""
    return [
        sorted(records(warehouse.read(table)), key=_row_sort_key) for table in tables
    ]


def without_ids(rows: Iterable[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != "id"} for row in rows
    ]


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding error."""
    actual = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted), f"columns {list(got)} are not {list(wanted)}"
        assert all(
            map(_values_equal, got.values(), wanted.values())
        ), f"{got}\nis not\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: dict) -> tuple:
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return type(got) is type(wanted) and got == wanted
