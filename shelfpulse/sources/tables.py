"""Resolve, read and write job inputs and outputs.

A job's source is a directory with one `<name>.parquet` per table, the root of a warehouse, or an
open `Warehouse`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.sources.files import Location, ScratchDirectory
from shelfpulse.sources.schemas import Table
from shelfpulse.sources.scratch import materialize, get_checkpoint_dir
from shelfpulse.sources.warehouse import Warehouse, Write

Source = str | Warehouse


class SchemaMismatchError(ValueError):
    """A declared column is missing from an input table or has a different type."""


def table_path(source: Source, table: Table) -> str:
    if isinstance(source, Warehouse):
        return str(source.folder(table))
    return f"{source}/{table.name}.parquet"


def resolve(spark: SparkSession, source: Source) -> Source:
    """Return a `Warehouse` if `source` refers to one, otherwise the directory path unchanged."""
    if isinstance(source, Warehouse):
        return source
    warehouse = Warehouse(spark, source)
    return warehouse if warehouse.table_names() else source


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read `table` with its declared schema."""
    return read_tables(spark, source, table)[0]


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from `source`."""
    source = resolve(spark, source)
    if isinstance(source, Warehouse):
        return [source.read(table) for table in tables]
    return [
        spark.read.schema(table.columns).parquet(table_path(source, table))
        for table in tables
    ]


def read_checked(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read `table`, validating non-warehouse input so missing columns are not read as null."""
    source = resolve(spark, source)
    if not isinstance(source, Warehouse):
        validate_schema(spark, table_path(source, table), table)
    return read_table(spark, source, table)


def validate_schema(spark: SparkSession, path: str, table: Table) -> None:
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(table.columns)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")


def open_warehouse(
    spark: SparkSession, source: Source, output_dir: str | None, *stored_tables: Table
) -> Warehouse:
    """Open the output warehouse for a job that reads `source`.

    Uses `output_dir` if given, else `source` if it is a warehouse, else a scratch directory. Any
    missing `stored_tables` are seeded from `source` if present there, and otherwise start empty.
    """
    source = resolve(spark, source)
    if isinstance(source, Warehouse) and output_dir is None:
        source.recover()
        return source
    warehouse = Warehouse(
        spark, output_dir or ScratchDirectory(spark, get_checkpoint_dir(spark))
    )
    warehouse.recover()
    tables_to_seed = [
        table
        for table in stored_tables
        if not warehouse.has(table)
        and Location(spark, table_path(source, table)).exists()
    ]
    seed_dfs = run_in_parallel(
        spark,
        *(partial(read_checked, spark, source, table) for table in tables_to_seed),
    )
    for table, df in zip(tables_to_seed, seed_dfs):
        warehouse.seed(table, df)
    return warehouse


def publish(
    source: Source, output_dir: str | None, table: Table, df: DataFrame
) -> DataFrame:
    """Overwrite `table` with `df` in the job's warehouse and return the written rows."""
    warehouse = open_warehouse(df.sparkSession, source, output_dir)
    # A `split_by` table has one file per value, so a materialized copy is far cheaper to read.
    output_df = materialize(df) if table.split_by else df
    warehouse.commit(Write(table, output_df))
    return output_df if table.split_by else warehouse.read(table)
