"""Create a warehouse from existing tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.dates import month_label
from shelfpulse.sources.schemas import PRICE_HISTORY, STORED_TABLES, Table
from shelfpulse.sources.tables import Source, open_warehouse, read_checked
from shelfpulse.sources.warehouse import Write


def warehouse_init(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Copy the raw and core tables into a warehouse that no longer depends on `source`.

    All schemas are validated before any write, and a rerun overwrites the tables. Returns row
    and distinct product counts per table, split by monthly partition for the price history.
    """
    inputs = run_in_parallel(
        spark, *(partial(read_checked, spark, source, t) for t in STORED_TABLES)
    )
    warehouse = open_warehouse(spark, source, output_dir)
    warehouse.commit(*map(Write, STORED_TABLES, inputs))
    return reduce(
        DataFrame.union, (_sizes(t, warehouse.read(t)) for t in STORED_TABLES)
    )


def _sizes(table: Table, rows: DataFrame) -> DataFrame:
    count_exprs = named_exprs(row_count="count(*)", products="count(DISTINCT asin)")
    if table == PRICE_HISTORY:
        partition_counts = rows.groupBy(
            month_label(table.monthly_by).alias("partition_name")
        ).agg(*count_exprs)
    else:
        partition_counts = rows.agg(lit("all").alias("partition_name"), *count_exprs)
    return partition_counts.select(lit(table.full_name).alias("table_name"), "*")
