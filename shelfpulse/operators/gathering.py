"""Co-locate rows by key, so that several operations on that key share a single shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfpulse.operators.joins import fits_broadcast, find_hot_keys
from shelfpulse.sources.scratch import materialize


def gather(
    df: DataFrame, key: str, hot_keys: DataFrame | None, *, salt: str
) -> DataFrame:
    """Repartition by `key` and a new salt column `lane`, so grouping by them needs no shuffle.

    Rows with `hot_keys` are spread across salt buckets by a hash of the SQL expression `salt`.
    Every other key stays in a single partition and has a null `lane`.
    """
    if hot_keys is None:
        return df.repartition(key).withColumn("lane", lit(None).cast("bigint"))
    salt_bucket = expr(f"pmod(xxhash64({salt}), _lanes) AS lane")
    return (
        _join_hot_keys(df, hot_keys, key, "left")
        .select(*df.columns, salt_bucket)
        .repartition(key, "lane")
    )


def repartition_sorted(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, sorting large inputs before the shuffle. Assumes no hot keys.

    Rows with the same key are similar, so they compress well when adjacent. The partition count is
    pinned to the session setting: coalescing by compressed size would put more rows in each task.
    """
    if fits_broadcast(df):
        return df.repartition(key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.sortWithinPartitions(key).repartition(num_partitions, key)


def preaggregate_hot_keys(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the rows of hot keys with the result of applying `aggregate` to them.

    Unlike an aggregation, a repartition has no map-side combine. Pre-aggregating avoids shuffling
    all of a hot key's rows into one task only to drop most of them there.
    """
    hot_keys = None if fits_broadcast(df) else find_hot_keys(df, [key])
    if hot_keys is None:
        return df
    aggregated = materialize(
        aggregate(_join_hot_keys(df, hot_keys, key, "left_semi")).select(*df.columns)
    )
    return _join_hot_keys(df, hot_keys, key, "left_anti").unionByName(aggregated)


def _join_hot_keys(df: DataFrame, hot_keys: DataFrame, key: str, how: str) -> DataFrame:
    """Join to `hot_keys` with null-safe equality, since null can be a hot key too."""
    return df.join(
        hot_keys.withColumnRenamed(key, "_hot"), expr(f"{key} <=> _hot"), how
    )
