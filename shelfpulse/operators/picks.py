"""Select first, last and top-N rows without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfpulse.functions.columns import ColumnOrName


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key, ordered by the SQL expressions in `order_by`, nulls first.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _extreme_per_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Like `first_per_key`, but return the last row per key."""
    return _extreme_per_key(df, keys, "max_by", order_by)


def top_rows(
    df: DataFrame, n: int, *order_by: ColumnOrName, position: str
) -> DataFrame:
    """Return the first `n` rows, numbered from 1. The limit is applied before the window."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(position, F.row_number().over(Window.orderBy(*order_by)))


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: ColumnOrName, position: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1.

    Spark plans a small limit on a row number as a group limit before the shuffle, so a hot key
    shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).where(col(position) <= n)


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    agg_expr = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS chosen"
    )
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "chosen.*")
