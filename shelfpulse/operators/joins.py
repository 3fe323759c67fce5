"""Skew-tolerant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, struct, try_divide

from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.parallelism import estimate_size_bytes
from shelfpulse.sources.scratch import materialize

ROWS_PER_SALT_SETTING = "spark.shelfpulse.join.rowsPerLane"
_DEFAULT_ROWS_PER_SALT = 20_000

# Sampling this many rows per salt bucket estimates a key's row count to within about 10%.
_SAMPLES_PER_SALT = 100

# Any key outside the top 1,000 holds under 0.1% of the rows, and is joined without salting.
_MAX_HOT_KEYS = 1000

# Bloom filter size. With ten million keys it still rejects 90% of non-matching rows.
_FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def with_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize `summary` to get accurate size statistics, unless it is already broadcastable.

    Spark assumes that any aggregate of a large table is also large.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the top keys too large for one task, with their salt bucket count `_lanes`, or None.

    Row counts are estimated from a sample. They only affect which task processes a row, so an
    inaccurate estimate cannot change the result.
    """
    rows_per_salt, max_salts = _get_salt_limits(df)
    samples_per_salt = min(rows_per_salt, _SAMPLES_PER_SALT)
    return _top_hot_keys(
        df.select(*keys)
        .sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy(*keys)
        .agg(*named_exprs(_load=f"count(*) / {samples_per_salt}"))
        .select("*", *named_exprs(_lanes=f"least(ceil(_load), {max_salts})"))
    )


def find_hot_groups(
    df: DataFrame, lookup: DataFrame, key: str, group: str
) -> DataFrame | None:
    """Like `find_hot_keys`, but for the `group` column that `df` gets by joining `lookup` on `key`.

    Only the sampled count per key is joined, not the rows. There may be fewer groups than tasks, so
    a group is also hot if it exceeds the average number of rows per task.
    """
    rows_per_salt, max_salts = _get_salt_limits(df)
    samples_per_salt = min(rows_per_salt, _SAMPLES_PER_SALT)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.select(key)
        .sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy(key)
        .count()
    )
    sizes = (
        counts.join(lookup, key).groupBy(group).agg(*named_exprs(_size="sum(count)"))
    )
    loads = named_exprs(
        _load=f"greatest(_size / {samples_per_salt}, _share * {num_partitions})",
        _lanes=f"least(ceil(_load), {max_salts})",
    )
    return _top_hot_keys(
        with_share(sizes, [], "_size", "_share", salt=group).select(group, *loads)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str,
) -> DataFrame:
    """Run a skew-tolerant `df.join(lookup, keys, how)` for inner, left, semi and anti joins.

    The lookup is broadcast if it is small enough. Otherwise each hot key is split into salt buckets
    by a hash of the SQL expression `salt`, and only that key's lookup rows are replicated per
    bucket. Spark's own skew handling is not enough here: it does not apply when the lookup was just
    aggregated by the join key, as most lookups are.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    hot_keys = None if fits_broadcast(df) else find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)

    # Null keys never match, so their rows can go to any partition.
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    bucket = (
        f"if({has_null}, xxhash64({salt}), pmod(xxhash64({salt}), coalesce(_lanes, 1)))"
    )
    all_buckets = "explode(sequence(0, coalesce(_lanes, 1) - 1))"
    salted = (
        df.join(hot_keys, keys, "left").withColumn("_lane", expr(bucket)).drop("_lanes")
    )
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_lane", expr(all_buckets))
        .drop("_lanes")
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, salts: tuple[str, str]
) -> DataFrame:
    """Run a many-to-many inner join that tolerates skew on both sides.

    Hot keys are detected by the product of their left and right row counts. Each is split into a
    grid of salt buckets proportional to those counts. An input row is assigned to one grid row or
    column by a hash of its salt, and replicated along it.
    """
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys)
    if fits_broadcast(left):
        return broadcast(left).join(right, keys)
    rows_per_salt, max_salts = _get_salt_limits(left)
    hot_keys = _top_hot_keys(
        left.groupBy(*keys)
        .agg(*named_exprs(_left="double(count(*))"))
        .join(right.groupBy(*keys).agg(*named_exprs(_right="count(*)")), keys)
        .select(
            *keys,
            *named_exprs(
                _load=f"_left * _right / {rows_per_salt}",
                _lanes=f"least(ceil(_load), {max_salts})",
                _lines="least(ceil(sqrt(_lanes * _left / _right)), _lanes)",
                _columns="ceil(_lanes / _lines)",
            ),
        )
    )
    if hot_keys is None:
        return left.join(right, keys)

    def add_salt(
        df: DataFrame, salt: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return df.join(hot_keys, keys, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({salt}), coalesce({hash_axis}s, 1)) AS {hash_axis}",
            f"explode(sequence(0, coalesce({replica_axis}s, 1) - 1)) AS {replica_axis}",
        )

    axes = ["_line", "_column"]
    salted_left = add_salt(left, salts[0], *axes)
    salted_right = add_salt(right, salts[1], *reversed(axes))
    return salted_left.join(salted_right, [*keys, *axes]).drop(*axes)


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str], *, salt: str
) -> DataFrame:
    """Join each row to its group's single row in `group_values`; empty `keys` means one group."""
    if keys:
        return salted_join(df, with_size_stats(group_values), keys, salt=salt)
    scalar_subquery = group_values.select(struct(*group_values.columns)).scalar()
    return df.withColumn("_values", scalar_subquery).select(*df.columns, "_values.*")


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, share_col: str, *, salt: str
) -> DataFrame:
    """Add `value_col` divided by its group total (null if the total is 0), without a window."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    with_totals = join_group_values(df, totals, keys, salt=salt)
    return with_totals.withColumn(share_col, try_divide(value_col, "_total")).drop(
        "_total"
    )


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `stored` at scan time to the keys in `batch`, allowing false positives.

    This avoids shuffling a huge table to join it to a batch. If the key set is too large to
    broadcast, a fixed-size Bloom filter is used instead, so the caller must still do the join.
    """
    batch_keys = batch.select(
        *(col(key).cast(stored.schema[key].dataType) for key in keys)
    )
    if fits_broadcast(batch_keys):
        return stored.join(broadcast(batch_keys), list(keys), "left_semi")
    key_hash = f"xxhash64({', '.join(keys)})"
    word = f"pmod({key_hash}, {_FILTER_WORDS})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom = batch_keys.groupBy(*named_exprs(_word=word)).agg(
        *named_exprs(_bits=f"bit_or({bits})")
    )
    might_contain = expr(f"_word = {word} AND (({bits}) & ~_bits) = 0")
    return stored.join(broadcast(bloom), might_contain, "left_semi")


def filter_new_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `stored`. `batch` must be unique by key."""
    return batch.join(
        prefilter_by_keys(stored.select(*keys), batch, keys), list(keys), "left_anti"
    )


def _get_salt_limits(df: DataFrame) -> tuple[int, int]:
    """Return the target rows per salt bucket and the maximum number of buckets per key."""
    conf = df.sparkSession.conf
    rows_per_salt = int(conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT)))
    return rows_per_salt, 4 * int(conf.get("spark.sql.shuffle.partitions"))


def _top_hot_keys(key_loads: DataFrame) -> DataFrame | None:
    """Return the top keys whose `_load` exceeds one salt bucket, with a broadcast hint, or None."""
    top_keys = (
        key_loads.where("_load > 1")
        .orderBy(desc("_load"))
        .limit(_MAX_HOT_KEYS)
        .drop("_load")
    )
    collected = top_keys.toArrow()
    if not collected.num_rows:
        return None
    return broadcast(key_loads.sparkSession.createDataFrame(collected, top_keys.schema))
