"""Rank history rules: one rank per product and day, with no out-of-order dates.

In arrival order, a list row is kept only if its date is later than every date recorded for its
product, in any category. A dropped row never has a later date than the recorded ones, so the
maximum over recorded rows equals the maximum over all rows seen. The rule therefore needs only a
running maximum, not a sequential replay.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    with_size_stats,
    salted_join,
)
from shelfpulse.operators.picks import first_per_key

PRODUCT_DAY_KEY = ["asin", "rank_date"]
RANK_COLUMNS = ["id", "asin", "category", "rank_position", "scraped_at"]

_PRECEDING_ROWS_WINDOW = (
    "PARTITION BY asin ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def with_rank_date(df: DataFrame) -> DataFrame:
    return df.withColumn("rank_date", expr("date(scraped_at)"))


def get_first_daily_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of the first row to arrive per product and `rank_date`."""
    output_columns = dict.fromkeys([*PRODUCT_DAY_KEY, *columns])
    dated_df = with_rank_date(df).select(*(output_columns | {"id": None}))
    return first_per_key(dated_df, PRODUCT_DAY_KEY, "id").select(*output_columns)


def get_new_daily_ranks(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the list rows to append to `history_df`, with their `rank_date`.

    Only the first row of a day can be kept, so deduplicating first limits the window to one row per
    product and day, however often a list is polled.
    """
    previous_date = expr(
        f"greatest(stored_date, max(rank_date) OVER ({_PRECEDING_ROWS_WINDOW}))"
    )
    return (
        get_first_daily_rows(df, *RANK_COLUMNS)
        .join(_get_latest_stored_dates(history_df), "asin", "left")
        .withColumn("previous_date", previous_date)
        .where("previous_date IS NULL OR previous_date < rank_date")
        .select(*RANK_COLUMNS, "rank_date")
    )


def with_dispositions(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Classify each validated list row as `kept`, `same_day`, `late` or `rejected`.

    `previous_date` is the product's latest rank date when the row arrived. It is null for rejected
    rows, which do not affect the classification of other rows.
    """
    previous_date = "if(reason IS NULL, greatest(seen_date, stored_date), NULL)"
    disposition = """CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN previous_date > rank_date THEN 'late'
        WHEN previous_date = rank_date THEN 'same_day'
        ELSE 'kept'
    END"""
    return _with_previous_dates(
        with_rank_date(df), _get_latest_stored_dates(history_df)
    ).select(
        *df.columns,
        "rank_date",
        *named_exprs(previous_date=previous_date, disposition=disposition),
    )


def surplus_ranks(history_df: DataFrame) -> DataFrame:
    """Return stored ranks that duplicate a product and day, with the first id as `kept_id`."""
    ranks_df = with_rank_date(history_df)
    daily_counts_df = ranks_df.groupBy(*PRODUCT_DAY_KEY).agg(
        *named_exprs(kept_id="min(id)", copies="count(*)")
    )
    duplicate_keys_df = with_size_stats(
        daily_counts_df.where("copies > 1").drop("copies")
    )
    return salted_join(ranks_df, duplicate_keys_df, PRODUCT_DAY_KEY, salt="id").where(
        "id > kept_id"
    )


def _with_previous_dates(df: DataFrame, stored_dates_df: DataFrame) -> DataFrame:
    """Add `stored_date` and `seen_date`, the latest date among the product's earlier valid rows.

    Non-skewed products use a single window. To avoid shuffling hot keys, their rows look up the
    date in a broadcast table of first arrivals, which has at most one entry per product and day.
    """
    hot_keys_df = None if fits_broadcast(df) else find_hot_keys(df, ["asin"])
    non_skewed_df = (
        df if hot_keys_df is None else df.join(hot_keys_df, "asin", "left_anti")
    )
    seen_date = expr(
        f"max(if(reason IS NULL, rank_date, NULL)) OVER ({_PRECEDING_ROWS_WINDOW})"
    )
    non_skewed_result_df = non_skewed_df.withColumn("seen_date", seen_date).join(
        stored_dates_df, "asin", "left"
    )
    if hot_keys_df is None:
        return non_skewed_result_df

    skewed_df = df.join(hot_keys_df, "asin", "left_semi")
    first_arrivals_df = (
        get_first_daily_rows(skewed_df.where("reason IS NULL"), "id")
        .groupBy("asin")
        .agg(*named_exprs(days="collect_list(struct(rank_date, id AS first_id))"))
        .join(stored_dates_df.join(hot_keys_df, "asin", "left_semi"), "asin", "left")
    )
    skewed_result_df = skewed_df.join(
        broadcast(first_arrivals_df), "asin", "left"
    ).withColumn(
        "seen_date", expr("array_max(filter(days, day -> day.first_id < id).rank_date)")
    )
    return non_skewed_result_df.unionByName(skewed_result_df.drop("days"))


def _get_latest_stored_dates(history_df: DataFrame) -> DataFrame:
    return history_df.groupBy("asin").agg(
        *named_exprs(stored_date="date(max(scraped_at))")
    )
