"""Correlation of price, rating and review count with product rank."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.analytics.bases import latest_details
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.running import RunningAggregate, with_running_aggregates
from shelfpulse.sources.schemas import PRODUCT_DETAILS, RANK_HISTORY
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, read_tables

FACTORS = ("price", "avg_rating", "total_reviews")

_GROUP_KEYS = ["category", "factor"]

# Log-scale buckets with a relative width of about 0.1%, which suits both ratings and review counts.
_VALUE_BUCKET = "floor(1000 * signum(value) * log1p(abs(value)))"


def price_review_rank_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate products' latest price, rating and review count with mean rank, per category.

    A negative coefficient means higher values are associated with better ranks. Pearson and
    Spearman are both null if there are fewer than three products or either variable is constant.
    """
    history, details = read_tables(spark, source, RANK_HISTORY, PRODUCT_DETAILS)
    stack_args = ", ".join(f"'{factor}', double({factor})" for factor in FACTORS)
    points = materialize(
        history.groupBy("category", "asin")
        .agg(*named_exprs(y="sum(rank_position) / count(*)"))
        .join(latest_details(details, *FACTORS), "asin", "left")
        .selectExpr(
            "category",
            "asin",
            "y",
            f"stack({len(FACTORS)}, {stack_args}) AS (factor, x)",
        )
    )
    average_ranks = materialize(_compute_average_ranks(points.where("x IS NOT NULL")))
    for axis in ("x", "y"):
        lookup = average_ranks.where(f"axis = '{axis}'").selectExpr(
            *_GROUP_KEYS, f"value AS {axis}", f"place AS {axis}_place"
        )
        points = salted_join(points, lookup, [*_GROUP_KEYS, axis], "left", salt="asin")
    return points.groupBy(*_GROUP_KEYS).agg(
        *named_exprs(
            n="count(x)",
            pearson=_pearson("x", "y"),
            spearman=_pearson("x_place", "y_place"),
        )
    )


def _compute_average_ranks(points: DataFrame) -> DataFrame:
    """Rank the values within each group and axis, assigning ties their average rank."""
    counts = (
        points.selectExpr(*_GROUP_KEYS, "stack(2, 'x', x, 'y', y) AS (axis, value)")
        .groupBy(*_GROUP_KEYS, "axis", "value")
        .agg(*named_exprs(ties="count(*)"))
    )
    cumulative = with_running_aggregates(
        counts,
        [*_GROUP_KEYS, "axis"],
        "value",
        _VALUE_BUCKET,
        below=RunningAggregate("sum", "ties"),
    )
    return cumulative.select(
        *_GROUP_KEYS, "axis", "value", *named_exprs(place="below + (ties + 1) / 2")
    )


def _pearson(x: str, y: str) -> str:
    """Build Pearson correlation SQL without `corr`, which fails on constant input in ANSI mode."""
    y = f"if({x} IS NULL, NULL, {y})"
    is_defined = f"count({x}) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y})"
    coefficient = f"covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y}))"
    return f"if({is_defined}, round({coefficient}, 9), NULL)"
