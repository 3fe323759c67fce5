"""Exact quartiles, histograms and box plots of weighted values.

Each row has a `value` with at most two decimal places and a frequency `weight`, so repeated values
never need to be expanded into rows. Spark's exact `percentile` holds all distinct values of a group
in one task; here they stay distributed across range buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.joins import join_group_values
from shelfpulse.operators.running import RunningAggregate, with_running_aggregates

# A bucket holds at most 100,000 distinct values, and all prices fit in 200,000 buckets.
_VALUE_BLOCK = "floor(value / 1000)"


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, `min_value`, `q1`, `median`, `q3`, `max_value` per group.

    Null values are ignored. Quartiles are linearly interpolated and, like the min and max, remain
    exact decimals, so outlier fences and bin edges derived from them have no rounding error.
    """
    counts = (
        df.where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*named_exprs(weight="sum(weight)"))
    )
    cumulative = with_running_aggregates(
        counts,
        keys,
        "value",
        _VALUE_BLOCK,
        below=RunningAggregate("sum", "weight"),
        size=RunningAggregate("sum", "weight", "all"),
        total=RunningAggregate("sum", "weight * value", "all"),
    )
    sum_of_squares = "sum(weight * pow(double(value * size - total) / size, 2))"
    return cumulative.groupBy(*keys).agg(
        *named_exprs(
            n="sum(weight)",
            mean="double(max(total)) / max(size)",
            std=f"sqrt(try_divide({sum_of_squares}, max(size) - 1))",
            min_value="min(value)",
            q1=_quartile(1),
            median=_quartile(2),
            q3=_quartile(3),
            max_value="max(value)",
        )
    )


def histogram(df: DataFrame, keys: Sequence[str], hue: str) -> DataFrame:
    """Count each group's values per `hue`, using equal-width bins shared by the group's hues.

    The number of bins is the larger of Sturges' and the Freedman-Diaconis rule. Empty bins are
    omitted, so extreme outliers don't inflate the output.
    """
    sturges = "length(bin(n - 1)) + 1"
    scaled_range = "double(100 * (max_value - min_value))"
    freedman_diaconis = (
        f"ceil(try_divide({scaled_range} * cbrt(n), double(200 * (q3 - q1))))"
    )
    bin_specs = describe(df, keys).select(
        *keys,
        *named_exprs(
            origin="min_value",
            span="max_value - min_value",
            bins=f"if(min_value = max_value, 1, greatest({sturges}, {freedman_diaconis}))",
        ),
    )
    counts = (
        df.where("value IS NOT NULL")
        .groupBy(*keys, hue, "value")
        .agg(*named_exprs(weight="sum(weight)"))
    )
    edge_template = "min(double(origin) + double(span) * ({}) / bins)"
    return (
        join_group_values(counts, bin_specs, keys, salt=f"{hue}, value")
        .select(
            "*",
            *named_exprs(
                bin="if(span = 0, 0, least(bins * (value - origin) div span, bins - 1))"
            ),
        )
        .groupBy(*keys, hue, "bin")
        .agg(
            *named_exprs(
                bin_low=edge_template.format("bin"),
                bin_high=edge_template.format("bin + 1"),
                row_count="sum(weight)",
            )
        )
    )


def flag_outliers(df: DataFrame, keys: Sequence[str], *, salt: str) -> DataFrame:
    """Add each group's quartiles and flag values more than 1.5 * IQR below `q1` or above `q3`."""
    quartiles = describe(df, keys).select(*keys, "q1", "median", "q3")
    is_outlier = "value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return join_group_values(
        df.where("value IS NOT NULL"), quartiles, keys, salt=salt
    ).select("*", *named_exprs(is_outlier=is_outlier))


def box_plot(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers and outlier count from `flag_outliers` output."""
    return flagged.groupBy(*keys).agg(
        *named_exprs(
            n="sum(weight)",
            q1="double(min(q1))",
            median="double(min(median))",
            q3="double(min(q3))",
            whisker_low="double(min(if(is_outlier, q1, least(value, q1))))",
            whisker_high="double(max(if(is_outlier, q3, greatest(value, q3))))",
            outliers="sum(if(is_outlier, weight, 0))",
        )
    )


def _quartile(quartile: int) -> str:
    """Build SQL interpolating the sorted group at zero-based position `quartile / 4 * (size - 1)`."""
    scaled_position = f"{quartile} * (size - 1)"
    lower = f"max(if(below <= {scaled_position} div 4, value, NULL))"
    upper = f"max(if(below <= {scaled_position} div 4 + 1, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * tinyint(max({scaled_position} % 4)) * 0.25"
