"""Forecast next week's prices, with empirical prediction intervals from past weeks.

Prices stay flat for days, then jump, and promotions expire. A normal distribution fits that poorly,
so the model is a lookup table of log-return quantiles, keyed by context: whether the last price was
below, near or above its recent median, and its age.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, datediff, expr, floor, lit

from shelfpulse.analytics.bases import get_daily_prices
from shelfpulse.functions.columns import named_exprs
from shelfpulse.sources.schemas import PRICE_HISTORY, Table
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_table
from shelfpulse.sources.warehouse import Write

PRICE_FORECASTS = Table("analytics", "price_forecasts")
PRICE_FORECAST_ERROR = Table("models", "price_forecast_error")

_HORIZON_DAYS = 7

# A last price that differs from its recent median by more than this factor is treated as a data
# error; one that differs by more than this fraction is treated as a promotion.
_OUTLIER_FACTOR = 3
_OFFER_SHARE = 0.1

_CONTEXT_COLUMNS = ["standing", "age"]


def price_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = date(2026, 3, 25),
    coverage: float = 0.8,
    oldest_age_days: int = 14,
    least_examples: int = 30,
) -> DataFrame:
    """Forecast each product's price for the seven days from `cutoff`, using only earlier prices.

    `low` and `high` bound a prediction interval with nominal coverage `coverage`. Writes the
    forecasts, plus their error and observed coverage over the days with a known actual price.

    The age of the last price is capped at `oldest_age_days`. A context with fewer than
    `least_examples` historical examples falls back to the quantiles pooled over all contexts.
    """
    week = floor(datediff("price_date", lit(cutoff)) / _HORIZON_DAYS)
    prices = get_daily_prices(read_table(spark, source, PRICE_HISTORY)).withColumn(
        "week", week
    )
    history = materialize(_with_states(prices.where("week < 0")))
    forecast_dates = f"sequence(DATE '{cutoff}', DATE '{cutoff}' + {_HORIZON_DAYS - 1})"
    targets = (
        history.groupBy("asin")
        .agg(*named_exprs(origin="max(state)"))
        .selectExpr("asin", "origin", f"explode({forecast_dates}) AS price_date")
        .join(prices.where("week = 0"), ["asin", "price_date"], "left")
    )
    examples = _with_context(history.where("origin IS NOT NULL"), oldest_age_days)
    targets = _with_context(targets, oldest_age_days)
    forecasts = _with_log_return_quantiles(
        targets, examples, coverage, least_examples
    ).select(
        "asin",
        *named_exprs(
            forecast_date="price_date",
            last_price="origin.price",
            actual_price="price",
            forecast="origin.anchor * exp(moves[1])",
            low="origin.anchor * exp(moves[0])",
            high="origin.anchor * exp(moves[2])",
        ),
    )
    forecasts = materialize(forecasts)
    warehouse = open_warehouse(spark, source, output_dir)
    warehouse.commit(
        Write(PRICE_FORECASTS, forecasts),
        Write(PRICE_FORECAST_ERROR, _compute_error_metrics(forecasts)),
    )
    return forecasts


def _with_states(prices: DataFrame) -> DataFrame:
    """Add the `state` as of each price, and the latest state from an earlier week (`origin`)."""
    recent_prices = "collect_list(price) OVER (PARTITION BY asin ORDER BY price_date ROWS 6 PRECEDING)"
    rolling_median = "double(array_sort(recent)[int(size(recent) div 2)])"
    base_price = (
        f"if(abs(ln(price / usual)) > ln({_OUTLIER_FACTOR}), usual, double(price))"
    )
    deviation_sign = (
        f"if(abs(anchor / usual - 1) > {_OFFER_SHARE}, int(signum(anchor - usual)), 0)"
    )
    prior_weeks_window = """PARTITION BY asin ORDER BY week
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return (
        prices.select("*", *named_exprs(recent=recent_prices))
        .select(
            "*",
            *named_exprs(
                usual=rolling_median, anchor=base_price, standing=deviation_sign
            ),
        )
        .select(
            *prices.columns,
            *named_exprs(state="struct(price_date, price, anchor, standing)"),
        )
        .select("*", *named_exprs(origin=f"max(state) OVER ({prior_weeks_window})"))
    )


def _with_context(rows: DataFrame, oldest_age_days: int) -> DataFrame:
    age = f"least(datediff(price_date, origin.price_date), {oldest_age_days:d})"
    return rows.select("*", *named_exprs(standing="origin.standing", age=age))


def _with_log_return_quantiles(
    targets: DataFrame, examples: DataFrame, coverage: float, least_examples: int
) -> DataFrame:
    """Add the lower, median and upper historical log-return quantiles for each target's context."""
    probabilities = f"array({(1 - coverage) / 2}d, 0.5d, {(1 + coverage) / 2}d)"
    quantiles = materialize(
        examples.groupingSets([_CONTEXT_COLUMNS, []], *_CONTEXT_COLUMNS).agg(
            *named_exprs(
                seen="count(*)",
                moves=f"percentile_approx(ln(price / origin.anchor), {probabilities})",
            )
        )
    )
    pooled_quantiles = quantiles.where("age IS NULL").select("moves").scalar()
    # Small enough to broadcast: there are at most three `standing` values per age.
    context_quantiles = broadcast(quantiles.where(f"seen >= {least_examples:d}"))
    log_returns = coalesce("moves", pooled_quantiles, expr("array(0d, 0d, 0d)"))
    return targets.join(context_quantiles, _CONTEXT_COLUMNS, "left").withColumn(
        "moves", log_returns
    )


def _compute_error_metrics(forecasts: DataFrame) -> DataFrame:
    return forecasts.agg(
        *named_exprs(
            actual_prices="count(actual_price)",
            forecast_log_error="avg(abs(ln(forecast / actual_price)))",
            last_price_log_error="avg(abs(ln(double(last_price) / actual_price)))",
            interval_coverage="avg(int(actual_price BETWEEN low AND high))",
        )
    )
