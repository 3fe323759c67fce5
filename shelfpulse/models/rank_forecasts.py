"""Forecast a product's next rank from its rank and price history."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.analytics.bases import daily_ranks
from shelfpulse.analytics.rank_series import SERIES_WINDOW
from shelfpulse.functions.columns import named_exprs
from shelfpulse.models.store import save_model
from shelfpulse.sources.schemas import RANK_HISTORY, Table
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_table
from shelfpulse.sources.warehouse import Write

RANK_FORECAST_ERROR = Table("models", "rank_forecast_error")

_OUTPUT_COLUMNS = ["asin", "rank_date", "category", "previous_rank", "actual_rank"]


def _trailing_window_sql(aggregate: str, preceding_rows: int | str) -> str:
    return f"{aggregate} OVER ({SERIES_WINDOW} ROWS BETWEEN {preceding_rows} PRECEDING AND 1 PRECEDING)"


_PREVIOUS_RANK = f"lag(rank_position) OVER ({SERIES_WINDOW})"
_PREVIOUS_LOG_PRICE = f"lag(ln(price_on_date)) OVER ({SERIES_WINDOW})"
_TRAILING_AVG_LOG_PRICE = _trailing_window_sql("avg(ln(price_on_date))", 7)

# Deviation of the previous rank and price from the product's trailing averages. All features use
# strictly earlier rows to avoid target leakage.
_FEATURES = {
    "to_mean_of_3": f"{_trailing_window_sql('avg(rank_position)', 3)} - {_PREVIOUS_RANK}",
    "to_mean_of_7": f"{_trailing_window_sql('avg(rank_position)', 7)} - {_PREVIOUS_RANK}",
    "to_mean_of_all": f"{_trailing_window_sql('avg(rank_position)', 'UNBOUNDED')} - {_PREVIOUS_RANK}",
    "last_rank": f"double({_PREVIOUS_RANK})",
    "price_level": f"coalesce(tanh({_PREVIOUS_LOG_PRICE} - {_TRAILING_AVG_LOG_PRICE}), 0)",
}


def rank_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = date(2026, 3, 18),
) -> DataFrame:
    """Train on the days before `cutoff` and predict each rank from then on, one step ahead.

    A linear regression predicts the change from the previous rank; the normal equation solver needs
    only one pass. The model is saved with its RMSE and that of a naive previous-rank baseline.
    """
    examples = materialize(
        daily_ranks(read_table(spark, source, RANK_HISTORY), "price_on_date")
        .select(
            "*",
            *named_exprs(
                previous_rank=_PREVIOUS_RANK, actual_rank="rank_position", **_FEATURES
            ),
        )
        .where("previous_rank IS NOT NULL")
        .select(
            *_OUTPUT_COLUMNS,
            *_FEATURES,
            *named_exprs(move="double(actual_rank) - previous_rank"),
        )
    )
    assemble_features = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform
    # Add one all-zero example so that, with no history, the model predicts the previous rank.
    zero_example = spark.sql(f"SELECT {', '.join(['0d'] * (len(_FEATURES) + 1))}")
    train_df = (
        examples.where(col("rank_date") < cutoff)
        .select("move", *_FEATURES)
        .union(zero_example)
    )
    model = LinearRegression(labelCol="move", regParam=0.01, solver="normal").fit(
        assemble_features(train_df)
    )

    predictions = model.transform(
        assemble_features(examples.where(col("rank_date") >= cutoff))
    ).select(
        *_OUTPUT_COLUMNS,
        *named_exprs(predicted_rank="greatest(1, previous_rank + prediction)"),
    )
    metrics = predictions.agg(
        *named_exprs(
            predictions="count(*)",
            model_rmse="sqrt(avg(pow(predicted_rank - actual_rank, 2)))",
            previous_rank_rmse="sqrt(avg(pow(double(previous_rank) - actual_rank, 2)))",
        )
    )
    warehouse = open_warehouse(spark, source, output_dir)
    save_model(warehouse, "rank_forecast", model, Write(RANK_FORECAST_ERROR, metrics))
    return predictions
