"""Shared binary classification helpers: holdout split, prior examples and evaluation."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfpulse.functions.columns import named_exprs
from shelfpulse.functions.text import last_code_point
from shelfpulse.operators.running import RunningAggregate, with_running_aggregates


def is_held_out(key: str, one_in: int) -> Column:
    """Flag holdout rows by the last character of `key`, so the split is stable across runs."""
    return (last_code_point(key) % one_in).eqNullSafe(0)


def add_prior_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Add one featureless example per class, so a model can be fit even if a class is missing."""
    prior_examples = examples.sparkSession.sql(
        f"VALUES (true), (false) AS prior({label_col})"
    )
    return examples.unionByName(prior_examples, allowMissingColumns=True)


def positive_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def evaluate_holdout(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the class counts and exact ROC AUC of the holdout set."""
    counts_by_score = (
        scored.where(f"held_out AND {label_col} IS NOT NULL")
        .groupBy("score")
        .agg(
            *named_exprs(
                positives=f"count_if({label_col})",
                negatives=f"count_if(NOT {label_col})",
            )
        )
    )
    # Bucket by log-odds to avoid skew where confident scores cluster near 0 and 1.
    bucket = "floor(100 * ln((score + 1e-15) / (1 - score + 1e-15)))"
    cumulative = with_running_aggregates(
        counts_by_score,
        [],
        "score",
        bucket,
        beaten=RunningAggregate("sum", "negatives"),
    )
    mann_whitney_u = "sum(positives * (beaten + negatives / 2))"
    return cumulative.agg(
        *named_exprs(
            positives="coalesce(sum(positives), 0)",
            negatives="coalesce(sum(negatives), 0)",
            area_under_roc=f"try_divide({mann_whitney_u}, double(sum(positives)) * sum(negatives))",
        )
    )
