"""Predict which products consistently rank at the top, using only product attributes."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession

from shelfpulse.analytics.bases import IN_TOP, latest_details
from shelfpulse.functions.columns import named_exprs
from shelfpulse.models.classification import (
    evaluate_holdout,
    is_held_out,
    positive_probability,
    add_prior_examples,
)
from shelfpulse.models.store import save_model
from shelfpulse.sources.schemas import PRODUCT_DETAILS, PRODUCTS, RANK_HISTORY, Table
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_tables
from shelfpulse.sources.warehouse import Write

TOP_PERFORMER_QUALITY = Table("models", "top_performer_quality")

_LABEL = "is_top_performer"

# Numeric features are centred on a typical value. Missing values are imputed with it and flagged.
_NUMERIC_FEATURES = {
    "log_price": "coalesce(ln(price / 30), 0)",
    "rating_lead": "coalesce(double(avg_rating) - 4.3, 0)",
    "log_reviews": "coalesce(ln((total_reviews + 1.0) / 500), 0)",
    "lacks_price": "double((price > 0) IS NOT TRUE)",
    "lacks_rating": "double(avg_rating IS NULL)",
    "lacks_reviews": "double(total_reviews IS NULL)",
}


def top_performer_model(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's probability of being a top performer; save the model and metrics.

    A top performer has at least five, and at least half, of its ranks in the top 10. Ranks are used
    only for the label; the logistic regression's features are price, rating, review count, brand
    and category. A quarter of the products are held out.
    """
    products, details, history = read_tables(
        spark, source, PRODUCTS, PRODUCT_DETAILS, RANK_HISTORY
    )
    labels = history.groupBy("asin").agg(
        *named_exprs(
            is_top_performer=f"count_if({IN_TOP}) >= greatest(5, count(*) / 2)"
        )
    )
    examples = materialize(
        products.select(
            "asin", "category", is_held_out("asin", one_in=4).alias("held_out")
        )
        .join(labels, "asin")
        .join(
            latest_details(details, "brand", "price", "avg_rating", "total_reviews"),
            "asin",
        )
    )
    train_df = _with_features(
        add_prior_examples(examples.where("NOT held_out"), _LABEL)
    )
    # Disable standardization so that regularization prevents overfitting to rare brands.
    estimator = LogisticRegression(
        regParam=0.005, standardization=False, maxIter=20, tol=1e-4
    )
    model = estimator.fit(train_df.selectExpr("features", f"double({_LABEL}) AS label"))

    scored = score_products(model, examples).select("asin", "held_out", _LABEL, "score")
    metrics_write = Write(TOP_PERFORMER_QUALITY, evaluate_holdout(scored, _LABEL))
    save_model(
        open_warehouse(spark, source, output_dir), "top_performer", model, metrics_write
    )
    return scored


def score_products(model: LogisticRegressionModel, products: DataFrame) -> DataFrame:
    """Add a `score` column predicted by `model` from the category and product detail columns."""
    scored = model.transform(_with_features(products))
    return scored.select(*products.columns, positive_probability().alias("score"))


def _with_features(products: DataFrame) -> DataFrame:
    feature_columns = [*_NUMERIC_FEATURES, "brand", "category"]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=1 << 15
    )
    return hasher.transform(products.select("*", *named_exprs(**_NUMERIC_FEATURES)))
