"""Classify review sentiment, using star ratings as training labels."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, lower, regexp_extract_all

from shelfpulse.functions.columns import named_exprs
from shelfpulse.models.classification import (
    evaluate_holdout,
    is_held_out,
    positive_probability,
    add_prior_examples,
)
from shelfpulse.models.store import save_model
from shelfpulse.operators.parallelism import ensure_parallelism
from shelfpulse.sources.schemas import REVIEWS, Table
from shelfpulse.sources.tables import Source, open_warehouse, read_table
from shelfpulse.sources.warehouse import Write

SENTIMENT_SCORES = Table("analytics", "review_sentiment")
SENTIMENT_QUALITY = Table("models", "review_sentiment_quality")

# A token is a word, a single emoji, or one character of a script written without spaces. ASCII
# words and punctuation are handled first because Unicode script lookups are slow.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
_WORD_PATTERN = rf"[a-z]++(?![\p{{L}}\p{{M}}\p{{N}}])|(?=[^ .,])(?:{_LETTER_PATTERN}+|[{_UNSPACED_SCRIPTS}\p{{So}}])"

# Most hash buckets are empty, so add-one smoothing would overwhelm the minority class's counts.
_SMOOTHING = 0.01


def review_sentiment(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Score each non-empty review from 0 (negative) to 1 (positive); save the model and metrics.

    Naive Bayes on hashed unigrams and bigrams trains in one pass, needs no vocabulary and works for
    any language. Four and five stars are labelled positive, one and two negative. A fifth of the
    review IDs are held out, so a review shared by product variants never leaks across the split.
    """
    warehouse = open_warehouse(spark, source, output_dir)
    reviews = ensure_parallelism(
        read_table(spark, source, REVIEWS)
        .where("title <> '' OR review_text <> ''")
        .select(
            "id",
            "asin",
            is_held_out("review_id", one_in=5).alias("held_out"),
            *named_exprs(is_positive="if(rating IN (1, 2, 4, 5), rating > 3, NULL)"),
            "title",
            "review_text",
        )
    )
    examples = add_prior_examples(
        reviews.where("NOT held_out AND is_positive IS NOT NULL"), "is_positive"
    )
    train_df = _with_features(examples).selectExpr(
        "features", "double(is_positive) AS label"
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(train_df)

    scored = score_reviews(model, reviews).drop("title", "review_text")
    warehouse.commit(Write(SENTIMENT_SCORES, scored))
    scores = warehouse.read(SENTIMENT_SCORES)
    metrics_write = Write(SENTIMENT_QUALITY, evaluate_holdout(scores, "is_positive"))
    save_model(warehouse, "review_sentiment", model, metrics_write)
    return scores


def score_reviews(model: NaiveBayesModel, reviews: DataFrame) -> DataFrame:
    """Add a `score` column predicted by `model` from `title` and `review_text`."""
    scored = model.transform(_with_features(reviews))
    return scored.select(*reviews.columns, positive_probability().alias("score"))


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add unigram and bigram features, pre-hashed because `HashingTF` is slow on strings."""
    text = lower(concat_ws(" ", "title", "review_text"))
    terms = """transform(words, word -> hash(word))
        || zip_with(words, slice(words, 2, size(words)), (word, next) -> hash(word, next))"""
    tokenized = reviews.withColumn(
        "words", regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    )
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", binary=True)
    return hashing_tf.transform(tokenized.withColumn("terms", expr(terms)))
