"""Terms that distinguish a category's negative reviews from its positive ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from shelfpulse.analytics.bases import deduplicate_category_reviews
from shelfpulse.functions.columns import evaluate_once, named_exprs
from shelfpulse.operators.picks import top_rows_per_key
from shelfpulse.sources.schemas import PRODUCTS, REVIEWS
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, read_tables

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NON_NEUTRAL_RATING = "rating IN (1, 2, 4, 5)"


def review_complaint_terms(
    spark: SparkSession, source: Source, count: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return each category's unigrams and bigrams with the highest lift in negative reviews.

    `lift` is a term's share of one- and two-star reviews divided by its share of four- and
    five-star reviews, both with add-one smoothing. Reviews shared by product variants count once.
    """
    reviews, products = read_tables(spark, source, REVIEWS, PRODUCTS)
    # Reviews with other ratings still take part in deduplication, but their text is not needed.
    text_exprs = {
        field: f"if({_NON_NEUTRAL_RATING}, {field}, NULL)"
        for field in ("title", "review_text")
    }
    projected = reviews.select(
        "id", "asin", "review_id", "rating", *named_exprs(**text_exprs)
    )
    # Add an empty sentinel term to every review; its counts give the category totals.
    terms = array_distinct(
        concat(array(lit("")), _extract_terms("title"), _extract_terms("review_text"))
    )
    term_filter = f"term = '' OR negative >= {min_reviews:d}"
    counts = materialize(
        deduplicate_category_reviews(projected, products)
        .where(_NON_NEUTRAL_RATING)
        .select("category", "lane", "rating", explode(terms).alias("term"))
        .groupBy("category", "lane", "term")
        .agg(
            *named_exprs(
                negative="count_if(rating <= 2)", positive="count_if(rating >= 4)"
            )
        )
        # Counts for unsalted categories (null `lane`) are already final, so prune rare terms early.
        .where(f"lane IS NOT NULL OR {term_filter}")
        .groupBy("category", "term")
        .agg(*named_exprs(negative="sum(negative)", positive="sum(positive)"))
        .where(term_filter)
    )
    totals = counts.where("term = ''").toDF(
        "category", "no_term", "negatives", "positives"
    )
    # 25 decimal places are enough to distinguish any two different ratios of these counts.
    odds = expr("CAST(negative + 1 AS decimal(12)) / CAST(positive + 1 AS decimal(24))")
    order = odds.desc(), desc("negative"), "term"
    top_terms = top_rows_per_key(
        counts.where("term <> ''"), ["category"], count, *order, position="position"
    )
    return top_terms.join(totals, "category").select(
        "category",
        "position",
        "term",
        *named_exprs(
            negative_reviews="negative",
            positive_reviews="positive",
            lift="((negative + 1) / (negatives + 2)) / ((positive + 1) / (positives + 2))",
        ),
    )


def _extract_terms(text: str) -> Column:
    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
        return concat(words, bigrams)

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return evaluate_once(words, append_bigrams)
