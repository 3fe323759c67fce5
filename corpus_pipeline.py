"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages accept empty input, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfpulse.llm.corpus import held_out, read_corpus
from shelfpulse.llm.language import fit_language_model
from shelfpulse.llm.near_dedup import drop_near_duplicates
from shelfpulse.llm.quality import fit_quality
from shelfpulse.llm.queries import QUALITY_SCORE_THRESHOLD, training_layout
from shelfpulse.llm.suffix_dedup import deduplicate_substrings
from shelfpulse.operators.parallelism import ensure_parallelism
from shelfpulse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus labels; drop null or blank texts."""
    docs = ensure_parallelism(docs)
    model = fit_quality(docs.where(~held_out()), read_corpus(spark, sf_dir, "labels"))
    return docs.where(model.score() >= QUALITY_SCORE_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability above 0.5.

    Texts that are null or have no letters are dropped. Without language labels, this is a no-op.
    """
    docs = ensure_parallelism(docs)
    model = fit_language_model(docs.where(~held_out()))
    return docs.where(model.identify()["score"] > 0.5) if model.languages else docs


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest doc_id; drop null IDs."""
    return drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; drop documents that become empty."""
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text counts as empty."""
    return training_layout(ensure_parallelism(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
