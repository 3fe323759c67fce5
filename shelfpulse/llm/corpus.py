"""Read corpus tables and split documents into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfpulse.operators.parallelism import ensure_parallelism


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its input splits would leave cores idle."""
    return ensure_parallelism(read_corpus(spark, corpus_dir, "documents"))


def held_out() -> Column:
    """Check whether a row belongs to the third of doc_ids that is excluded from training.

    Rows with a null doc_id are also held out.
    """
    return expr("coalesce(crc32(binary(string(doc_id))) % 3 = 1, true)")
