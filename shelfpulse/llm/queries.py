"""Jobs that run each operator on a full corpus table, given a Spark session and a corpus folder.

Results contain digests instead of large texts and token ids, which makes runs easy to compare.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.functions.columns import named_exprs
from shelfpulse.llm.block_search import nearest_neighbours
from shelfpulse.llm.bpe import BytePairCodec, apply_with_codec
from shelfpulse.llm.corpus import held_out, read_corpus, read_documents
from shelfpulse.llm.language import fit_language_model
from shelfpulse.llm.near_dedup import cluster_near_duplicates
from shelfpulse.llm.packing import tokenize_and_chunk, pack_chunks
from shelfpulse.llm.passage_dedup import find_repeated_passages
from shelfpulse.llm.quality import fit_quality
from shelfpulse.llm.suffix_dedup import annotate_duplicate_spans
from shelfpulse.llm.tokenizing import resolve_tokenizer_path
from shelfpulse.llm.vectors import is_finite
from shelfpulse.llm.voronoi_search import exact_top_k
from shelfpulse.llm.warc import read_warc, resolve_revisits, write_warc
from shelfpulse.sources.files import ScratchDirectory
from shelfpulse.sources.scratch import get_checkpoint_dir

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
QUALITY_SCORE_THRESHOLD = 0.5


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on removing 50-byte substrings found in earlier documents."""
    return annotate_duplicate_spans(
        read_corpus(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *named_exprs(
            n_bytes="bigint(nvl(octet_length(text), 0))",
            n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, verify the files and return their index.

    If `output_dir` is not set, the archives exist only for the lifetime of the application.
    """
    archive_dir = output_dir or str(ScratchDirectory(spark, get_checkpoint_dir(spark)))
    write_warc(read_corpus(spark, folder, "pages"), archive_dir)
    return resolve_revisits(read_warc(spark, archive_dir, with_payloads=False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read_documents(spark, folder)
    model = fit_language_model(docs.where(~held_out()))
    predictions = docs.select(
        "doc_id", held_out().alias("held_out"), model.identify().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks_file = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)

    def round_trip(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        sequences = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        digests = [
            pa.array([hashlib.sha256(content).hexdigest() for content in contents])
            for contents in (sequences, codec.decode(ids).to_pylist())
        ]
        return pa.StructArray.from_arrays(
            [ids.value_lengths().cast(pa.int64()), *digests],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return_type = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    result = apply_with_codec("text", ranks_file, round_trip, return_type).alias(
        "result"
    )
    return (
        read_documents(spark, folder)
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    return training_layout(read_documents(spark, folder), tokenizer_dir)


def training_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into training sequences, with a checksum per chunk instead of its token ids."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path,
        capacity=SEQUENCE_LENGTH,
        end_id=END_OF_DOCUMENT,
        with_ids=False,
    )
    return pack_chunks(chunks, SEQUENCE_LENGTH)


def fixed_point_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 matches for every 50th embedding, quantized in steps of 1/256."""
    quantize_expr = "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    embeddings = read_corpus(spark, folder, "embeddings").where(is_finite("embedding"))
    vectors = embeddings.selectExpr("vec_id", quantize_expr)
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, folder))


def near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50 or more words that are near-duplicates of text in an earlier document."""
    return find_repeated_passages(read_corpus(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model fitted on the training split's labels."""
    docs = read_documents(spark, folder)
    model = fit_quality(docs.where(~held_out()), read_corpus(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )
