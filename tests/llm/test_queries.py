"""Integration tests for the query jobs and the pipeline on the sample corpus."""

import hashlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from shelfpulse.llm import queries, queries_sql
from shelfpulse.sources.scratch import materialize
from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted_tuples
from tests.llm.test_bpe import library_encoding
from tests.llm.test_packing import assert_packed, expected_pieces
from tests.support import assert_same_rows, records, read_stored_rows

SQL_BY_QUERY = {
    queries.repeated_bytes: queries_sql.REPEATED_BYTES_SQL,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP_SQL,
    queries.embedding_neighbours: queries_sql.EMBEDDING_NEIGHBOURS_SQL,
    queries.fixed_point_top_scores: queries_sql.FIXED_POINT_TOP_SCORES_SQL,
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_stored_rows(data_dir, table)}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_query_matches_reference_sql(small, folder, job):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = conn.sql(SQL_BY_QUERY[job])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(job(small, folder), expected)


@pytest.mark.parametrize(
    "job, prediction, table, truth",
    [
        (queries.document_languages, "lang_pred", "documents", "lang"),
        (queries.document_quality, "predicted", "labels", "quality"),
    ],
    ids=["language", "quality"],
)
def test_accuracy_on_held_out_documents(small, sample, job, prediction, table, truth):
    labels = read_column_by_id(sample, table, truth)
    rows = records(job(small, sample))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        len(rows) == len(read_stored_rows(sample, "documents")) and len(held_out) > 100
    )
    assert (
        np.mean([row[prediction] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )


def test_token_digests_match_tiktoken(small, folder):
    expected = []
    for doc_id, text in read_column_by_id(folder, "documents", "text").items():
        ids = np.array(library_encoding().encode_ordinary(text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert set(collect_sorted_tuples(queries.bpe_round_trip(small, folder))) == set(
        expected
    )


def test_each_stage_transforms_previous_stage_output(small, folder):
    rows = [tuple(row.values()) for row in read_stored_rows(folder, "documents")]
    edge_case_rows = [
        (1000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = documents(
        small, [*rows, *rows[:9], *edge_case_rows, (None,) * 5], DOCUMENTS_SCHEMA
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(small, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        stage_outputs.append(collect_sorted_tuples(docs_df.select("doc_id", "text")))
    after_quality, after_language, after_near_dedup, after_suffix_dedup = stage_outputs

    labels = read_column_by_id(folder, "labels", "quality")
    assert (
        np.mean(
            [
                (doc_id in dict(after_quality)) == label
                for doc_id, label in labels.items()
            ]
        )
        > 0.9
    )
    assert {row for row in after_quality if row[0] < 1000} <= set(after_language)
    assert all(any(map(str.isalpha, text)) for _, text in after_language)
    clusters = test_near_dedup.brute_force_near_dedup(after_language)
    assert sorted(doc_id for doc_id, _ in after_near_dedup) == sorted(
        {row[1] for row in clusters}
    )
    reference_rows = test_suffix_dedup.brute_force_suffix_dedup(after_near_dedup, 50)
    assert after_suffix_dedup == [
        (row[0], row[3].decode(errors="ignore")) for row in reference_rows if row[3]
    ]
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    packed_rows = records(corpus_pipeline.STAGES[-1][1](small, docs_df, folder))
    assert_packed(packed_rows, expected_pieces(after_suffix_dedup, 1024), 1024)


def test_pipeline_handles_empty_corpus(small, folder, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        small.read.parquet(f"{folder}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert not corpus_pipeline.run(small, str(tmp_path)).collect()
