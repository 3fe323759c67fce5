"""Tests for writing and reading WARC archives. All pages and corrupt records are synthetic."""

import gzip
import io
from random import Random

import pytest

from shelfpulse.llm.warc import read_warc, resolve_revisits, write_warc
from shelfpulse.llm.warc_format import compress_record, compute_digest, read_records
from tests.llm.corpora import documents, sort_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"fine")


def make_gzip_member(headers: str, block: bytes) -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n", mtime=0
    )


def test_edge_case_pages_round_trip(small, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    large_html = Random(1).randbytes(10**6).hex()
    pages = [
        *(
            (page_id, f"https://a.example/{page_id}", "same")
            for page_id in (None, 1, 2, 2, 3, 3)
        ),
        (4, None, None),
        (5, "https://a.example/\r\nWARC-Type: revisit", ""),
        (6, "", warc_like_html),
        (7, "https://ü.example", large_html),
    ]
    output_dir = tmp_path / "web archive"
    assert write_warc(documents(small, pages, PAGES_SCHEMA), str(output_dir)) == len(
        pages
    )
    records_df = read_warc(small, str(output_dir))
    responses_df = records_df.where("record_type = 'response'").select(
        "page_id", "payload"
    )
    expected_payloads = [
        (3, b"same"),
        (3, b"same"),
        (5, b""),
        (6, warc_like_html.encode()),
        (7, large_html.encode()),
    ]
    assert collect_sorted_tuples(responses_df) == expected_payloads

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = {None: 3, 1: 3, 2: 3, 4: 5}.get(page_id)
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                compute_digest(payload)[5:],
                record_type,
                original_id,
                None,
            )
        )
    assert collect_sorted_tuples(resolve_revisits(records_df)) == sort_rows(expected)
    assert all(
        gzip.open(file).read().startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_warc(documents(small, pages, PAGES_SCHEMA), str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(small, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éé"), (4, "u", "éé")]
    write_warc(
        documents(small, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=4
    )
    revisits_df = read_warc(small, str(tmp_path)).where("record_type = 'revisit'")
    assert collect_sorted_tuples(revisits_df.select("page_id")) == [(3,)]


def test_empty_input_writes_no_records(small, tmp_path):
    assert write_warc(documents(small, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert not resolve_revisits(read_warc(small, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (make_gzip_member("Content-Length: 2", b"four"), "Content-Length"),
        (make_gzip_member("Content-Length: 9", b"four"), "Content-Length"),
        (make_gzip_member("Content-Length: many", b"four"), "Content-Length"),
        (
            make_gzip_member(
                f"Content-Length: 1\r\nWARC-Block-Digest: {compute_digest(b'b')}", b"a"
            ),
            "block",
        ),
        (
            compress_record({"WARC-Payload-Digest": compute_digest(b"b")}, b"a"),
            "payload",
        ),
        (gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n", mtime=0), "not a WARC record"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"noise" * 30_000, "incorrect header check"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_once_and_reads_adjacent_records(damaged, complaint):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert complaint in corrupt.error and corrupt.offset == len(VALID_RECORD)
    assert (first.payload, last.payload, last.offset) == (
        b"fine",
        b"fine",
        len(VALID_RECORD + damaged),
    )


def test_truncated_archive_reports_error():
    _, truncated = read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:40]))
    assert "ends inside" in truncated.error


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    digest = "MD5:0cc175b9c0f1b6a831c399e269772661"
    headers = f"content-length:1\r\nNote: one\r\n\t two\r\nWARC-Block-Digest: {digest}"
    (record,) = read_records(io.BytesIO(make_gzip_member(headers, b"a")))
    assert (record.headers["note"], record.payload, record.error) == (
        "one two",
        b"a",
        None,
    )
