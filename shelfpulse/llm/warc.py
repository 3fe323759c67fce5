"""Read and write directories of WARC archives; each task processes one archive at a time."""

import re
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, sha2, unhex

from shelfpulse.functions.columns import named_exprs
from shelfpulse.llm.tasks import SLICE_BYTES, iter_rows, map_batches
from shelfpulse.llm.warc_format import compress_record, compute_digest, read_records
from shelfpulse.operators.joins import salted_join
from shelfpulse.sources.files import Location
from shelfpulse.sources.scratch import materialize, scratch_scope

# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

_RECORDS_SCHEMA = """path string, offset long, headers map<string, string>, http_head binary,
    payload binary, error string, payload_bytes long"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 0,
) -> int:
    """Write `pages` (page_id, url, html) to a new or empty `output_dir`; return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    page_id is stored as a response and the others as revisits of it. Every row produces a record:
    null html becomes an empty payload, a null url becomes `about:blank`, a null page_id sorts
    lowest, and rows tied for the largest page_id are all responses. Other columns are ignored.
    `captured_at` is in UTC.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    uri = target.make_folder().uri()
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches):
        yield [
            [
                _write_archive(
                    uri,
                    (_build_page_record(*row, warc_date) for row in iter_rows(batches)),
                )
            ]
        ]

    payloads = pages.select(
        *named_exprs(page_id="page_id", url="url", payload="binary(nvl(html, ''))")
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    with scratch_scope():
        originals = materialize(
            payloads.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(*named_exprs(original="max(struct(page_id, url))", copies="count(*)"))
            .where("copies > 1")
        )
        records = salted_join(
            payloads, originals, ["content"], "left", salt="page_id"
        ).selectExpr(
            "page_id",
            "url",
            "payload",
            "if(page_id <=> original.page_id, NULL, original) AS of",
        )
        return (
            map_batches(records, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_warc(
    spark: SparkSession, path: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` into one row per record, verifying digests.

    Corrupt records never fail the read: their rows have an `error`, and keep their content if the
    only problem is a digest mismatch. `payload_digest` is the declared digest without its algorithm
    prefix. If `with_payloads` is False, payloads are still read and verified but not returned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .select("path")
    )
    records = map_batches(
        files, lambda batches: _read_archives(batches, with_payloads), _RECORDS_SCHEMA
    )
    return records.select(
        "*",
        *named_exprs(
            record_id="headers['warc-record-id']",
            record_type="headers['warc-type']",
            url="headers['warc-target-uri']",
            page_id="try_cast(headers['page-id'] AS long)",
            payload_digest="substring_index(headers['warc-payload-digest'], ':', -1)",
            refers_to_record="headers['warc-refers-to']",
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of the response, revisit and corrupt records returned by `read_warc`.

    A revisit gets the `payload_bytes` of its response, and that response's page_id as `refers_to`;
    both are null if the response is not among the records.
    """
    index_columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    captures = records.where(
        "record_type IN ('response', 'revisit') OR error IS NOT NULL"
    )
    captures = materialize(
        captures.select(*index_columns, "error", "record_id", "refers_to_record")
    )
    responses = (
        captures.where("record_type = 'response'")
        .groupBy(col("record_id").alias("original"))
        .agg(
            *named_exprs(refers_to="max(page_id)", original_bytes="max(payload_bytes)")
        )
    )
    is_revisit = expr("record_type <=> 'revisit'")
    revisits = captures.where(is_revisit).withColumn(
        "original", col("refers_to_record")
    )
    resolved = salted_join(revisits, responses, ["original"], "left", salt="record_id")
    return (
        resolved.withColumn("payload_bytes", col("original_bytes"))
        .unionByName(captures.where(~is_revisit), allowMissingColumns=True)
        .select(*index_columns, "refers_to", "error")
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> bytes:
    digest = compute_digest(payload)
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return compress_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(digest, **original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return compress_record(headers | revisit_headers, http_head)


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def _write_archive(directory_uri: str, members: Iterator[bytes]) -> int:
    """Write to a hidden temp file and rename it, so that task retries don't duplicate archives."""
    if (first_member := next(members, None)) is None:
        return 0
    fs, directory = FileSystem.from_uri(directory_uri)
    temp_path = f"{directory}/_draft-{uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for count, member in enumerate(chain([first_member], members), 1):
            archive.write(member)
    fs.move(
        temp_path, f"{directory}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    return count


def _read_archives(batches: Iterator[pa.RecordBatch], with_payloads: bool):
    for (uri,) in iter_rows(batches):
        fs, path = FileSystem.from_uri(quote(uri, safe=":/@"))
        rows, buffered_bytes = [], 0
        with fs.open_input_file(path) as archive:
            for record in read_records(archive):
                payload_bytes = None if record.payload is None else len(record.payload)
                output_record = (
                    record if with_payloads else record._replace(payload=None)
                )
                rows.append((uri, *output_record, payload_bytes))
                buffered_bytes += 1024 + len(output_record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield zip(*rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)
