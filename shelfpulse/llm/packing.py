"""Pack tokenized documents into training sequences, splitting only those that are too long.

Chunks of equal length are interchangeable, so one bin-packing plan is computed for the whole corpus
from the length histogram. Each chunk is then assigned a slot by its row number in length order.
"""

import json
import re
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct, when
from tokenizers import Tokenizer

from shelfpulse.llm.arrays import expand_ranges, lengths_to_offsets
from shelfpulse.llm.bin_plan import BinPattern, plan_bins
from shelfpulse.llm.tasks import map_batches, ship_package, iter_text_slices
from shelfpulse.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    CachedWordEncoder,
    make_cached_loader,
)
from shelfpulse.operators.running import number_rows
from shelfpulse.sources.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# A byte-level vocabulary maps bytes with no visible Latin-1 form to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_json: str | Path,
    *,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id`, and split those longer than `capacity`.

    Every chunk after a document's first is full. Returns doc_id, piece (0-based chunk index), start
    (token offset in the document), length, ids_crc32 (over little-endian 32-bit ids) and, if
    `with_ids` is set, ids. A null or empty text yields only `end_id`, and special token strings are
    encoded as plain text. Rows with null or duplicate ids are kept; other columns are ignored.
    """
    get_encoder = make_cached_loader(tokenizer_json, _load_encoder)

    def chunk_batches(incoming):
        for batch in incoming:
            for row_slice, texts in iter_text_slices(
                batch["text"], ENCODING_SLICE_BYTES
            ):
                encoded = get_encoder()(texts)
                token_ids = np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
                )
                doc_indices, chunk_indices, starts, lengths = _compute_chunk_ranges(
                    np.diff(encoded.offsets.to_numpy()) + 1, capacity
                )
                chunks = np.split(
                    token_ids.astype("<i4", copy=False), np.cumsum(lengths)[:-1]
                )
                checksums = [zlib.crc32(chunk) for chunk in chunks]
                columns = [
                    batch["doc_id"][row_slice].take(doc_indices),
                    chunk_indices,
                    starts,
                    lengths,
                    checksums,
                ]
                yield [*columns, chunks] if with_ids else columns

    schema = f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA
    return map_batches(docs.select("doc_id", "text"), chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each `tokenize_and_chunk` row a `sequence_id` and `offset`, contiguous from 0.

    No sequence exceeds `capacity`. Chunks of equal length are assigned in (doc_id, piece) order.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have 1 to {capacity} tokens"
        )
    lengths, chunks_per_bin, bin_counts, first_sequence_ids, offsets = (
        _build_slot_table(plan_bins(length_counts, capacity))
    )
    first_row_numbers = 1 + lengths_to_offsets(chunks_per_bin * bin_counts)[:-1]

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_row_numbers, row_numbers.to_numpy(), "right") - 1
        bin_indices, chunk_indices = np.divmod(
            row_numbers.to_numpy() - first_row_numbers[slot], chunks_per_bin[slot]
        )
        columns = [
            first_sequence_ids[slot] + bin_indices,
            offsets[slot] + chunk_indices * lengths[slot],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ship_package(chunks.sparkSession)
    numbered_chunks, _ = number_rows(
        chunks, "length", "doc_id", "piece", number="sequence_id"
    )
    assignment = arrow_udf(assign_slots, "sequence_id long, offset long")("sequence_id")
    return numbered_chunks.withColumn("offset", assignment).select(
        *chunks.columns, "offset.*"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _compute_chunk_ranges(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices, chunk_indices = expand_ranges(0, chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, chunk_indices, starts, ends - starts


def _build_slot_table(patterns: list[BinPattern]) -> np.ndarray:
    """Return (length, chunks per bin, bin count, first sequence id, offset), sorted by length."""
    slots, sequence_id = [], 0
    for bin_count, contents in patterns:
        offset = 0
        for length, chunks_per_bin in contents:
            slots.append((length, chunks_per_bin, bin_count, sequence_id, offset))
            offset += length * chunks_per_bin
        sequence_id += bin_count
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T


def _load_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model_tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        """Encode a word, calling the model directly on a single pre-token to halve the cost."""
        if not _SINGLE_PRETOKEN_PATTERN.fullmatch(word):
            return encode(word)
        return [
            token.id
            for token in model_tokenize(
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]

    if _splits_by_pattern(json.loads(content)):
        return CachedWordEncoder(encode_word)
    return lambda texts: pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))


def _splits_by_pattern(tokenizer_config: dict) -> bool:
    """Check whether the tokenizer splits on the standard ByteLevel regex with no preprocessing."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        not tokenizer_config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", []))
    )
