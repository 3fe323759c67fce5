"""Shuffle many small integer records between numbered buckets in compressed batches.

One Spark row per fingerprint would take several times the size of the corpus, so records for the
same bucket are serialized into one binary row, called a parcel. To keep parcels large for any
number of buckets, each bucket's fan-out is capped and records take multiple hops when necessary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfpulse.llm.arrays import runs
from shelfpulse.llm.tasks import Columns, map_groups

PARCEL_SCHEMA = "bucket long, parcel binary"

_MAX_RECEIVERS = 512


@dataclass(frozen=True)
class Network:
    """Butterfly network whose bucket ids have `hops` base-`fan_out` digits, one routed per hop."""

    fan_out: int
    hops: int

    @classmethod
    def of_at_least(cls, min_buckets: int) -> "Network":
        hops = max(ceil(log(min_buckets, _MAX_RECEIVERS)), 1)
        return cls(ceil(min_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def send(
        self, source_bucket: int, records: np.ndarray, hop: int = 0
    ) -> Iterator[Columns]:
        """Yield `PARCEL_SCHEMA` rows for `records` (one per column, target bucket in row 0)."""
        stride = self.fan_out**hop
        digits = (records[0] // stride % self.fan_out).astype(np.uint16)
        order = digits.argsort(kind="stable")
        starts, _ = runs(digits[order])
        if len(starts):
            digit_deltas = (
                digits[order[starts]].astype(np.int64)
                - source_bucket // stride % self.fan_out
            )
            compressor = zstandard.ZstdCompressor(level=1)
            batches = (
                records.take(indices, axis=1) for indices in np.split(order, starts[1:])
            )
            yield source_bucket + digit_deltas * stride, [
                compressor.compress(_encode_byte_planes(batch)) for batch in batches
            ]

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Route the output of `send` through the remaining hops to each record's target bucket."""
        for hop in range(1, self.hops):
            parcels = map_groups(
                parcels, "bucket", partial(self._relay, hop), PARCEL_SCHEMA
            )
        return parcels

    def _relay(self, hop: int, parcels: pa.Table) -> Iterator[Columns]:
        return self.send(
            parcels["bucket"][0].as_py(), deserialize_parcels(parcels), hop
        )


def deserialize_parcels(parcels: pa.Table) -> np.ndarray:
    """Decompress and decode the records in one or more `PARCEL_SCHEMA` rows."""
    decompressor = zstandard.ZstdDecompressor()
    batches = []
    for payload in map(decompressor.decompress, parcels["parcel"].to_pylist()):
        batches.append(
            np.frombuffer(payload, np.uint8, offset=1).reshape(payload[0], 8, -1)
        )
    planes = np.concatenate(batches, axis=2)
    return np.stack([planes[:, byte] for byte in range(8)], axis=2).view("<i8")[..., 0]


def _encode_byte_planes(records: np.ndarray) -> bytes:
    """Encode the field count, then each field's bytes by significance, to get long zero runs."""
    field_bytes = (
        np.ascontiguousarray(records, "<i8").view(np.uint8).reshape(len(records), -1, 8)
    )
    return bytes([len(records)]) + field_bytes.transpose(0, 2, 1).tobytes()
