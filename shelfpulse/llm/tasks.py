"""Helpers for applying Arrow functions to DataFrames in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.functions.columns import ColumnOrName
from shelfpulse.llm.arrays import iter_batch_slices
from shelfpulse.llm.workers import iter_with_cleanup
from shelfpulse.sources.files import ScratchDirectory
from shelfpulse.sources.scratch import get_checkpoint_dir

# Process texts in slices of this many bytes to keep temporary arrays small.
SLICE_BYTES = 1 << 20

Columns = Iterable[np.ndarray | pa.Array | list]

_contexts_with_package = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if it is not installed."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).resolve().parents[1]
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in package_dir.rglob("*.py"):
                    name = module.relative_to(package_dir.parent).as_posix()
                    archive.writestr(name, module.read_bytes())
            target = (
                ScratchDirectory(spark, get_checkpoint_dir(spark))
                / "shelfpulse-tasks.zip"
            )
            target.create(buffer.getvalue())
            spark.sparkContext.addPyFile(target.uri())
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in `schema` order."""
    build_batch = _batch_builder(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(build_batch, iter_with_cleanup(func(batches))), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `map_batches`, but applied to each group of `key`. The caller must keep groups small."""
    build_table = _table_builder(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(lambda group: build_table(func(group)), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `keys`."""
    build_table = _table_builder(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: build_table(func(left, right)), schema
    )


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of whole texts as an Arrow UDF, treating nulls as empty strings."""
    ship_package(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_slices(texts, slice_bytes)]
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_with_cleanup(map(process_batch, batches))

    # Mark as nondeterministic so the optimizer won't evaluate it in both a filter and a projection.
    return arrow_udf(process_batches, return_type).asNondeterministic()(text)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks without splitting any text. Nulls become empty strings."""
    texts = to_contiguous_array(
        (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    )
    for row_slice in iter_batch_slices(np.diff(flatten_bytes(texts)[1]), slice_bytes):
        yield row_slice, texts[row_slice]


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = to_contiguous_array(values.cast(pa.large_binary()))
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The zero-copy inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def _batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def _table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Iterable[Columns]], pa.Table]:
    build_batch = _batch_builder(spark, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda chunks: pa.Table.from_batches(
        map(build_batch, iter_with_cleanup(chunks)), arrow_schema
    )
