"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources.files import ScratchDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "open_scope", default=None
)
_scratch_dirs: WeakKeyDictionary[DataFrame, ScratchDirectory] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using the `reader` session if given.

    This truncates lineage like a checkpoint, but downstream steps can still prune columns and Spark
    has accurate size statistics for join planning. The table is kept until the application ends
    or the enclosing `scratch_scope` exits.
    """
    spark = reader or df.sparkSession
    scratch_dir = ScratchDirectory(spark, get_checkpoint_dir(spark))
    if (scope := _active_scope.get()) is not None:
        scope.append(scratch_dir)
    df.write.mode("append").parquet(str(scratch_dir))
    materialized_df = spark.read.schema(df.schema).parquet(str(scratch_dir))
    _scratch_dirs[materialized_df] = scratch_dir
    return materialized_df


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize `next_df` for the next iteration and drop the scratch table of `previous_df`."""
    materialized_df = materialize(next_df)
    _scratch_dirs.pop(previous_df).discard()
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop the tables materialized inside the block on exit. Required for long-running streams."""
    scoped_dirs: list[ScratchDirectory] = []
    token = _active_scope.set(scoped_dirs)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.discard()
