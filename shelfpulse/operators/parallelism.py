"""Spread expensive per-row work over all cores, without shuffling already parallel input."""

from pyspark.sql import DataFrame

# At this many bytes per core or more, even a single file has enough row groups for every core.
_SPLIT_BYTES = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for `df`."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if its input files are too few and too small to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or len(df.inputFiles()) >= cores:
        return df
    return (
        df if estimate_size_bytes(df) >= cores * _SPLIT_BYTES else df.repartition(cores)
    )
