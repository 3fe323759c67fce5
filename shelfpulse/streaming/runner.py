"""Run streaming jobs that load a warehouse from incoming files or a replayed table."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.parallelism import estimate_size_bytes
from shelfpulse.sources.files import Location
from shelfpulse.sources.schemas import Table
from shelfpulse.sources.scratch import materialize, scratch_scope
from shelfpulse.sources.tables import Source, read_checked, resolve, table_path
from shelfpulse.sources.warehouse import Warehouse, Write

BatchHandler = Callable[[Warehouse, DataFrame], list[Write]]

_TARGET_FILE_BYTES = 128 << 20
_MIN_FILE_BYTES = 1 << 20


def read_stream(
    spark: SparkSession, input_dir: str, table: Table, **options
) -> DataFrame:
    """Stream the Parquet files of `table` recursively from `input_dir`, regardless of file age."""
    reader = spark.readStream.schema(table.columns).options(
        maxFileAge="36500d", **options
    )
    return reader.parquet(str(input_dir), recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over the `inputs` tables. If `ordered`, rows must arrive in id order.

    `prepare` combines the input streams into one and may aggregate it, in which case a micro-batch
    contains the updated groups. `writes` returns the warehouse writes for a micro-batch.
    """

    name: str
    inputs: tuple[Table, ...]
    prepare: Callable[..., DataFrame]
    writes: BatchHandler
    ordered: bool = True

    def start(
        self, warehouse: Warehouse, *streams: DataFrame, **trigger
    ) -> StreamingQuery:
        """Start or resume the job; without a `trigger` it processes all available data and stops.

        Each batch id is committed together with its writes. A batch that Spark redelivers after a
        failure is detected and skipped, which gives exactly-once semantics.
        """
        warehouse.recover()
        last_batch_key = f"last_batch_of_{self.name}"
        checkpoint = self._folder(warehouse) / "checkpoint"
        last_committed_id = warehouse.mark(last_batch_key, -1)
        if last_committed_id >= 0 and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would pass for old ones"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # A redelivered batch must still be computed, or the state store would miss it.
                materialized_df = materialize(batch_df, reader=warehouse.spark)
                if batch_id > last_committed_id:
                    warehouse.commit(
                        *self.writes(warehouse, materialized_df),
                        marks={last_batch_key: batch_id},
                    )

        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", str(checkpoint))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(process_batch)
            .start()
        )

    def replay(self, warehouse: Warehouse, source: Source, batches: int) -> None:
        """Process new rows from the input tables of `source` in about `batches` micro-batches."""
        source = resolve(warehouse.spark, source)
        streams = [
            self._open(warehouse, source, table, batches) for table in self.inputs
        ]
        self.start(warehouse, *streams).awaitTermination()

    def _open(
        self, warehouse: Warehouse, source: Source, table: Table, batches: int
    ) -> DataFrame:
        """Stream a directory in place if order does not matter; otherwise stage the rows first."""
        spark = warehouse.spark
        df = read_checked(spark, source, table)
        input_dir = Location(spark, table_path(source, table))
        num_files = len(df.inputFiles())
        if self.ordered or not input_dir.is_folder():
            input_dir = (self._folder(warehouse) / table.name).make_folder()
            num_files = _stage_new_rows(df, input_dir, batches)
        return read_stream(
            spark,
            input_dir,
            table,
            maxFilesPerTrigger=max(ceil(num_files / batches), 1),
        )

    def _folder(self, warehouse: Warehouse) -> Location:
        return warehouse.root / f"streams/{self.name}"


def _stage_new_rows(df: DataFrame, staging_dir: Location, batches: int) -> int:
    """Add unstaged rows to `staging_dir` in id order; return an upper bound on the files written.

    Every table's first column is an id in arrival order, and rows with equal ids are duplicates.
    File streams read by modification time, so each id range is timestamped after the previous one.
    """
    spark, id_column = df.sparkSession, df.columns[0]
    num_files = batches * _estimate_files_per_batch(df, batches)
    if staging_dir.names():
        staged_df = spark.read.schema(df.schema).parquet(str(staging_dir))
        df = df.join(staged_df.select(id_column), id_column, "left_anti")
    temp_dir = Location(spark, f"{staging_dir}-{uuid4().hex}")
    df.repartitionByRange(num_files, id_column).write.parquet(str(temp_dir))
    latest_mtime = max(
        map(
            Location.modified_at,
            [temp_dir, *(staging_dir / name for name in staging_dir.names())],
        )
    )
    for index, name in enumerate(temp_dir.matching("*.parquet"), 1):
        (temp_dir / name).set_modified_at(latest_mtime + 1000 * index)
        (temp_dir / name).move_to(staging_dir / name)
    temp_dir.delete()
    return num_files


def _estimate_files_per_batch(df: DataFrame, batches: int) -> int:
    """Estimate files per batch. One task processes each file, so large batches need one per core."""
    batch_bytes = estimate_size_bytes(df) / batches
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(batch_bytes / _TARGET_FILE_BYTES),
        min(ceil(batch_bytes / _MIN_FILE_BYTES), num_cores),
        1,
    )
