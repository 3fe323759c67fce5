"""A warehouse stored as a directory of plain Parquet tables, readable by any tool.

    <root>/core/products/part-*.parquet
    <root>/raw/price_history/month=2026-03/part-*.parquet

A load reads the tables it modifies, so it writes all output to `_staging` before moving the files
into place. If it crashes mid-commit, the next load completes the moves. Files from earlier runs
are never deleted: when their rows are rewritten, they are archived under `_replaced`.
"""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    left,
    lit,
    regexp_replace,
    sha2,
)
from pyspark.sql.types import StructType

from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.dates import UNDATED, month_label
from shelfpulse.sources.files import Location
from shelfpulse.sources.schemas import LAYERS, Table

_log = logging.getLogger(__name__)

_COMMIT_MANIFEST = "moves.json"


@dataclass(frozen=True)
class Write:
    """A pending table overwrite or append. An append replaces any files listed in `instead_of`."""

    table: Table
    rows: DataFrame
    mode: Literal["append", "replace"] = "replace"
    instead_of: Sequence[str] = ()


class Warehouse:
    """Reads and writes the tables under `root`. Each table supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._seeds: dict[Table, DataFrame] = {}
        self._own_files: set[str] = set()
        self._last_ids: dict[Table, int] = {}
        self._issued_ids: dict[Table, int] = {}

    def folder(self, table: Table) -> Location:
        return self.root / _path(table)

    def table_names(self) -> list[str]:
        table_paths = self.root.matching(f"{{{','.join(LAYERS)}}}/*")
        return sorted(path.replace("/", ".") for path in table_paths)

    def has(self, table: Table) -> bool:
        return table in self._seeds or self.holds(table)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in storage, as opposed to only being seeded."""
        return self.folder(table).exists()

    def seed(self, table: Table, df: DataFrame) -> None:
        """Register `df` as a new table's initial data, to be copied in on its first write."""
        self._seeds[table] = df

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from an earlier commit, such as a stream's last batch."""
        files = self.root.matching(f"_marks/{name}/*.json")
        return json.loads((self.root / files[0]).read_text()) if files else default

    def read(
        self, table: Table | str, months: Collection[str] | None = None, since: str = ""
    ) -> DataFrame:
        """Read a table by definition or full name. One with a declared schema starts empty.

        Monthly tables can be pruned to the given `months` (`YYYY-MM`) or to those from `since` on.
        """
        table = Table(*table.split(".")) if isinstance(table, str) else table
        if table in self._seeds:
            return self._seeds[table].where(
                _build_month_filter(table.monthly_by, months, since)
            )
        if not self.holds(table):
            if table.columns is None:
                raise KeyError(f"{table.full_name} has not been written to {self.root}")
            return self._no_rows(table.columns)
        df = self._reader(table).parquet(str(self.folder(table)))
        if months is not None:
            df = df.where(col("month").isin(list(months)))
        return (df.where(col("month") >= since) if since else df).drop("month", "part")

    def read_files(self, table: Table, files: Sequence[str]) -> DataFrame:
        return self._reader(table).parquet(*files)

    def last_id(self, table: Table) -> int:
        """Return the highest id in `table`, scanning only if this job is not yet tracking it."""
        cached_id = self._issued_ids.get(table, self._last_ids.get(table))
        return (
            (self.read(table).agg(F.max("id")).first()[0] or 0)
            if cached_id is None
            else cached_id
        )

    def set_last_id(self, table: Table, last_id: int) -> None:
        self._issued_ids[table] = last_id

    def commit(self, *writes: Write, marks: dict[str, Any] | None = None) -> None:
        """Stage `writes` in parallel. If all succeed, commit them with the `marks` metadata."""
        overwritten_tables = {
            write.table for write in writes if write.mode == "replace"
        }
        appended_tables = {write.table for write in writes} - overwritten_tables
        writes += tuple(
            Write(*seed) for seed in self._seeds.items() if seed[0] in appended_tables
        )
        staging_dir = self.root / f"_staging/{uuid4().hex}"
        tasks = [
            partial(self._stage, staging_dir, index, write)
            for index, write in enumerate(writes)
        ]
        tasks += [
            partial(self._stage_mark, staging_dir, *mark)
            for mark in (marks or {}).items()
        ]
        try:
            staged_changes = run_in_parallel(self.spark, *tasks)
        except Exception:
            staging_dir.delete()
            raise
        replaced_files = sorted({path for paths, _ in staged_changes for path in paths})
        pending_moves = {
            source: target
            for _, moves in staged_changes
            for source, target in moves.items()
        }
        (staging_dir / _COMMIT_MANIFEST).create_text(
            json.dumps([replaced_files, pending_moves])
        )
        self._move(staging_dir, replaced_files, pending_moves)
        staging_dir.delete()

        self._own_files.update(pending_moves.values())
        for write in writes:
            self._seeds.pop(write.table, None)
            self._last_ids.pop(write.table, None)
        self._last_ids, self._issued_ids = self._last_ids | self._issued_ids, {}
        _log.info(
            "Wrote %s to %s",
            ", ".join(write.table.full_name for write in writes),
            self.root,
        )

    def recover(self) -> None:
        """Complete interrupted commits by replaying their manifests."""
        for path in self.root.matching(f"_staging/*/{_COMMIT_MANIFEST}"):
            staging_dir = self.root / path.removesuffix(f"/{_COMMIT_MANIFEST}")
            self._move(staging_dir, *json.loads((self.root / path).read_text()))
            (self.root / path).move_to(self.root / f"_replaced/{path}")

    def _stage(
        self, staging_dir: Location, index: int, write: Write
    ) -> tuple[list[str], dict[str, str]]:
        """Stage a write. Return the files it replaces and a map of staged paths to final paths."""
        table = write.table
        df = write.rows
        target = staging_dir / str(index)
        if table.columns:
            df = df.select(*StructType.fromDDL(table.columns).names)
        if table.split_by:
            _write_partitioned(df, table.split_by, target)
            if write.mode == "replace":
                # The partition count grows with the data, so move the whole table directory.
                return [], {str(index): _path(table)}
            pattern = "*/*.parquet"
        elif table.monthly_by:
            month = month_label(table.monthly_by)
            df.withColumn("month", month).write.partitionBy("month").parquet(
                str(target)
            )
            pattern = "*/*.parquet"
            keeps_existing_files = (
                write.mode == "append" and not write.instead_of and self.has(table)
            )
            if not keeps_existing_files and not target.matching(pattern):
                _write_schema_file(df, target / f"month={UNDATED}")
        else:
            df.write.parquet(str(target))
            pattern = "*.parquet"

        if write.mode == "replace":
            replaced_files = self.root.matching(f"{_path(table)}/{pattern}")
        else:
            replaced_files = [self.root.path_to(file) for file in write.instead_of]
        staged_files = target.matching(pattern)
        return replaced_files, {
            f"{index}/{file}": f"{_path(table)}/{file}" for file in staged_files
        }

    def _stage_mark(self, staging_dir: Location, name: str, value: Any):
        (staging_dir / name).create_text(json.dumps(value))
        mark_dir = f"_marks/{name}"
        return self.root.matching(f"{mark_dir}/*.json"), {
            name: f"{mark_dir}/{uuid4().hex}.json"
        }

    def _move(
        self,
        staging_dir: Location,
        replaced_files: list[str],
        pending_moves: dict[str, str],
    ) -> None:
        """Archive or delete the replaced files, then move the staged files into place.

        Idempotent: file names are never reused, and a directory is archived only while its
        replacement is still staged.
        """
        for path in replaced_files:
            if path in self._own_files:
                (self.root / path).delete()
                self._own_files.remove(path)
            elif (old_file := self.root / path).exists():
                old_file.move_to(self.root / f"_replaced/{path}")
        for source, target in pending_moves.items():
            if (staged_path := staging_dir / source).exists():
                if (destination := self.root / target).is_folder():
                    destination.move_to(self.root / f"_replaced/{target}/{uuid4().hex}")
                staged_path.move_to(destination)

    def _reader(self, table: Table):
        return (
            self.spark.read.schema(table.columns) if table.columns else self.spark.read
        )

    def _no_rows(self, schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_columns).limit(0)


def _path(table: Table) -> str:
    return f"{table.layer}/{table.name}"


def _write_partitioned(df: DataFrame, column: str, target: Location) -> None:
    """Write `df` partitioned by `column`, with one file per value.

    File count dominates the cost, so the task count is fixed to stop Spark coalescing by size.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = df.withColumn("part", _slugify(column)).repartition(
        num_partitions, "part"
    )
    partitioned_df.write.partitionBy("part").parquet(str(target))
    if not target.has_folders():
        _write_schema_file(df, target / f"part={UNDATED}")


def _write_schema_file(df: DataFrame, target: Location) -> None:
    """Write a zero-row Parquet file so that readers can infer the schema of an empty table."""
    df.limit(0).write.parquet(str(target))


def _slugify(column: str) -> Column:
    """Build a filesystem-safe directory name. The hash keeps similar values from colliding."""
    prefix = left(regexp_replace(column, r"\W", "_"), lit(40))
    return concat_ws("-", prefix, left(sha2(column, 256), lit(32)))


def _build_month_filter(
    column: str, months: Collection[str] | None, since: str
) -> Column:
    """Build a month filter from simple comparisons that can be pushed down to the Parquet scan."""

    def in_month(month: str) -> Column:
        if month == UNDATED:
            return isnull(column)
        end_year, end_month_index = divmod(12 * int(month[:-3]) + int(month[-2:]), 12)
        return (col(column) >= f"{month}-01") & (
            col(column) < f"{end_year:04d}-{end_month_index + 1}-01"
        )

    predicate = lit(True)
    if months is not None:
        predicate = reduce(lambda acc, month: acc | in_month(month), months, lit(False))
    if since:
        predicate &= (
            isnull(column) if since == UNDATED else col(column) >= f"{since}-01"
        )
    return predicate
