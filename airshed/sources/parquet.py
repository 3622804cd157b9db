"""Crash-safe Parquet table writes: an interrupted job leaves either the old rows or the new ones.

A table's builds alternate between two folders. A full rebuild is written once to the inactive
folder and committed by recording its build number. Queries still reading the previous build
are unaffected.

Individual daily partitions are overwritten within the current build. New rows are first staged in
a pending copy, which serves reads for those partitions until it has been applied to the table.
"""

import secrets
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, collect_set, count, size, spark_partition_id
from pyspark.sql.types import DateType, StructType

from airshed.functions.times import day_of
from airshed.runtime import run_concurrently
from airshed.sources.files import StoragePath
from airshed.sources.pending import PendingCopies

PARTITION = "partition_day"
# Spark's partition name for rows with a null day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
# Snappy only compresses repeated sequences, so it cannot shrink digests or other small-alphabet text.
_COMPRESSION = "zstd"
# Hadoop commits all completed task output under a job's attempt ID, which defaults to 0. A unique
# ID per write avoids committing output that a killed write left in the folder.
_JOB_ATTEMPT = "mapreduce.job.application.attempt.id"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32
_OPEN_FILES_LOCK = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()
# Repartition before writing if the average days per task or rows per file falls outside these limits.
_MOST_DAYS_PER_TASK = 100
_FEWEST_ROWS_PER_FILE = 4096


@dataclass(frozen=True)
class ByDay:
    """Daily partitioning on `column`, so that jobs read and rewrite only the affected partitions.

    Partitions that span many files are range-clustered on `cluster_by`, so related rows compress well
    and are aggregated before any shuffle. End `cluster_by` with a unique column to split skewed keys.
    Set `arranged` to skip repartitioning when rows are already distributed for the write. Set `numbered`
    if every row inserted into the table gets its `id` from `Warehouse.reserve_ids`.
    """

    column: str
    cluster_by: Sequence[str] = ()
    arranged: bool = False
    numbered: bool = False

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` as a write with this layout would."""
        return _repartition_for_write(with_partition_column(rows, self), self).drop(
            PARTITION
        )

    def unless_scattered(self, rows: DataFrame) -> "ByDay":
        """Return a layout that skips repartitioning unless that would create many small files. Scans one column."""
        task_days = rows.select(
            spark_partition_id().alias("task"), day_of(self.column).alias("day")
        )
        row_counts = task_days.groupBy("task", "day").count()
        n_files, n_tasks, avg_rows = row_counts.agg(
            count("*"), size(collect_set("task")), avg("count")
        ).first()
        return replace(
            self,
            arranged=0 < n_files <= n_tasks * _MOST_DAYS_PER_TASK
            and avg_rows >= _FEWEST_ROWS_PER_FILE,
        )


def with_partition_column(rows: DataFrame, layout: ByDay | None) -> DataFrame:
    """Add the partition column to `rows` if a layout is given."""
    return rows.withColumn(PARTITION, day_of(layout.column)) if layout else rows


def write_parts(rows: DataFrame, column: str, folder: StoragePath) -> None:
    """Write `rows` without a shuffle, partitioned by the low-cardinality `column` for partition pruning."""
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.parquet(str(folder), partitionBy=column)


class ParquetTable:
    """The Parquet table under `home`, with its current build resolved at construction. Days are ISO date strings."""

    def __init__(self, spark: SparkSession, home: StoragePath, pending: PendingCopies):
        self._spark = spark
        self._home = home
        self._pending = pending
        self.build = max(
            int((self._folder_of(build) / "_BUILD").read_text() or 0)
            for build in (1, 2)
        )

    @property
    def folder(self) -> StoragePath:
        """The folder of the current build."""
        return self._folder_of(self.build)

    @property
    def previous_folder(self) -> StoragePath:
        """The folder of the previous build, which the next rebuild overwrites."""
        return self._folder_of(self.build - 1)

    def exists(self) -> bool:
        """Return whether any build has been committed."""
        return self.build > 0

    def days(self) -> dict[str, StoragePath]:
        """Map each day to its partition path, preferring unapplied pending copies."""
        folders = (self.folder, *self._pending.unfinished())
        return {
            day: folder / f"{PARTITION}={day}"
            for folder in folders
            for day in _list_partition_days(folder)
        }

    def scattered_days(self) -> list[str]:
        """List the days with files from multiple writes. Spark names files part-<task>-<write_id>."""
        write_ids = {
            day: {name.split("-", 2)[2][:36] for name in path.children()}
            for day, path in self.days().items()
        }
        return [day for day, ids in write_ids.items() if len(ids) > 1]

    def schema(self) -> StructType:
        """Return the stored schema, inferred from a single partition to avoid listing every file."""
        for folder in self.days().values():
            if folder.children():
                return self._spark.read.parquet(str(folder)).schema.add(
                    PARTITION, DateType()
                )
        return self._spark.read.parquet(str(self.folder)).schema

    def rebuild(self, rows: DataFrame, layout: ByDay | None) -> None:
        """Replace the entire table with `rows`."""
        folder = self._folder_of(self.build + 1)
        _write(with_partition_column(rows, layout), folder, layout, "overwrite")
        if not folder.children():
            _write_empty_partition(rows, folder, NO_DAY)
        (folder / "_BUILD").write_bytes(b"%d" % (self.build + 1))
        self.build += 1

    def append(self, rows: DataFrame, layout: ByDay | None) -> None:
        """Append `rows` without modifying existing files."""
        _write(with_partition_column(rows, layout), self.folder, layout, "append")

    def overwrite(self, rows: DataFrame, layout: ByDay, days: set[str]) -> None:
        """Overwrite the partitions for `days` with `rows`."""
        output_df = with_partition_column(rows, layout)

        def stage_partitions(staging_path: StoragePath) -> None:
            _write(output_df, staging_path, layout, "errorifexists")
            empty_days = (
                days & _list_partition_days(self.folder)
            ) - _list_partition_days(staging_path)
            run_concurrently(
                self._spark,
                *(
                    partial(_write_empty_partition, rows, staging_path, day)
                    for day in empty_days
                ),
            )

        with self._pending.holding(stage_partitions) as staging_path:
            self._write_back(staging_path, output_df.schema)

    def finish_pending(self) -> None:
        """Apply the pending copies staged by an interrupted job."""
        self._pending.finish(
            lambda staging_path: self._write_back(staging_path, self.schema())
        )

    def _write_back(self, staging_path: StoragePath, schema: StructType) -> None:
        if not (days := _list_partition_days(staging_path)):
            return
        rows = self._spark.read.schema(schema).parquet(str(staging_path))
        old_files = {day: self._files_of(day) for day in days}
        _write(
            rows,
            self.folder,
            ByDay(PARTITION, arranged=True),
            "overwrite",
            replaces="dynamic",
        )
        # Dynamic overwrite skips partitions with no rows. Rewritten partitions always get new file names.
        empty_days = [day for day in days if self._files_of(day) == old_files[day]]
        run_concurrently(
            self._spark,
            *(
                partial(_write_empty_partition, rows, self.folder, day)
                for day in empty_days
            ),
        )

    def _files_of(self, day: str) -> list[str]:
        return (self.folder / f"{PARTITION}={day}").children()

    def _folder_of(self, build: int) -> StoragePath:
        return self._home / ("odd" if build % 2 else "even")


def _write(
    rows: DataFrame,
    folder: StoragePath,
    layout: ByDay | None,
    mode: str,
    replaces: str = "static",
) -> None:
    partition_columns = [PARTITION] if PARTITION in rows.columns else None
    options = {"partitionOverwriteMode": replaces, _JOB_ATTEMPT: secrets.randbits(31)}
    writer = (
        _repartition_for_write(rows, layout) if partition_columns else rows
    ).write.options(**options)
    with _enable_concurrent_writers(rows.sparkSession):
        writer.parquet(
            str(folder),
            mode=mode,
            partitionBy=partition_columns,
            compression=_COMPRESSION,
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep one file open per output partition to avoid sorting and spilling rows.

    Concurrent writes share the setting, so it is reference-counted and unset when the last one finishes.
    A user-configured value is left unchanged.
    """
    with _OPEN_FILES_LOCK:
        if (
            owns_setting := spark in _running_writes
            or spark.conf.get(_OPEN_FILES, None) is None
        ):
            spark.conf.set(_OPEN_FILES, _OPEN_FILES_PER_TASK)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _OPEN_FILES_LOCK:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_OPEN_FILES)


def _write_empty_partition(like: DataFrame, folder: StoragePath, day: str) -> None:
    """Overwrite a partition with one zero-row file, so readers can still infer the schema."""
    like.drop(PARTITION).limit(0).write.parquet(
        str(folder / f"{PARTITION}={day}"), mode="overwrite"
    )


def _repartition_for_write(rows: DataFrame, layout: ByDay | None) -> DataFrame:
    """Repartition so that small daily partitions get about one file and large ones are split across tasks."""
    if layout and layout.arranged:
        return rows
    if layout and layout.cluster_by:
        return rows.repartitionByRange(PARTITION, *layout.cluster_by)
    return rows.hint("rebalance", PARTITION)


def _list_partition_days(folder: StoragePath) -> set[str]:
    prefix = f"{PARTITION}="
    return {
        child.removeprefix(prefix)
        for child in folder.children()
        if child.startswith(prefix)
    }
