"""Load batches into the raw tables: validate, quarantine, upsert.

Loads are append-only. New keys go to the base table and revisions of existing keys go to a revisions
table. The raw table is a merge-on-read view that applies the latest revision to each base row.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct, when
from pyspark.sql.types import StructType

from airshed.functions.columns import as_literal
from airshed.functions.times import day_of, utc_now
from airshed.models.raw import (
    QUARANTINE_LAYOUT,
    RAW_LAYOUT,
    RAW_TABLES,
    REVISIONS_LAYOUT,
    VERSION_COLUMNS,
    VERSION_TYPES,
    RawTable,
)
from airshed.operators.key_filter import split_by_keys
from airshed.operators.merge import find_changes, latest_per_key, add_row_numbers
from airshed.plans.increments import collect_distinct_days, insert_missing
from airshed.runtime import run_concurrently, create_small_df
from airshed.scratch import Workspace
from airshed.sources.files import StoragePath
from airshed.sources.parquet import write_parts
from airshed.sources.warehouse import Days, Warehouse

logger = logging.getLogger(__name__)

# Compaction merges files smaller than this fraction of the largest day partition, clamped to these bounds.
_SMALL_FILE_SHARE = 1 / 16
_ALWAYS_SMALL_BYTES = 128 << 10
_NEVER_SMALL_BYTES = 32 << 20

# A pending batch is split into three partitions so that each load step reads only the rows it needs.
_PART = "part"
_REJECTED = "rejected"
_MAYBE_KNOWN = "maybe_known"
_SURELY_NEW = "surely_new"


@dataclass(frozen=True)
class LoadResult:
    """Counts of inserted keys, revised keys and distinct rejected rows for a batch.

    `days` covers all accepted rows, including those that changed nothing. A job that is retried after
    an interruption therefore still refreshes everything that the first attempt loaded.
    """

    inserted: int
    revised: int
    rejected: int
    days: Sequence[date]


def prepare_raw_table(warehouse: Warehouse, table: RawTable) -> None:
    """Create a raw table with its declared schema if it does not exist, and resume any interrupted load."""
    if not warehouse.exists(table.relation):
        adopt(
            warehouse, table, create_small_df(warehouse.spark, [], table.stored_schema)
        )
    resume_interrupted_load(warehouse, table)


def resume_interrupted_load(warehouse: Warehouse, table: RawTable) -> None:
    """Finish merging an interrupted batch so that downstream models are not built on a partial load."""
    for relation in (table.stored, table.revisions):
        warehouse.resume(relation)
    warehouse.pending(table.relation).finish(
        partial(_replay_pending_batch, warehouse, table)
    )


def adopt(warehouse: Warehouse, table: RawTable, rows: DataFrame) -> None:
    """Overwrite a raw table with rows migrated from another system, preserving their ids.

    The rows are unversioned, so any fetch of the same key revises them.
    """
    unversioned_df = rows.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in VERSION_TYPES.items()}
    )
    stored_df = unversioned_df.to(StructType.fromDDL(table.stored_schema))
    if warehouse.exists(table.relation):
        # Compact first: with no revisions left, replacing the base table is the only change readers see.
        with Workspace(warehouse.spark) as workspace:
            stored_df = workspace.keep(stored_df)
            compact(warehouse, table)
            warehouse.replace(table.stored, stored_df, RAW_LAYOUT)
    else:
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace,
                table.stored,
                stored_df,
                RAW_LAYOUT.unless_scattered(stored_df),
            ),
            partial(_reset_revisions, warehouse, table),
        )
        warehouse.publish_view(table.relation, table.current_rows_sql)


def load(
    warehouse: Warehouse,
    table: RawTable,
    batch: DataFrame,
    run_time: datetime | None = None,
) -> LoadResult:
    """Merge a batch with the table's key, value and version columns into a raw table.

    Rows that violate a constraint are quarantined with their reject reason, and with the batch's
    `unreadable_time` if it has that column. Among valid rows, the latest version of each key revises
    the stored row, or is inserted with a new id and `run_time` as `created_at`. Only the batch's day
    partitions are read, and only changed rows are written. Loads are idempotent, and batches may be
    split and loaded in any order.
    """
    prepare_raw_table(warehouse, table)
    unreadable_time = (
        col("unreadable_time")
        if "unreadable_time" in batch.columns
        else lit(None).cast("string")
    )
    audit_columns = unreadable_time.alias("unreadable_time"), as_literal(
        run_time or utc_now()
    ).alias("created_at")
    validated_df = table.judge(
        batch.select(*table.key, *table.values, *VERSION_COLUMNS, *audit_columns)
    )
    # Deduplicate rejected rows by key and version, so every version is kept and none supersedes a valid row.
    reject_version = when(col("reject_reason").isNotNull(), struct(*VERSION_COLUMNS))
    deduped_df = _with_batch_part(
        warehouse,
        table,
        latest_per_key(validated_df, [*table.key, reject_version], VERSION_COLUMNS),
    )
    summary = Observation()
    write_copy = partial(
        write_parts, deduped_df.observe(summary, *_batch_summary_aggregates()), _PART
    )
    with warehouse.pending(table.relation).holding(write_copy) as copy:
        return _merge_batch(
            warehouse,
            table,
            warehouse.spark.read.schema(deduped_df.schema).parquet(str(copy)),
            **summary.get,
        )


def compact(warehouse: Warehouse, table: RawTable) -> int:
    """Apply revisions to the base table, merge small files and return the number of days rewritten.

    Rows, ids and versions are preserved, and readers see the same data if compaction is interrupted.
    Days with neither revisions nor appended files are skipped, so a second call is a no-op.
    """
    resume_interrupted_load(warehouse, table)
    revised_days = collect_distinct_days(warehouse.read(table.revisions), "timestamp")
    if days := {*revised_days, *warehouse.scattered_days(table.stored)}:
        compacted_df = _get_compacted_rows(warehouse, table, days)
        warehouse.replace_days(
            table.stored, compacted_df, replace(RAW_LAYOUT, arranged=True), days
        )
    if revised_days:
        _reset_revisions(warehouse, table)
        warehouse.release_previous_build(table.revisions)
    logger.info("%s: %d days compacted", table.relation, len(days))
    return len(days)


def insert_rows(warehouse: Warehouse, table: RawTable, rows: DataFrame) -> int:
    """Append rows with new keys, assigning ids that the table has never used, and return the row count."""
    with Workspace(warehouse.spark) as workspace:
        numbered_df, count = add_row_numbers(rows, "id", workspace)
        if count:
            inserts_df = numbered_df.withColumn(
                "id", col("id") + warehouse.reserve_ids(table.stored, count)
            )
            warehouse.append(
                table.stored,
                inserts_df.to(StructType.fromDDL(table.stored_schema)),
                RAW_LAYOUT,
            )
    return count


def describe_quarantine(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by raw table, fetch date and reject reason."""
    rejected_df = create_small_df(
        warehouse.spark, [], "table_name string, fetch_date date, reject_reason string"
    )
    for table in RAW_TABLES:
        if warehouse.exists(table.quarantine):
            df = warehouse.read(table.quarantine)
            rejected_df = rejected_df.union(
                df.select(lit(table.name), day_of("fetched_at"), "reject_reason")
            )
    return rejected_df.groupBy(*rejected_df.columns).agg(
        F.count("*").alias("rejected_rows")
    )


def _get_compacted_rows(warehouse: Warehouse, table: RawTable, days: Days) -> DataFrame:
    """Return the current rows for `days`, laid out for writing.

    Only rows that are in small files or may have a revision are shuffled.
    """
    stored_df = warehouse.read(table.stored, days)
    revisions_df = warehouse.read(table.revisions, days)
    max_day_bytes = max(warehouse.day_sizes(table.stored, days), default=0)
    threshold_bytes = min(
        max(int(max_day_bytes * _SMALL_FILE_SHARE), _ALWAYS_SMALL_BYTES),
        _NEVER_SMALL_BYTES,
    )
    candidates_df, unmatched_df = split_by_keys(
        stored_df.select("*", "_metadata.file_size"),
        revisions_df,
        table.key,
        "timestamp",
    )
    in_small_file = col("file_size") < threshold_bytes
    to_shuffle_df = table.revise(candidates_df, revisions_df).union(
        unmatched_df.filter(in_small_file).drop("file_size")
    )
    return RAW_LAYOUT.arrange(to_shuffle_df).union(
        unmatched_df.filter(~in_small_file).drop("file_size")
    )


def _with_batch_part(
    warehouse: Warehouse, table: RawTable, validated_df: DataFrame
) -> DataFrame:
    """Add the batch partition column. A key can already exist only if the table has files for its day."""
    is_rejected = col("reject_reason").isNotNull()
    on_stored_day = day_of("timestamp").isin(
        [day for day in warehouse.days(table.stored) if day]
    )
    partition = (
        when(is_rejected, _REJECTED)
        .when(on_stored_day, _MAYBE_KNOWN)
        .otherwise(_SURELY_NEW)
    )
    return validated_df.withColumn(_PART, partition)


def _batch_summary_aggregates() -> list[Column]:
    """Return the batch aggregates that `_merge_batch` needs. Their size grows with days, not with rows."""
    is_rejected = col("reject_reason").isNotNull()
    return [
        count_if(is_rejected).alias("rejects"),
        collect_set(when(is_rejected, day_of("fetched_at"))).alias("reject_days"),
        collect_set(when(~is_rejected, day_of("timestamp"))).alias("days"),
    ]


def _replay_pending_batch(
    warehouse: Warehouse, table: RawTable, copy: StoragePath
) -> None:
    """Merge the pending batch of an interrupted load.

    Batch partitions are reassigned because that load may already have written its new days.
    """
    if copy.children():
        deduped_df = _with_batch_part(
            warehouse, table, warehouse.spark.read.parquet(str(copy))
        )
        _merge_batch(
            warehouse,
            table,
            deduped_df,
            **deduped_df.agg(*_batch_summary_aggregates()).first().asDict(),
        )


def _merge_batch(
    warehouse: Warehouse,
    table: RawTable,
    deduped_df: DataFrame,
    rejects: int,
    reject_days: Sequence[date],
    days: Sequence[date],
) -> LoadResult:
    """Quarantine or upsert validated, deduplicated rows. A retry writes only the rows still missing."""

    def select_partition(name: str, *drop_columns: str) -> DataFrame:
        return deduped_df.filter(col(_PART) == name).drop(_PART, *drop_columns)

    maybe_known, surely_new = (
        select_partition(name, "reject_reason", "unreadable_time")
        for name in (_MAYBE_KNOWN, _SURELY_NEW)
    )
    _, (inserted, revised) = run_concurrently(
        warehouse.spark,
        lambda: _quarantine_rows(
            warehouse, table, select_partition(_REJECTED, "created_at"), reject_days
        ),
        lambda: _upsert(warehouse, table, maybe_known, surely_new, days),
    )
    logger.info(
        "%s: %d rows inserted, %d revised, %d rejected",
        table.relation,
        inserted,
        revised,
        rejects,
    )
    return LoadResult(inserted, revised, rejects, sorted(days))


def _quarantine_rows(
    warehouse: Warehouse,
    table: RawTable,
    rejected_df: DataFrame,
    fetch_days: Sequence[date],
) -> None:
    if fetch_days:
        insert_missing(
            warehouse,
            table.quarantine,
            rejected_df,
            [*table.key, *VERSION_COLUMNS],
            QUARANTINE_LAYOUT,
            fetch_days,
        )


def _upsert(
    warehouse: Warehouse,
    table: RawTable,
    maybe_known: DataFrame,
    surely_new: DataFrame,
    days: Sequence[date],
) -> list[int]:
    if not days:
        return [0, 0]
    stored_df = warehouse.read(table.stored, days).select(*table.revision_columns)
    all_versions_df = stored_df.union(warehouse.read(table.revisions, days))
    candidates_df, _ = split_by_keys(
        all_versions_df, maybe_known, table.key, "timestamp"
    )
    is_new = col("is_new")
    with Workspace(warehouse.spark) as workspace:
        changes_df = find_changes(
            candidates_df, maybe_known, table.key, VERSION_COLUMNS
        )
        changes_df, revised_count = workspace.keep_counted(changes_df, ~is_new)

        def append_revisions() -> int:
            if revised_count:
                revisions_df = changes_df.filter(~is_new).select(
                    *table.revision_columns
                )
                warehouse.append(table.revisions, revisions_df, REVISIONS_LAYOUT)
            return revised_count

        append_new_rows = partial(
            insert_rows,
            warehouse,
            table,
            changes_df.filter(is_new).drop("is_new").union(surely_new),
        )
        return run_concurrently(warehouse.spark, append_new_rows, append_revisions)


def _reset_revisions(warehouse: Warehouse, table: RawTable) -> None:
    empty_df = create_small_df(warehouse.spark, [], table.stored_schema).select(
        *table.revision_columns
    )
    warehouse.replace(table.revisions, empty_df, REVISIONS_LAYOUT)
