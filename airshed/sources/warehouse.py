"""A file-based warehouse of plain Parquet tables and SQL views, registered in the Spark catalog.

Relations are named "layer.name", with their files or view definition under `<root>/<layer>/<name>`.
The file system is the source of truth: the catalog is synced with it on first use and after every
write, so no metastore is needed. A table must have only one writer at a time.
"""

import dataclasses
import re
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.columns import quote
from airshed.scratch import get_scratch_folder, unique_name
from airshed.sources.files import StoragePath
from airshed.sources.parquet import (
    NO_DAY,
    PARTITION,
    ByDay,
    ParquetTable,
    with_partition_column,
)
from airshed.sources.pending import PendingCopies

# None represents the partition of rows with a null date.
Days = Collection[date | None]

_RELATION = re.compile(r"\{(\w+\.\w+)\}")
_VIEW_PROPERTY = "airshed.shows"
_LAST_ID = "_LAST_ID"


class UnknownRelation(LookupError):
    """Raised when the warehouse has no table or view with the given name."""


class Warehouse:
    """Manages the relations under `root`. `schema_prefix` isolates warehouses that share a catalog."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.schema_prefix = schema_prefix
        self._open_layers: set[str] = set()
        # Maps each relation known to be in the catalog to its version signature and registered partitions.
        self._registered: dict[str, tuple[str, set[str]]] = {}
        self._own_builds: set[tuple[str, int]] = set()
        # Registration takes several statements, and a concurrent reader would see no partitions in between.
        self._catalog_lock = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        name = unique_name("warehouse")
        return cls(
            spark, str(get_scratch_folder(spark) / name), schema_prefix=f"{name}_"
        )

    def sql_name(self, name: str) -> str:
        """Return the qualified SQL identifier of the relation `name` in this session."""
        layer, table = split_relation_name(name)
        return f"{self._schema(layer)}.{quote(table)}"

    def exists(self, name: str) -> bool:
        """Return whether a table or view called `name` exists."""
        with self._catalog_lock:
            if self.sql_name(name) not in self._registered:
                if (table := self._files(name)).exists():
                    self._register_files(name, table, table.schema())
                elif query := self._definition(name).read_text():
                    self._register_view(name, query)
            return self.sql_name(name) in self._registered

    def names(self) -> list[str]:
        """Return the sorted names of all relations."""
        candidates = set()
        for layer in filter(str.isidentifier, self.root.children()):
            self._open_layer(layer)
            entries = self.spark.sql(f"SHOW TABLES IN {self._schema(layer)}").collect()
            tables = [row.tableName for row in entries if not row.isTemporary] + (
                self.root / layer
            ).children()
            candidates.update(
                f"{layer}.{table}" for table in tables if table.isidentifier()
            )
        return sorted(filter(self.exists, candidates))

    def kind(self, name: str) -> str:
        """Return the relation type, either "view" or "table"."""
        self._require(name)
        return (
            "view"
            if self.spark.catalog.getTable(self.sql_name(name)).tableType == "VIEW"
            else "table"
        )

    def folder(self, name: str) -> str:
        """Return a table's Parquet directory for other engines to read. Valid until the next full overwrite."""
        return str(self._stored_files(name).folder)

    def read(self, name: str, days: Days | None = None) -> DataFrame:
        """Read a relation. For a table partitioned by day, `days` limits the read to those partitions."""
        with self._catalog_lock:
            self._require(name)
            df = self.spark.table(self.sql_name(name))
        if days is not None:
            literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days if day)
            predicates = [f"{PARTITION} IN ({literals})"] * bool(literals) + [
                f"{PARTITION} IS NULL"
            ] * (None in days)
            df = df.filter(" OR ".join(predicates) or "false")
        return df.drop(PARTITION)

    def link(self, name: str, path: str, schema: str) -> None:
        """Name Parquet files outside the warehouse, for this session. They are neither copied nor ever written."""
        self._register(
            name,
            StructType.fromDDL(schema),
            StoragePath(self.spark, path),
            {},
            shows=f"{path} {schema}",
        )

    def publish_view(self, name: str, query: str) -> None:
        """Define a view by a SQL query, in which {layer.name} stands for a relation of the warehouse."""
        self._register_view(name, query)
        if self._definition(name).read_text() != query:
            self._definition(name).write_bytes(query.encode())

    def resume(self, name: str) -> bool:
        """Complete any interrupted write to a table, and return whether the table exists.

        Writers call this before reading the rows they are about to update.
        """
        if self.exists(name) and (table := self._files(name)).exists():
            with self._changing(name, table):
                table.finish_pending()
        return self.exists(name)

    def pending(self, name: str) -> PendingCopies:
        """Return the staging area that holds a relation's rows until a write completes."""
        return PendingCopies(
            self.root / "/".join(("_pending", *split_relation_name(name)))
        )

    def replace(self, name: str, df: DataFrame, layout: ByDay | None = None) -> None:
        """Atomically overwrite a whole table with `df`. The schema may change."""
        if self._definition(name).exists():
            raise ValueError(f"{name} is a view, so it cannot be written")
        table = self._files(name)
        if table.exists() and bool(layout) != bool(table.days()):
            raise ValueError(
                f"{name} is stored {'whole' if layout else 'by day'}, and has to stay so"
            )
        table.finish_pending()
        if layout and layout.numbered:
            _rebuild_and_record_max_id(table, df, layout)
        else:
            table.rebuild(df, layout)
        self._own_builds.add((self.sql_name(name), table.build))
        self._register_files(name, table, with_partition_column(df, layout).schema)

    def release_previous_build(self, name: str) -> None:
        """Delete the files superseded by the last `replace`, if this instance wrote them.

        Files from an earlier run are retained until the table's next build overwrites them.
        """
        table = self._files(name)
        if (self.sql_name(name), table.build - 1) in self._own_builds:
            table.previous_folder.remove()

    def replace_days(self, name: str, df: DataFrame, layout: ByDay, days: Days) -> None:
        """Overwrite the partitions for `days` with `df`, whose rows must all belong to those partitions.

        Other partitions are left untouched. `df` may be derived from the table itself.
        """
        self._update(name, df, layout, {str(day or NO_DAY) for day in days})

    def append(self, name: str, df: DataFrame, layout: ByDay | None = None) -> None:
        """Append rows to a table, creating it if needed. Existing files are not modified."""
        self._update(name, df, layout, set())

    def days(self, name: str) -> Days:
        """Return the partition dates for which a table has files."""
        return list(map(_parse_partition_date, self._stored_files(name).days()))

    def scattered_days(self, name: str) -> Days:
        """Return the dates of fragmented partitions: those appended to since their last full write."""
        return list(
            map(_parse_partition_date, self._stored_files(name).scattered_days())
        )

    def day_sizes(self, name: str, days: Days) -> list[int]:
        """Return the size in bytes of each existing partition in `days`, without opening any data files."""
        return [
            folder.size()
            for day, folder in self._stored_files(name).days().items()
            if _parse_partition_date(day) in days
        ]

    def reserve_ids(self, name: str, count: int) -> int:
        """Reserve `count` values of the table's `id` column and return the id just before that range.

        The last allocated id is stored in a sidecar file, so each build is scanned for its maximum id at
        most once. As with a database sequence, ids that are reserved but not used leave a gap.
        """
        last_id_path = self._stored_files(name).folder / _LAST_ID
        last_id = int(
            last_id_path.read_text() or self.read(name).agg(F.max("id")).first()[0] or 0
        )
        last_id_path.write_bytes(b"%d" % (last_id + count))
        return last_id

    def _update(
        self, name: str, df: DataFrame, layout: ByDay | None, replaced_days: set[str]
    ) -> None:
        if not self.exists(name):
            self.replace(name, df, layout)
            return
        table = self._stored_files(name)
        actual_dtypes = with_partition_column(df, layout).dtypes
        if (
            expected_dtypes := self.spark.table(self.sql_name(name)).dtypes
        ) != actual_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {actual_dtypes}"
            )
        with self._changing(name, table):
            table.finish_pending()
            if replaced_days:
                table.overwrite(df, layout, replaced_days)
            else:
                table.append(df, layout)

    @contextmanager
    def _changing(self, name: str, table: ParquetTable) -> Iterator[None]:
        """Sync the catalog with the table's files on exit, even if the write fails partway."""
        schema = self.spark.table(self.sql_name(name)).schema
        try:
            yield
        finally:
            self._register_files(name, table, schema)

    def _files(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark,
            self.root / "/".join(split_relation_name(name)),
            self.pending(name),
        )

    def _stored_files(self, name: str) -> ParquetTable:
        self._require(name)
        if not (table := self._files(name)).exists():
            raise ValueError(
                f"{name} is not stored in the warehouse, but a view or a link"
            )
        return table

    def _definition(self, name: str) -> StoragePath:
        return self.root / "/".join((*split_relation_name(name), "view.sql"))

    def _require(self, name: str) -> str:
        if not self.exists(name):
            raise UnknownRelation(f"{name} is not in the warehouse {self.root}")
        return self.sql_name(name)

    def _register_view(self, name: str, query: str) -> None:
        with self._catalog_lock:
            resolved_query = _RELATION.sub(lambda match: self._require(match[1]), query)
            self._open_layer(split_relation_name(name)[0])
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {resolved_query}"
            )
            self._registered[self.sql_name(name)] = (query, set())

    def _register_files(
        self, name: str, table: ParquetTable, schema: StructType
    ) -> None:
        signature = " ".join(
            map(
                str,
                (table.build, schema.simpleString(), *self.pending(name).unfinished()),
            )
        )
        self._register(name, schema, table.folder, table.days(), signature)

    def _register(
        self,
        name: str,
        schema: StructType,
        location: StoragePath,
        day_paths: dict[str, StoragePath],
        shows: str,
    ) -> None:
        """Register the files in the catalog, recreating the table if its version signature `shows` changed.

        Tables are external, so recreating one does not delete any files.
        """
        table = self.sql_name(name)
        partition_clause = (
            f"PARTITIONED BY ({PARTITION})" if PARTITION in schema.names else ""
        )
        with self._catalog_lock:
            self._open_layer(split_relation_name(name)[0])
            registered_signature, registered_days = self._registered.pop(
                table, None
            ) or (self._shown_by(table), set())
            if registered_signature != shows:
                registered_days = set()
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.sql(
                    f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
                    f"LOCATION {_quote_sql_string(location)} TBLPROPERTIES ('{_VIEW_PROPERTY}' = {_quote_sql_string(shows)})"
                )
            if new_days := day_paths.keys() - registered_days:
                partition_specs = " ".join(
                    f"PARTITION ({PARTITION} = {'null' if day == NO_DAY else _quote_sql_string(day)}) "
                    f"LOCATION {_quote_sql_string(day_paths[day])}"
                    for day in new_days
                )
                self.spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}"
                )
            self.spark.catalog.refreshTable(table)
            self._registered[table] = (shows, set(day_paths))

    def _shown_by(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            _VIEW_PROPERTY
        )

    def _schema(self, layer: str) -> str:
        return quote(self.schema_prefix + layer)

    def _open_layer(self, layer: str) -> None:
        if layer in self._open_layers:
            return
        schema = self._schema(layer)
        location = str(self.root / layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(location)}"
        )
        actual_location = str(
            StoragePath(
                self.spark, unquote(self.spark.catalog.getDatabase(schema).locationUri)
            )
        )
        if actual_location != location:
            raise ValueError(
                f"Schema {schema} belongs to {actual_location}; choose another schema prefix"
            )
        self._open_layers.add(layer)


def split_relation_name(name: str) -> tuple[str, str]:
    """Split "layer.name" into its layer and unqualified name, both lowercased."""
    parts = name.lower().split(".")
    if len(parts) != 2 or not all(
        part.isidentifier() and not part.startswith("_") for part in parts
    ):
        raise ValueError(
            f'A relation is named "layer.name" in letters, digits and "_", not {name!r}'
        )
    return parts[0], parts[1]


def _rebuild_and_record_max_id(
    table: ParquetTable, df: DataFrame, layout: ByDay
) -> None:
    """Rebuild a table and record its maximum id, observed during the write to avoid an extra scan."""
    observation = Observation()
    observed_df = layout.arrange(df).observe(observation, F.max("id").alias("last"))
    table.rebuild(observed_df, dataclasses.replace(layout, arranged=True))
    (table.folder / _LAST_ID).write_bytes(b"%d" % (observation.get["last"] or 0))


def _parse_partition_date(partition: str) -> date | None:
    return None if partition == NO_DAY else date.fromisoformat(partition)


def _quote_sql_string(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
