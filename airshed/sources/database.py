"""Read and write relational database tables, to serve dashboards or migrate data out of a database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from airshed.functions.columns import quote
from airshed.scratch import Workspace, unique_name
from airshed.sources.warehouse import UnknownRelation, split_relation_name

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class Database:
    """A database at a JDBC `url`, with one schema per layer. The driver JAR must be on Spark's classpath.

    `properties` are passed to every connection. `connections` limits concurrent connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.connections = connections
        self._catalog = unique_name("database")
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _JDBC_CATALOG)
        for option, value in {
            "url": url,
            "preferTimestampNTZ": "true",
            **(properties or {}),
        }.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{option}", value)

    def sql_name(self, name: str) -> str:
        """Return the fully qualified SQL identifier for the table "layer.name" in this session."""
        return ".".join(map(quote, (self._catalog, *self._spelling(name))))

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the database."""
        return self.spark.catalog.tableExists(self.sql_name(name))

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table in parallel, range-partitioned on `split_by` (default: the first integer column)."""
        if not self.exists(name):
            raise UnknownRelation(f"{name} is not in the database")
        df = self.spark.table(self.sql_name(name))
        integer_columns = (
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        )
        column = split_by or next(integer_columns, None)
        low, high = (
            df.agg(F.min(column), F.max(column)).first() if column else (None, None)
        )
        if low is None:
            return df
        options = {
            "partitionColumn": column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self.spark.read.options(**options).table(self.sql_name(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, creating the database schema if needed.

        Rows are written to a staging table, which is renamed to the target once complete. Tasks commit
        independently, so a retry after executor loss can insert duplicates. A row count check
        detects this and leaves the existing table unchanged.
        """
        schema, table = map(quote, self._spelling(name))
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._catalog}.{schema}")
        staging_table = self.sql_name(unique_name(name))
        with Workspace(self.spark) as workspace:
            df = workspace.keep(df)
            df.coalesce(self.connections).writeTo(staging_table).create()
            expected_count = df.count()
            written_count = self.spark.table(staging_table).count()
        if written_count != expected_count:
            self.spark.sql(f"DROP TABLE {staging_table}")
            raise RuntimeError(
                f"{name} was not replaced: {written_count} rows arrived in place of {expected_count}"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {schema}.{table}")

    def _spelling(self, name: str) -> tuple[str, str]:
        """Resolve the schema and table names to their stored case. Some databases uppercase identifiers."""
        layer, table = split_relation_name(name)
        schemas = {
            row[0].lower(): row[0]
            for row in self.spark.sql(f"SHOW NAMESPACES IN {self._catalog}").collect()
        }
        if layer not in schemas:
            return layer, table
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._catalog}.{quote(schemas[layer])}"
        ).collect()
        return schemas[layer], {
            row.tableName.lower(): row.tableName for row in tables
        }.get(table, table)
