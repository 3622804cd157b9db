"""Connection settings for a file-based warehouse or a relational database."""

import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from airshed.sources.database import Database
from airshed.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WarehouseSettings:
    """Warehouse settings. `location` is a folder on any file system Spark can access, or a "jdbc:" URL.

    Both backends publish and read tables by name. Upserts, views and streams require a file-based warehouse.
    """

    location: str
    schema_prefix: str = ""
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(
        cls, location: str, schema_prefix: str = ""
    ) -> "WarehouseSettings":
        """Create settings with database credentials from AIRSHED_DB_USER and AIRSHED_DB_PASSWORD."""
        return cls(
            location,
            schema_prefix,
            os.getenv("AIRSHED_DB_USER"),
            os.getenv("AIRSHED_DB_PASSWORD"),
        )

    @property
    def is_database(self) -> bool:
        """Whether the location is a JDBC URL."""
        return self.location.startswith("jdbc:")

    def open(self, spark: SparkSession) -> Warehouse | Database:
        """Open the configured warehouse or database."""
        if not self.is_database:
            return Warehouse(spark, self.location, self.schema_prefix)
        credentials = {"user": self.user, "password": self.password}
        return Database(
            spark,
            self.location,
            {key: value for key, value in credentials.items() if value is not None},
        )
