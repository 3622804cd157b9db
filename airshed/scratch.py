"""Materialize intermediate results as Parquet on the cluster's shared storage.

These files survive executor loss. They also give the planner accurate size statistics, unlike
`DataFrame.checkpoint`, which inherits the estimate of the plan it truncates. With that estimate,
exploded JSON can look small enough to broadcast, and iterative joins inflate it without bound.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from airshed.sources.files import StoragePath


def get_scratch_folder(spark: SparkSession) -> StoragePath:
    """This application's own folder under `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder. On a cluster this would be another
    folder on every machine, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.gettempdir()
    return StoragePath(spark, folder) / f"airshed-{sc.applicationId}"


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a folder name and SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


class Workspace:
    """A scratch folder for one job's intermediate results, deleted on exiting a `with` block."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = get_scratch_folder(spark) / unique_name("work")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def new_folder(self) -> str:
        """Return an unused path inside the workspace."""
        return str(self._folder / unique_name("rows"))

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` as Parquet and read it back. Filters on `partition_by` use partition pruning."""
        path = self.new_folder()
        df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_counted(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize `df` like `keep`, counting its rows (or those matching `where`) during the write."""
        observation = Observation()
        result_df = self.keep(
            df.observe(
                observation,
                count_if(lit(True) if where is None else where).alias("rows"),
            )
        )
        return result_df, observation.get["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` without cleaning up its files, so the result stays readable."""
    return Workspace(df.sparkSession).keep(df)
