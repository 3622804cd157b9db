"""Replay a table of historical data as input to a streaming job."""

import math

from pyspark.sql import DataFrame

from airshed.sources.files import StoragePath


def replay_as_stream(df: DataFrame, path: str, batches: int) -> DataFrame:
    """Write `df` unchanged to the new directory `path`, and read it back as a stream.

    The stream has roughly `batches` micro-batches. A large table is written as at least one file per core
    per batch, because a file with a single row group is read by one task however it is split. No shuffle
    is required.
    """
    spark = df.sparkSession
    num_tasks = (
        min(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism) or 1
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / (batches * num_tasks))
    ).parquet(path)
    files_per_batch = max(1, round(len(StoragePath(spark, path).children()) / batches))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
