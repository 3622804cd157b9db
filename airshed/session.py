"""Spark session setup for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Cluster size, memory and shuffle partition count are deployment-specific, so they are not set here.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark records only average block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when one side is small enough at runtime, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Small partitions can still be expensive when parsing JSON or writing to many daily partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A micro-batch generates more classes than the default limit of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("airshed").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
