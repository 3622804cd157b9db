"""Start streaming queries whose micro-batches update a warehouse."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.sources.warehouse import Warehouse

# Late readings are always accepted, so state is never evicted and must be kept off the executor heap.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of `stream_df` to `handle_batch`, resuming from the checkpoint for `job_name`.

    Checkpoints are stored in the warehouse. An interrupted micro-batch is replayed on restart, so
    the handler must be idempotent. The query stops once all available files are processed, unless
    `every` sets a trigger interval, such as "5 minutes", at which to keep polling for new files.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.root / f"_streams/{job_name}"))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: handle_batch(batch_df))
    )
    with _SETTINGS_LOCK, _session_defaults(stream_df.sparkSession, _STREAM_SETTINGS):
        return writer.start()


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the user has not configured. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
