"""Helpers for starting a streaming query and awaiting its termination."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketlake.sources import Lake

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_MIN_CLUSTER_PARTITIONS = 200
_STREAM_START_LOCK = threading.Lock()

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Choose the state partition count, with headroom on a cluster since it cannot change later."""
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    is_local = sc.master.partition("[")[0] == "local"
    num_partitions = str(cores if is_local else max(_MIN_CLUSTER_PARTITIONS, 4 * cores))
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_partitions,
    }


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    lake: Lake, name: str, writer: DataStreamWriter, every: str | None = None
) -> None:
    """Run a streaming query checkpointed at ``checkpoints/<name>``.

    ``every`` is the trigger interval. Without it, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config on start, so restore it to avoid affecting other jobs.
    with _STREAM_START_LOCK, _temporary_session_defaults(
        lake.spark, STATE_DEFAULTS | _get_state_partition_settings(lake.spark)
    ):
        query = writer.trigger(**trigger).start(
            checkpointLocation=lake.path(f"checkpoints/{name}")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
