"""Scratch storage that survives executor loss, and concurrent execution of Spark actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketlake.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that lasts for the lifetime of the application."""
    return str(TemporaryFolder(spark, get_shared_folder(spark), label))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    The result survives executor loss, and Spark plans later joins using its actual size.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "step")
    rows.write.parquet(f"{folder}/rows")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_FOLDERS[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again.

    Other DataFrames are ignored, so a loop does not need to special-case its initial input.
    """
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
