"""Spark session setup for the CLI.

Jobs produce the same results regardless of the session's time zone or ANSI mode. They do rely on
adaptive query execution (AQE), which is enabled by default, to handle skewed joins.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when build-side partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this encoding has statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Disable the cache so views on external tables see files added after the first query.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Iterative and streaming jobs rerun the same stages; the default codegen cache size is only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing are left to ``spark-submit``."""
    config = {**DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
