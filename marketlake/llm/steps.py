"""Utilities for operators that make multiple passes over a corpus."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from marketlake.workspace import release_materialized, materialize

# Composite key, since an id may be null or shared by several texts.
ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finish_step(rows: DataFrame, *spent: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark clean up their shuffle files.

    Otherwise shuffle files would accumulate across passes and fill the executors' disks. Also
    releases ``spent``, the earlier intermediate results that are no longer needed.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        materialized = materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
    release_materialized(*spent)
    return materialized


class _PickleByValue:
    """Unpickles as the wrapped object. Uses cloudpickle, as pickle only references its class."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size, together with its code, once to each worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def add_row_key(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and all columns nested in ``row`` to avoid name clashes."""
    text_hash = xxhash64("text").alias("text_hash")
    return documents.select("doc_id", text_hash, struct("*").alias("row"))


def join_rows(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``ROW_KEY`` using null-safe equality.

    ``lookup`` has at most one narrow row per text, so it is the build side of a shuffle hash join.
    This streams the texts instead of sorting them.
    """
    key_aliases = {name: f"other_{name}" for name in ROW_KEY}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    build_side = lookup.withColumnsRenamed(key_aliases).hint("shuffle_hash")
    return rows.join(build_side, conditions, how).drop(*key_aliases.values())
