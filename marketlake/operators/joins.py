"""Joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every

_KEY_HASH = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive execution can always split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from shuffles made for
    that join and no later step relies on their partitioning. An aggregation or another join on the
    same key, upstream or downstream, silently disables this. Adding the key's hash to the join keys
    does not change the result, but forces dedicated shuffles. Spark still broadcasts a side that
    turns out to be small at runtime.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(f"{key} is both {left_types[key]} and {right_types[key]}")
    key_hash = F.hash(*keys)
    left = left.withColumn(_KEY_HASH, key_hash)
    right = right.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null key is missing from ``parent``, keeping duplicates."""
    parent_keys = parent.select(key).where(col(key).isNotNull()).distinct()
    orphans = skew_join(
        child.where(col(key).isNotNull()), parent_keys, key, "left_anti"
    )
    return orphans.select(*child.columns)


def not_in_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows for which SQL's ``key NOT IN (SELECT key FROM parent)`` is true.

    A null parent key returns no rows, and an empty parent returns all rows, including null keys.
    Spark's native plan for this broadcasts the parent regardless of its size.
    """
    no_null_parent = parent.agg(every(col(key).isNotNull())).scalar()
    parent_is_empty = no_null_parent.isNull()
    unmatched = skew_join(child, parent.select(key).distinct(), key, "left_anti")
    passes_null_check = parent_is_empty | (no_null_parent & col(key).isNotNull())
    return unmatched.where(passes_null_check).select(*child.columns)
