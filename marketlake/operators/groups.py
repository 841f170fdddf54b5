"""Detection and handling of skewed groups that are too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketlake.operators.joins import skew_join
from marketlake.workspace import materialize

GROUP_LIMIT_SETTING = "spark.marketlake.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
ROWS_PER_TASK = 250_000

_MAX_BROADCAST_KEYS = 1_000
_SHARE, _SHARES = "_share", "_shares"


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


@dataclass(frozen=True)
class Groups:
    """A grouping by non-null ``keys``, with the keys of its oversized groups if there are any."""

    keys: tuple[str, ...]
    oversized: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, *keys: str, limit: int | None = None) -> "Groups":
        """Find groups with more than ``limit`` rows, which defaults to the session setting.

        Only the key columns are read. Results never depend on which groups count as oversized,
        so ``df`` may be any cheap proxy with at least as many rows per key as the real table.
        """
        spark = df.sparkSession
        limit = limit or get_group_limit(spark)
        oversized = df.groupBy(*keys).count().where(col("count") > limit).select(*keys)
        collected_keys = oversized.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
        if collected_keys.num_rows == 0:
            return cls(keys, None)
        if collected_keys.num_rows <= _MAX_BROADCAST_KEYS:
            return cls(
                keys, broadcast(spark.createDataFrame(collected_keys, oversized.schema))
            )
        return cls(keys, materialize(oversized))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular and oversized groups (``None`` if no group is oversized)."""
        if self.oversized is None:
            return df, None
        regular = skew_join(df, self.oversized, self.keys, "left_anti")
        oversized = skew_join(df, self.oversized, self.keys, "left_semi")
        return regular.select(*df.columns), oversized.select(*df.columns)


def reduce_skewed_partitions(
    df: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Prepare ``df`` for a shuffle by ``key`` by applying ``reducer`` only to skewed partitions.

    A partition is skewed if it would exceed both the group limit and twice the mean size. Counting
    by partition costs a scan, but unlike counting by key it shuffles almost no data.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash(key), lit(num_partitions))
    sizes = dict(df.groupBy(partition_id).count().collect())
    limit = max(get_group_limit(spark), 2 * sum(sizes.values()) / num_partitions)
    skewed_partitions = [index for index, size in sizes.items() if size > limit]
    if not skewed_partitions:
        return df
    is_skewed = partition_id.isin(skewed_partitions)
    return df.where(~is_skewed).unionByName(reducer(df.where(is_skewed)))


def skew_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames, handling skewed keys on the right side.

    Adaptive execution can split only the left side of a left join. A key that is hot on the right
    is guaranteed to match, so such keys use an inner join, which can be split on both sides.
    """
    right = right.where(col(key).isNotNull())
    hot_keys = Groups.measure(right, key)
    (left_regular, left_hot), (right_regular, right_hot) = map(
        hot_keys.split, (left, right)
    )
    joined = skew_join(left_regular, right_regular, key, "left")
    if left_hot is None:
        return joined
    return joined.unionByName(skew_join(left_hot, right_hot, key))


def balanced_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table with unique keys, in tasks of about ``ROWS_PER_TASK`` rows.

    Adaptive execution sizes tasks by compressed bytes, so it gives one task millions of narrow
    rows to sort and aggregate. Instead, hot keys are salted and their lookup rows are replicated
    for each salt value. ``df`` is read three times, so it should be materialized.
    """
    spark, keys = df.sparkSession, list(keys)
    salt_count = ceil(count("*") / get_group_limit(spark)).alias(_SHARES)
    hot_keys = broadcast(
        materialize(df.groupBy(*keys).agg(salt_count).where(col(_SHARES) > 1))
    )
    hot_keys = hot_keys.select(struct(*keys).alias("_hot_key"), _SHARES)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1
    )

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        tagged = side.join(hot_keys, struct(*keys) == col("_hot_key"), "left")
        return tagged.select(*side.columns, salt.alias(_SHARE)).repartition(
            num_tasks, *keys, _SHARE
        )

    salt_buckets = coalesce(_SHARES, lit(1))
    left = salt_and_repartition(df, pmod(xxhash64(*df.columns), salt_buckets))
    right = salt_and_repartition(lookup, explode(sequence(lit(0), salt_buckets - 1)))
    return left.join(right, [*keys, _SHARE], "left").drop(_SHARE)
