"""Keep Raw tables in sync with their change data capture (CDC) feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from marketlake.operators.changes import DELETE, OP, get_latest_changes
from marketlake.operators.frames import all_not_null
from marketlake.schemas import CHANGE_ORDER_COLUMNS, ITEM_FEED, PRODUCT_FEED, ChangeFeed
from marketlake.sources import Lake, Source, SourceLike, open_source
from marketlake.sources.keyed_tables import KeyedTable


def open_replica(lake: Lake, feed: ChangeFeed, source: Source) -> KeyedTable:
    """Return the feed's Raw table, initializing it from the source snapshot if it is missing."""
    replica = lake.replica(feed)
    if not replica.exists():
        replica.replace(source.table(feed.table))
    return replica


def merge_changes(
    replica: KeyedTable, changes: DataFrame, may_compact: bool = True
) -> None:
    """Upsert a batch's latest change per key. Batches may arrive out of order or be replayed."""
    replica.upsert(
        get_latest_changes(changes, replica.keys, replica.order), may_compact
    )


def _merge_feed(lake: Lake, feed: ChangeFeed, source: Source) -> DataFrame:
    replica = lake.replica(feed)
    changes = source.table(feed.name)
    if replica.exists():
        merge_changes(replica, changes)
    else:
        replica.rebuild(source.table(feed.table), changes)
    return replica.read()


def item_replica_merge(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge the source's batch of ``item_changes`` into the Raw item table, and return the table.

    The first run initializes it from the source's ``raw_items``; later runs read only changes.
    """
    return _merge_feed(Lake(spark, target), ITEM_FEED, open_source(spark, source))


def product_replica_merge(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge ``product_changes`` into the Raw product table. See ``item_replica_merge``."""
    return _merge_feed(Lake(spark, target), PRODUCT_FEED, open_source(spark, source))


def product_replica_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return products that the change feed added, removed or changed since the initial snapshot.

    Only a product's latest change is used, and its values are compared as strings with each of its
    ``old_rows``. ``drift`` is ``ADDED``, ``REMOVED`` or ``CHANGED``; for ``CHANGED``, two flags
    indicate which columns differ.
    """
    tables = open_source(spark, source)
    columns_by_flag = {
        "category_changed": "product_category_name",
        "weight_changed": "product_weight_g",
    }
    # All snapshot rows equal the new value only if both their min and max do. Wrapping values in a
    # struct makes the comparison null-safe.
    min_max_exprs = [
        array(F.min(struct(column)), F.max(struct(column))).alias(f"old_{column}")
        for column in columns_by_flag.values()
    ]
    snapshot_stats = (
        tables.table("raw_products")
        .groupBy("product_id")
        .agg(count("*").alias("old_rows"), *min_max_exprs)
    )
    latest_changes = get_latest_changes(
        tables.table(PRODUCT_FEED.name), PRODUCT_FEED.keys, CHANGE_ORDER_COLUMNS
    )
    change_flags = {
        flag: col(f"old_{column}") != array_repeat(struct(column), 2)
        for flag, column in columns_by_flag.items()
    }
    drift = (
        when(col(OP) == DELETE, when(all_not_null("old_rows"), "REMOVED"))
        .when(col("old_rows").isNull(), "ADDED")
        .when(
            change_flags["category_changed"] | change_flags["weight_changed"], "CHANGED"
        )
    )
    with_drift = latest_changes.join(snapshot_stats, "product_id", "left").withColumn(
        "drift", drift
    )
    drifted = with_drift.where(all_not_null("drift"))
    is_changed = col("drift") == "CHANGED"
    return drifted.select(
        "product_id",
        "drift",
        coalesce("old_rows", lit(0)).alias("old_rows"),
        *(when(is_changed, value).alias(flag) for flag, value in change_flags.items()),
    )
