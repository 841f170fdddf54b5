"""Streaming jobs that consume the inventory database's change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from marketlake.functions.calendar import utc_day, utc_month
from marketlake.operators.joins import skew_join
from marketlake.plans.ingest.replicas import merge_changes, open_replica
from marketlake.plans.silver.views import SILVER_PRODUCTS
from marketlake.schemas import PRODUCT_FEED, TABLES
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.streaming.runner import run_stream
from marketlake.workspace import cached

ARCHIVE_TABLE = "raw/product_change_archive"

_CHANGE_COLUMNS = ("seq", "op", "changed_at", *TABLES[PRODUCT_FEED.table].names)


def product_replica_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run the initial load of the Raw product table, then merge incoming changes into it.

    If ``schema`` is given, publish a Silver product view there that reflects each new batch.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    replica = open_replica(lake, PRODUCT_FEED, tables)
    if schema:
        SILVER_PRODUCTS.publish(lake, schema)
    changes = tables.stream(PRODUCT_FEED.name)
    writer = changes.writeStream.foreachBatch(
        lambda batch, _: merge_changes(replica, batch)
    )
    run_stream(lake, "product_replica", writer, every)
    return replica.read()


def change_log_archive_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive each product change exactly once, even with duplicate or late delivery.

    Batches are deduplicated against the archive itself, since streaming state would hold a second
    full copy of it. A redelivered change keeps its commit time, so only the days in the batch are
    read, and only rows whose log sequence number appears in the batch are compared.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    changes = tables.stream(PRODUCT_FEED.name).select(
        *_CHANGE_COLUMNS,
        utc_day("changed_at").alias("change_day"),
        utc_month("changed_at").alias("change_month"),
    )
    archive = lake.stored(ARCHIVE_TABLE)
    archive.create_if_missing(changes.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_rows = _filter_unarchived(batch, archive.read()).hint(
                "rebalance", "change_month"
            )
            sorted_rows = new_rows.sortWithinPartitions("change_month", "change_day")
            archive.append(sorted_rows, batch_id, partition_by="change_month")

    run_stream(
        lake,
        "product_change_archive",
        changes.writeStream.foreachBatch(write_batch),
        every,
    )
    return archive.read().drop("change_month")


def _filter_unarchived(batch: DataFrame, archive: DataFrame) -> DataFrame:
    # At most one value per calendar day is collected to the driver.
    months, days = batch.agg(
        collect_set("change_month"), collect_set("change_day")
    ).first()
    candidates = archive.where(
        col("change_month").isin(months) & col("change_day").isin(days)
    )
    seq_matches = skew_join(
        candidates, batch.select("seq").distinct(), "seq", "left_semi"
    )
    # Unlike an anti-join, groupBy combines heavily duplicated changes map-side, before the shuffle.
    archived = seq_matches.withColumn("is_new", lit(False))
    combined = batch.withColumn("is_new", lit(True)).unionByName(archived)
    deduplicated = combined.groupBy(*batch.columns).agg(
        F.every("is_new").alias("is_new")
    )
    return deduplicated.where("is_new").drop("is_new")
