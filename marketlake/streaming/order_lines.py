"""Streaming jobs that process incoming order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketlake.functions import casts
from marketlake.operators.changes import OP, UPDATE
from marketlake.operators.frames import all_not_null
from marketlake.plans.gold.replenishment import (
    STANDARD_POLICY,
    STATUS_COLUMNS,
    filter_eligible_inventory,
    count_sales_per_product,
)
from marketlake.plans.silver import views
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.streaming.runner import run_stream
from marketlake.workspace import cached, run_concurrently

SILVER_ITEMS_TABLE = "silver/order_items"
REJECTED_ITEMS_TABLE = "quarantine/order_items"
LIVE_STATUS_TABLE = "gold/replenishment_live"


def find_rejected_items(raw_items: DataFrame) -> DataFrame:
    """Return the raw order lines that the Silver item view excludes, with a ``reject_reason``."""
    reason = (
        when(col("order_id").isNull(), "NO_ORDER_ID")
        .when(col("product_id").isNull(), "NO_PRODUCT_ID")
        .when(~casts.is_number("price"), "BAD_PRICE")
    )
    return raw_items.withColumn("reject_reason", reason).where(
        all_not_null("reject_reason")
    )


def silver_items_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append valid lines to ``silver/order_items`` and rejected ones to ``quarantine/order_items``.

    Returns the typed union of both tables; ``reject_reason`` is null for the Silver rows.
    """
    lake = Lake(spark, target)
    raw_items = open_source(spark, source).stream("raw_items")
    silver = lake.stored(SILVER_ITEMS_TABLE)
    quarantine = lake.stored(REJECTED_ITEMS_TABLE)
    silver.create_if_missing(views.SILVER_ORDER_ITEMS.over(raw_items).schema)
    quarantine.create_if_missing(find_rejected_items(raw_items).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: silver.append(views.SILVER_ORDER_ITEMS.over(batch), batch_id),
            lambda: quarantine.append(find_rejected_items(batch), batch_id),
        )

    run_stream(
        lake, "silver_items", raw_items.writeStream.foreachBatch(write_batch), every
    )
    rejected = quarantine.read().selectExpr(
        *map(str, views.TYPED_ITEMS.columns), "reject_reason"
    )
    return silver.read().unionByName(
        rejected.withColumnRenamed("order_item_id", "item_number"),
        allowMissingColumns=True,
    )


def replenishment_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep one row per sold product current in ``gold/replenishment_live``.

    The state is one count per product, and a batch upserts only the products that it sold. A
    product weighs the least of its weights in the catalogue as it was when the run started.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    inventory = filter_eligible_inventory(views.SILVER_PRODUCTS.read(tables))
    weights = inventory.groupBy("product_id").agg(F.min("weight_g").alias("weight_g"))

    def compute_status(totals: DataFrame) -> DataFrame:
        return STANDARD_POLICY.rate(totals.join(weights, "product_id")).select(
            *STATUS_COLUMNS
        )

    totals = count_sales_per_product(
        views.SILVER_SALES.over(tables.stream("raw_items"))
    )
    status_table = lake.keyed(LIVE_STATUS_TABLE, ["product_id"])
    status_table.create_if_missing(compute_status(totals).schema)
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: status_table.upsert(
            compute_status(batch).withColumn(OP, lit(UPDATE))
        )
    )
    # Caching keeps the weights partitioned by product, so batches do not reshuffle the catalogue.
    with cached(weights):
        run_stream(lake, "replenishment", writer, every)
    return status_table.read()
