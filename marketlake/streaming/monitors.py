"""Streaming monitors for data quality and order fulfilment.

Each monitor is a streaming aggregation whose updated rows are upserted into a stored table. The
rows hold running totals rather than deltas, so replaying a batch is idempotent.
"""

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, some, when, window

from marketlake.functions.calendar import as_utc
from marketlake.operators.changes import DELETE, OP, UPDATE
from marketlake.operators.frames import all_not_null, deduplicate_locally
from marketlake.plans.silver.views import (
    CANCELED,
    SILVER_ORDERS,
    SILVER_REVIEWS,
    TYPED_ITEMS,
)
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.streaming.runner import run_stream

# A fixed default keeps calls that omit run_at deterministic. The CLI passes the current time.
DEFAULT_RUN_AT = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)

_MILESTONES = ("purchase_at", "ship_by", "shipped_at", "delivered_at")


def _maintain_table_from_stream(
    lake: Lake, name: str, key: str, changes: DataFrame, every: str | None
) -> DataFrame:
    table = lake.keyed(f"monitors/{name}", [key])
    table.create_if_missing(changes.drop(OP).schema)
    writer = changes.writeStream.outputMode("update")
    run_stream(
        lake, name, writer.foreachBatch(lambda batch, _: table.upsert(batch)), every
    )
    return table.read()


def orphan_reviews_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep ``monitors/orphan_reviews``, the reviewed order ids for which no order has arrived.

    The state remembers every order, so an order clears its id whether it comes before or after
    the reviews.
    """
    tables = open_source(spark, source)
    reviews = SILVER_REVIEWS.over(tables.stream("raw_reviews")).select(
        "order_id", "review_id"
    )
    orders = tables.stream("raw_orders").select("order_id")
    events = reviews.unionByName(orders, allowMissingColumns=True).where(
        all_not_null("order_id")
    )
    has_order = some(col("review_id").isNull())
    changes = events.groupBy("order_id").agg(
        count("review_id").alias("review_rows"),
        F.min("review_id").alias("first_review_id"),
        when(has_order, DELETE).otherwise(UPDATE).alias(OP),
    )
    reviewed = changes.where(col("review_rows") > 0)
    return _maintain_table_from_stream(
        Lake(spark, target), "orphan_reviews", "order_id", reviewed, every
    )


def order_volume_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep ``monitors/order_volume``: orders and cancellations per 24 hours, sliding by 6.

    A redelivered row counts once, and a late row corrects the windows that it belongs to.
    """
    orders = SILVER_ORDERS.over(open_source(spark, source).stream("raw_orders"))
    valid = orders.where(all_not_null("order_id", "purchase_at"))
    events = deduplicate_locally(
        valid.select("order_id", "purchase_at", "order_status")
    ).distinct()
    window_counts = events.groupBy(window("purchase_at", "24 hours", "6 hours")).agg(
        count("*").alias("order_events"),
        count_if(col("order_status") == CANCELED).alias("canceled_events"),
    )
    changes = window_counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "order_events",
        "canceled_events",
        lit(UPDATE).alias(OP),
    )
    return _maintain_table_from_stream(
        Lake(spark, target), "order_volume", "window_start", changes, every
    )


def order_fulfilment_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
    run_at: dt.datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Maintain ``monitors/order_fulfilment``: the earliest timestamp of each milestone per order.

    Returns the table with each order's ``fulfilment_state`` as of ``run_at``. That column is
    computed on read, because an order can become overdue without any new row arriving.
    """
    tables = open_source(spark, source)
    streams = (
        SILVER_ORDERS.over(tables.stream("raw_orders")),
        TYPED_ITEMS.over(tables.stream("raw_items")),
        tables.stream("shipments"),
    )
    events = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), streams
    )
    events_by_order = events.where(all_not_null("order_id")).groupBy("order_id")
    changes = events_by_order.agg(
        *(F.min(name).alias(name) for name in _MILESTONES),
        some(col("order_status").eqNullSafe(CANCELED)).alias("is_canceled"),
        lit(UPDATE).alias(OP),
    )
    milestones = _maintain_table_from_stream(
        Lake(spark, target), "order_fulfilment", "order_id", changes, every
    )
    fulfilment_state = (
        when(all_not_null("delivered_at"), "DELIVERED")
        .when(all_not_null("shipped_at"), "IN_TRANSIT")
        .when(col("is_canceled"), "CANCELED")
        .when(col("ship_by") < as_utc(run_at), "OVERDUE")
        .otherwise("WAITING")
    )
    return milestones.select(
        "order_id", *_MILESTONES, fulfilment_state.alias("fulfilment_state")
    )
