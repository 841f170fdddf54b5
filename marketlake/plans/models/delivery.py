"""Estimate the delivery time to promise when an order is placed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    trim,
    upper,
    when,
    zeroifnull,
)

from marketlake.functions.calendar import days_between, utc_day
from marketlake.operators.frames import all_not_null
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.quantiles import quantiles
from marketlake.plans import entities
from marketlake.plans.silver.views import TYPED_ITEMS
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize

DEFAULT_TRAIN_BEFORE = dt.date(2025, 7, 1)
# Default estimate when there are no delivered orders to train on.
FALLBACK_DAYS = 14.0

# Shipping deadlines not within this many days after purchase are data errors, treated as missing.
_MAX_HANDLING_DAYS = 60
_MIN_PROMISE_DAYS = 0.5
# Weight of the national prior, in orders, when smoothing a state's estimate.
_PRIOR_ORDERS = 10


def delivery_promise_model(
    spark: SparkSession,
    source: SourceLike,
    train_before: dt.date = DEFAULT_TRAIN_BEFORE,
    on_time_share: float = 0.9,
) -> DataFrame:
    """Return ``promised_days`` and ``actual_days`` for orders placed on or after ``train_before``.

    The promise is the seller's allowed handling time plus the ``on_time_share`` quantile of the
    remaining delivery time for earlier orders to the same state. Estimates for states with few
    orders are shrunk toward the national quantile.
    """
    orders = materialize(_build_order_features(open_source(spark, source)))
    is_before_cutoff = utc_day("purchase_at") < train_before
    training = orders.where(is_before_cutoff & all_not_null("actual_days"))
    # Decimal sums are order-independent, so the result does not depend on partitioning.
    mean_handling = training.agg(avg(col("handling").cast("decimal(9,6)"))).first()[0]
    handling = coalesce("handling", lit(float(mean_handling or 0)))

    areas = explode(array(lit("everywhere"), "area")).alias("area")
    transit_times = training.select(
        areas, (col("actual_days") - handling).alias("days")
    )
    area_quantiles = quantiles(
        transit_times,
        Groups.measure(transit_times, "area"),
        "days",
        needed=on_time_share,
    )
    area_quantiles = materialize(area_quantiles)
    overall = area_quantiles.where("area = 'everywhere'").first()
    prior = overall.needed if overall else FALLBACK_DAYS
    area_weight = col("count") / (col("count") + _PRIOR_ORDERS)
    promised_days = handling + prior + zeroifnull(area_weight * (col("needed") - prior))
    return skew_join(
        orders.where(~is_before_cutoff), area_quantiles, "area", "left"
    ).select(
        "order_id",
        "actual_days",
        greatest(promised_days, lit(_MIN_PROMISE_DAYS)).alias("promised_days"),
    )


def _build_order_features(source: Source) -> DataFrame:
    """Return destination ``area``, ``handling`` time and ``actual_days`` per timestamped order."""
    shipments_by_order = source.table("shipments").groupBy("order_id")
    items_by_order = TYPED_ITEMS.read(source).groupBy("order_id")
    orders = (
        entities.orders_with_purchase_time(source)
        .join(
            shipments_by_order.agg(F.min("delivered_at").alias("delivered_at")),
            "order_id",
            "left",
        )
        .join(items_by_order.agg(F.min("ship_by").alias("ship_by")), "order_id", "left")
    )
    actual, handling = (
        days_between("purchase_at", end) for end in ("delivered_at", "ship_by")
    )
    return skew_join(orders, entities.accounts(source), "customer_id", "left").select(
        "order_id",
        "purchase_at",
        concat_ws(" ", lit("state"), upper(trim("customer_state"))).alias("area"),
        when(handling.between(0, _MAX_HANDLING_DAYS), handling).alias("handling"),
        when(actual >= 0, actual).alias("actual_days"),
    )
