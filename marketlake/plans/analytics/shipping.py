"""Shipping analytics: seller late-shipment rates and carrier transit times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from marketlake.functions.calendar import days_between
from marketlake.operators.frames import all_not_null, total
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.quantiles import quantiles
from marketlake.plans import entities
from marketlake.plans.silver.views import TYPED_ITEMS
from marketlake.sources import SourceLike, open_source
from marketlake.workspace import materialize


def late_shipment_rate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each seller's share of order lines shipped late, along with its review scores.

    Each line uses its order's earliest ``shipped_at`` and is evaluated only if both that and
    ``ship_by`` are non-null. A rating counts once per seller in its order; ``late_mean_score``
    covers only the orders where the seller was late.
    """
    tables = open_source(spark, source)
    shipments_by_order = tables.table("shipments").groupBy("order_id")
    order_metrics = shipments_by_order.agg(
        F.min("shipped_at").alias("shipped_at")
    ).join(entities.order_ratings(tables), "order_id", "full")
    lines = TYPED_ITEMS.read(tables).where(all_not_null("order_id", "seller_id"))
    is_late = col("shipped_at") > col("ship_by")
    per_order = (
        skew_join(lines, order_metrics, "order_id", "left")
        .groupBy("seller_id", "order_id", "ratings", "score_sum")
        .agg(
            count("*").alias("item_rows"),
            count(is_late).alias("judged_rows"),
            count_if(is_late).alias("late_rows"),
        )
    )

    def mean_score(condition: Column | None = None) -> Column:
        return try_divide(total("score_sum", condition), total("ratings", condition))

    return per_order.groupBy("seller_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("item_rows", "judged_rows", "late_rows")
        ),
        try_divide(F.sum("late_rows"), F.sum("judged_rows")).alias("late_share"),
        total("ratings").alias("ratings"),
        mean_score().alias("mean_score"),
        mean_score(col("late_rows") > 0).alias("late_mean_score"),
    )


def carrier_transit_times(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute shipment counts and exact transit time quantiles by carrier and destination state.

    Every shipment row is counted, with a null carrier or state reported as ``unknown``. Transit
    times exclude shipments that lack either timestamp or were delivered before they were shipped.
    """
    tables = open_source(spark, source)
    orders_with_state = skew_join(
        entities.orders(tables), entities.accounts(tables), "customer_id"
    )
    route_keys = ["carrier", "customer_state"]
    transit_days = days_between("shipped_at", "delivered_at")
    shipments = materialize(
        skew_join(tables.table("shipments"), orders_with_state, "order_id", "left")
        .fillna(entities.UNKNOWN, route_keys)
        .select(
            *route_keys,
            "delivered_at",
            when(transit_days >= 0, transit_days).alias("days"),
        )
    )
    shipment_counts = shipments.groupBy(*route_keys).agg(
        count("*").alias("parcels"),
        count_if(col("delivered_at").isNull()).alias("undelivered"),
        count("days").alias("timed_parcels"),
    )
    route_groups = Groups.measure(shipments, *route_keys)
    transit_quantiles = quantiles(
        shipments, route_groups, "days", median_days=0.5, p90_days=0.9
    )
    return shipment_counts.join(transit_quantiles.drop("count"), route_keys, "left")
