"""Product history, point-in-time lookups and delivery metrics derived from the change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from marketlake.functions import casts
from marketlake.functions.calendar import utc_day
from marketlake.operators.changes import DELETE, OP, get_latest_changes
from marketlake.operators.frames import all_not_null, union_all
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.quantiles import medians
from marketlake.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
)
from marketlake.plans import entities
from marketlake.schemas import FEEDS, PRODUCT_FEED
from marketlake.sources import Lake, Source, SourceLike, open_source
from marketlake.workspace import run_concurrently


def product_history(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Write ``silver/product_history``, an SCD Type 2 table of product versions.

    Redeliveries and no-op changes do not create a version. A delete closes the current version.
    """
    deliveries = open_source(spark, source).table(PRODUCT_FEED.name)
    product_groups = Groups.measure(deliveries, "product_id")
    tracked_columns = ("product_category_name", "product_weight_g")
    changes = get_latest_changes(
        deliveries, ["product_id", "seq"], ["delivery_id"]
    ).select(
        "product_id",
        "seq",
        "changed_at",
        when(col(OP) != DELETE, struct(*tracked_columns)).alias("state"),
    )
    with_previous = with_running_aggregates(
        changes, product_groups, ["seq"], previous=running_max(struct("seq", "state"))
    )
    state_changes = with_previous.where(
        ~col("state").eqNullSafe(col("previous.state"))
    ).drop("previous")
    with_next = with_running_aggregates(
        state_changes,
        product_groups,
        [desc("seq")],
        next=running_min(struct("seq", "changed_at")),
    )
    versions = with_next.where(all_not_null("state")).select(
        "product_id",
        "seq",
        "state.*",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
    return Lake(spark, target).stored("silver/product_history").replace(versions)


def _build_weight_history(source: Source) -> DataFrame:
    """Return each product's weights with an effective time ``at`` and a sortable ``version``.

    The initial catalog weight has a null timestamp and ``seq``, so it sorts before every change.
    """
    weight = casts.finite_number("product_weight_g")
    changes = source.table(PRODUCT_FEED.name).withColumn(
        "weight_g", when((col(OP) != DELETE) & (weight > 0), weight)
    )
    weights = changes.unionByName(
        entities.product_weights(source), allowMissingColumns=True
    )
    version = struct("seq", "delivery_id", "weight_g").alias("version")
    return weights.select("product_id", col("changed_at").alias("at"), version)


def order_weight_as_of(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each order's total weight using product weights as of its purchase time.

    The as-of join sorts order lines and weight changes into one timeline per product, which avoids
    joining each line to all of its product's changes.
    """
    tables = open_source(spark, source)
    items = tables.table("raw_items").select("order_id", "product_id")
    order_times = entities.orders_with_purchase_time(tables).select(
        "order_id", col("purchase_at").alias("at")
    )
    items_with_product = items.where(all_not_null("product_id"))
    order_lines = skew_join(items_with_product, order_times, "order_id")
    timeline = order_lines.unionByName(
        _build_weight_history(tables), allowMissingColumns=True
    )
    product_id_dfs = (
        df.select("product_id")
        for df in (items_with_product, tables.table(PRODUCT_FEED.name))
    )
    product_groups = Groups.measure(union_all(product_id_dfs), "product_id")
    # Changes have a null order_id, so they sort before order lines with the same timestamp.
    sort_columns = ["at", "order_id", "version"]
    with_weights = with_running_aggregates(
        timeline, product_groups, sort_columns, in_force=running_max("version")
    )
    lines_without_product = skew_join(
        items.where(col("product_id").isNull()), order_times, "order_id"
    )
    return (
        with_weights.where(all_not_null("order_id"))
        .unionByName(lines_without_product, allowMissingColumns=True)
        .groupBy("order_id", col("at").alias("purchase_at"))
        .agg(
            count("*").alias("item_rows"),
            count("in_force.weight_g").alias("weighed_rows"),
            F.sum("in_force.weight_g").alias("total_weight_g"),
        )
    )


def change_feed_lag(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report replication lag, redeliveries and out-of-order deliveries per feed and arrival day.

    Lag is the time from commit to arrival, in seconds. A delivery is a redelivery if an earlier one
    had the same key and ``seq``, and out of order if an earlier one with the same key had a higher
    ``seq``.
    """
    tables = open_source(spark, source)
    deliveries = union_all(
        tables.table(feed.name).select(
            lit(feed.name).alias("feed"),
            array(*feed.keys).alias("key"),
            "delivery_id",
            "seq",
            utc_day("received_at").alias("received_day"),
            ((unix_micros("received_at") - unix_micros("changed_at")) / 1e6).alias(
                "lag_s"
            ),
        )
        for feed in FEEDS.values()
    )
    day_keys = ["feed", "received_day"]
    key_groups, day_groups = run_concurrently(
        spark,
        lambda: Groups.measure(deliveries, "feed", "key"),
        lambda: Groups.measure(deliveries, *day_keys),
    )
    with_max_seq = with_running_aggregates(
        deliveries, key_groups, ["delivery_id"], newest_seen=running_max("seq")
    )
    daily_totals = with_max_seq.groupBy(*day_keys).agg(
        count("*").alias("deliveries"),
        count_if(col("newest_seen") > col("seq")).alias("out_of_order"),
        F.max("lag_s").alias("max_lag_s"),
    )
    first_day = min_by("received_day", "delivery_id").alias("received_day")
    distinct_changes = deliveries.groupBy("feed", "key", "seq").agg(first_day)
    first_delivery_counts = distinct_changes.groupBy(*day_keys).agg(
        count("*").alias("first_deliveries")
    )
    return (
        daily_totals.join(medians(deliveries, day_groups, ["lag_s"]), day_keys)
        .join(first_delivery_counts, day_keys, "left")
        .select(
            *day_keys,
            "deliveries",
            (col("deliveries") - coalesce("first_deliveries", lit(0))).alias(
                "redeliveries"
            ),
            "out_of_order",
            col("lag_s").alias("median_lag_s"),
            "max_lag_s",
        )
    )
