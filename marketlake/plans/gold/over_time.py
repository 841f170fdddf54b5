"""Reorder status over time, which the Gold table does not track.

A sale's timestamp is its order's earliest purchase time, and a product's weight is its minimum
positive weight. Sales without a timestamp and products without a weight are excluded.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from marketlake.functions.calendar import month_number, utc_day, utc_month
from marketlake.operators.frames import all_not_null
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.running import running_sum, with_running_aggregates
from marketlake.plans import entities
from marketlake.plans.gold.replenishment import (
    STANDARD_POLICY,
    STATUS_COLUMNS,
    ReorderPolicy,
    sales_velocity,
)
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.workspace import materialize

HISTORY_TABLE = "gold/replenishment_history"

# A fixed default keeps runs reproducible. The CLI passes the current date.
DEFAULT_RUN_DATE = dt.date(2026, 1, 1)


def replenishment_backfill(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    first_month: dt.date = dt.date.min,
    last_month: dt.date = dt.date.max,
    policy: ReorderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Backfill each product's month-end statuses since its first sale, and return the history.

    ``gold/replenishment_history`` is partitioned by month. A run overwrites only the partitions
    from ``first_month`` to ``last_month``, inclusive.
    """
    tables = open_source(spark, source)
    history = Lake(spark, target).stored(HISTORY_TABLE)
    start = first_month.replace(day=1).isoformat()
    end = last_month.isoformat()
    month_start = utc_month("purchase_at").alias("month_start")
    monthly_sales = materialize(
        entities.sales_with_purchase_time(tables)
        .groupBy("product_id", month_start)
        .count()
    )
    with_weights = _with_running_totals(monthly_sales).join(
        entities.product_weights(tables), "product_id"
    )
    # A status is valid until the product's next sale, so compute it once and forward-fill it.
    statuses = (
        policy.rate(with_weights)
        .withColumn("later", explode(sequence(lit(0), col("months") - 1)))
        .withColumn("month_start", add_months("month_start", "later"))
        .select("product_id", "month_start", *STATUS_COLUMNS[1:])
    )
    statuses_in_range = statuses.where(col("month_start").between(start, end))
    rebalanced = statuses_in_range.hint("rebalance", "month_start")
    history.replace_partitions(
        rebalanced, "month_start", lambda month: start <= month <= end
    )
    return history.read()


def _with_running_totals(monthly_sales: DataFrame) -> DataFrame:
    """Add each product's cumulative ``total_sales`` and how many ``months`` it is valid for."""
    # Each product has at most one row per month, so best sellers do not skew this window.
    window = Window.partitionBy("product_id").orderBy("month_start")
    month = month_number("month_start")
    end_month = monthly_sales.agg(F.max(month) + 1).first()[0]
    return monthly_sales.withColumns(
        {
            "total_sales": F.sum("count").over(window),
            "months": coalesce(lead(month).over(window), lit(end_month)) - month,
        }
    )


def reorder_threshold_crossings(
    spark: SparkSession, source: SourceLike, policy: ReorderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return when each product's sales velocity first exceeded the monitor and urgent thresholds.

    Velocity is based on cumulative sales. Products that exceeded neither threshold are omitted,
    and ``urgent_at`` is null for those that never became urgent.
    """
    tables = open_source(spark, source)
    product_groups = Groups.measure(
        tables.table("raw_items").where(all_not_null("product_id")), "product_id"
    )
    sales_counts = (
        entities.sales_with_purchase_time(tables)
        .groupBy("product_id", "purchase_at")
        .count()
    )
    running_totals = with_running_aggregates(
        sales_counts, product_groups, ["purchase_at"], earlier=running_sum("count")
    )
    with_weights = skew_join(
        running_totals, entities.product_weights(tables), "product_id"
    )
    velocity = sales_velocity(col("earlier") + col("count"), "weight_g")
    return (
        with_weights.where(velocity > policy.monitor_above)
        .groupBy("product_id", "weight_g")
        .agg(
            F.min("purchase_at").alias("monitor_at"),
            F.min(when(velocity > policy.urgent_above, col("purchase_at"))).alias(
                "urgent_at"
            ),
        )
    )


def recent_sales_velocity(
    spark: SparkSession,
    source: SourceLike,
    run_date: dt.date = DEFAULT_RUN_DATE,
    days: int = 90,
    policy: ReorderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Classify products by their sales in a lookback window of ``days`` before ``run_date``.

    Unlike in the Gold table, which counts all-time sales, a status can drop when sales slow down.
    ``previous_sales`` covers the preceding window of the same length.
    """
    tables = open_source(spark, source)
    age_days = datediff(lit(run_date), utc_day("purchase_at"))
    sales_counts = (
        entities.sales_with_purchase_time(tables)
        .where(age_days.between(1, 2 * days))
        .groupBy("product_id")
        .agg(
            count_if(age_days <= days).alias("total_sales"),
            count_if(age_days > days).alias("previous_sales"),
        )
    )
    return policy.rate(
        entities.product_weights(tables).join(sales_counts, "product_id")
    )
