"""Review scores by product, state and seller.

Ratings are aggregated per order before being joined to order lines, so each review counts once
regardless of the number of units in its order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from marketlake.functions.calendar import month_number, utc_month
from marketlake.operators.frames import all_not_null, total
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.plans.silver.views import CANCELED
from marketlake.sources import SourceLike, open_source


def _average_per_rating(column: str) -> Column:
    return try_divide(F.sum(column), F.sum("ratings"))


def product_satisfaction(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each rated product's rating count, mean score and share of low scores (1 or 2)."""
    tables = open_source(spark, source)
    product_ratings = skew_join(
        entities.baskets(tables), entities.order_ratings(tables), "order_id"
    )
    return product_ratings.groupBy("product_id").agg(
        F.sum("ratings").alias("ratings"),
        _average_per_rating("score_sum").alias("mean_score"),
        _average_per_rating("low_ratings").alias("low_share"),
    )


def state_satisfaction_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the mean score and its three-month moving average by customer state and purchase month.

    The moving average spans three calendar months and is weighted by each month's rating count.
    """
    tables = open_source(spark, source)
    rated_orders = entities.orders_with_purchase_time(tables).join(
        entities.order_ratings(tables), "order_id"
    )
    accounts_with_state = entities.accounts(tables).where(
        all_not_null("customer_state")
    )
    month_start = utc_month("purchase_at").alias("month_start")
    monthly_ratings = (
        skew_join(rated_orders, accounts_with_state, "customer_id")
        .groupBy("customer_state", month_start)
        .agg(F.sum("ratings").alias("ratings"), F.sum("score_sum").alias("score_sum"))
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        month_number("month_start")
    )
    rolling_window = state_window.rangeBetween(-2, 0)
    return monthly_ratings.select(
        "customer_state",
        "month_start",
        "ratings",
        (col("score_sum") / col("ratings")).alias("mean_score"),
        (
            F.sum("score_sum").over(rolling_window)
            / F.sum("ratings").over(rolling_window)
        ).alias("mean_score_3m"),
    )


def seller_scorecard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize each seller's sales, revenue, orders, distinct products, cancellations and ratings.

    Sales and revenue include canceled orders. A multi-seller order and its ratings are attributed
    to each of its sellers.
    """
    tables = open_source(spark, source)
    sales = entities.sales(tables).where(all_not_null("seller_id"))
    per_order = sales.groupBy("seller_id", "order_id").agg(
        count("*").alias("sales"), F.sum("price").alias("revenue")
    )
    canceled_orders = tables.table("raw_orders").where(col("order_status") == CANCELED)
    cancellations = canceled_orders.groupBy("order_id").agg(
        count("*").alias("cancellations")
    )
    order_metrics = entities.order_ratings(tables).join(
        cancellations, "order_id", "full"
    )
    seller_metrics = (
        skew_join(per_order, order_metrics, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("order_count"),
            count("cancellations").alias("canceled_orders"),
            total("ratings").alias("ratings"),
            _average_per_rating("score_sum").alias("mean_score"),
        )
    )
    product_counts = sales.groupBy("seller_id").agg(
        count_distinct("product_id").alias("product_count")
    )
    return seller_metrics.join(product_counts, "seller_id").select(
        "seller_id",
        "total_sales",
        "revenue",
        "order_count",
        "product_count",
        "canceled_orders",
        "ratings",
        "mean_score",
    )
