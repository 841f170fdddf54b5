"""Customer analytics. A unique customer may place orders through several accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    unix_date,
    when,
)

from marketlake.functions import casts
from marketlake.functions.calendar import month_number, utc_day, utc_month
from marketlake.operators.components import connected_components
from marketlake.operators.frames import all_not_null, total
from marketlake.operators.joins import skew_join
from marketlake.operators.quantiles import quantile_scores
from marketlake.operators.profiling import distinct_sketch
from marketlake.plans import entities
from marketlake.plans.silver.views import SILVER_CUSTOMERS, SILVER_ORDERS
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.workspace import materialize

DAILY_BUYERS_TABLE = "summaries/daily_buyers"

_TRAILING_DAYS = 30


def customer_value_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score each unique customer's recency, frequency and monetary value (RFM) by quintile.

    Includes all orders with a purchase time across the customer's accounts. Monetary value is the
    amount paid for them. Scores range from 1 to 5, higher is better, and ties get the lower score.
    """
    tables = open_source(spark, source)
    payments_by_order = tables.table("raw_payments").groupBy("order_id")
    payment_totals = payments_by_order.agg(
        F.sum(casts.cents("payment_value")).alias("cents")
    )
    orders = entities.orders_with_purchase_time(tables).join(
        payment_totals, "order_id", "left"
    )
    per_account = orders.groupBy("customer_id").agg(
        F.max("purchase_at").alias("latest"),
        count("*").alias("orders"),
        F.sum("cents").alias("cents"),
    )
    accounts = per_account.join(entities.identified_accounts(tables), "customer_id")
    per_customer = accounts.groupBy("customer_unique_id").agg(
        utc_day(F.max("latest")).alias("last_order_day"),
        F.sum("orders").alias("order_count"),
        total("cents").alias("paid_cents"),
    )
    return quantile_scores(
        materialize(per_customer),
        levels=5,
        recency_score=unix_date("last_order_day"),
        frequency_score=col("order_count"),
        money_score=col("paid_cents"),
    )


def customer_cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly retention of unique customers, in cohorts by first purchase month."""
    tables = open_source(spark, source)
    orders = entities.orders_with_purchase_time(tables).withColumn(
        "month", utc_month("purchase_at")
    )
    customer_orders = skew_join(
        orders, entities.identified_accounts(tables), "customer_id"
    )
    # Both windows below have at most one row per calendar month in each partition.
    active_months = customer_orders.select("customer_unique_id", "month").distinct()
    first_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months_later = (month_number("month") - month_number("cohort_month")).alias(
        "months_later"
    )
    cohorts = active_months.withColumn("cohort_month", first_month).groupBy(
        "cohort_month", months_later
    )
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    cohort_counts = cohorts.agg(count("*").alias("active_persons")).withColumn(
        "cohort_size", cohort_size
    )
    return cohort_counts.withColumn(
        "retention", col("active_persons") / col("cohort_size")
    )


def customer_identity_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Resolve identities by grouping accounts transitively linked by ``customer_unique_id``.

    Account merges leave one account under several unique customer IDs. Each group is identified by
    its minimum ``customer_id``, and an unlinked account forms its own group.
    """
    customers = SILVER_CUSTOMERS.read(open_source(spark, source))
    id_pairs = customers.where(all_not_null("customer_unique_id")).select(
        "customer_id", "customer_unique_id"
    )
    # Link each account to its customer's minimum account ID to avoid generating all pairwise edges.
    min_account_ids = id_pairs.groupBy("customer_unique_id").agg(
        F.min("customer_id").alias("least")
    )
    edges = skew_join(id_pairs, min_account_ids, "customer_unique_id").select(
        "customer_id", "least"
    )
    groups = connected_components(customers.select("customer_id").distinct(), edges)
    return groups.toDF("customer_id", "group_id", "group_size")


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate Silver orders by day into ``order_rows`` and a mergeable ``buyers`` sketch."""
    valid_orders = orders.where(all_not_null("customer_id", "purchase_at"))
    return valid_orders.groupBy(utc_day("purchase_at").alias("purchase_day")).agg(
        count("*").alias("order_rows"), distinct_sketch("customer_id").alias("buyers")
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct buyers using only the HyperLogLog sketches."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(_TRAILING_DAYS - 1)))
    )
    is_purchase_day = col("age") == 0
    estimates = exploded.groupBy(
        date_add("purchase_day", "age").alias("purchase_day")
    ).agg(
        F.max(when(is_purchase_day, col("order_rows"))).alias("order_rows"),
        F.max(when(is_purchase_day, hll_sketch_estimate("buyers"))).alias("buyers_1d"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_30d"),
    )
    return estimates.where(all_not_null("order_rows"))


def approx_active_buyers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Write daily sketches of buyer accounts and estimate daily and 30-day active buyers.

    The standard error is under 1%. Other periods can be queried from ``summaries/daily_buyers``
    without rescanning the orders.
    """
    sketches = build_daily_buyer_sketches(
        SILVER_ORDERS.read(open_source(spark, source))
    )
    return estimate_active_buyers(
        Lake(spark, target).stored(DAILY_BUYERS_TABLE).replace(sketches)
    )
