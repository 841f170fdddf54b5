"""Deduplicated orders, accounts and products, and the fact tables used by reports.

The sources declare no primary keys, so an ID may appear several times with different values, and
joining the raw tables would cause fan-out. Deduplication takes the minimum non-null value of each
attribute per ID. Spark prunes the attributes that a report does not use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from marketlake.functions import casts
from marketlake.operators.frames import all_not_null
from marketlake.operators.joins import skew_join
from marketlake.plans.silver.views import SILVER_ORDERS
from marketlake.sources import Source

UNKNOWN = "unknown"
MAX_LOW_SCORE = 2


def orders(source: Source) -> DataFrame:
    """Return ``customer_id``, ``order_status`` and the earliest ``purchase_at`` per ``order_id``."""
    attributes = ("customer_id", "order_status", "purchase_at")
    valid_orders = SILVER_ORDERS.read(source).where(all_not_null("order_id"))
    return valid_orders.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def orders_with_purchase_time(source: Source) -> DataFrame:
    """Return the orders that have a valid purchase time."""
    return orders(source).where(all_not_null("purchase_at"))


def accounts(source: Source) -> DataFrame:
    """Return ``customer_unique_id``, ``zip_code`` and ``customer_state`` per ``customer_id``."""
    valid_accounts = source.table("raw_customers").where(all_not_null("customer_id"))
    return valid_accounts.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.min("customer_zip_code_prefix").alias("zip_code"),
        F.min("customer_state").alias("customer_state"),
    )


def identified_accounts(source: Source) -> DataFrame:
    """Map ``customer_id`` to ``customer_unique_id`` for the accounts that have one."""
    with_unique_id = accounts(source).where(all_not_null("customer_unique_id"))
    return with_unique_id.select("customer_id", "customer_unique_id")


def products(source: Source) -> DataFrame:
    """Return the category, ``listed_weight_g`` and positive-only ``weight_g`` per ``product_id``."""
    weight = col("weight")
    raw_products = source.table("raw_products")
    with_weight = raw_products.withColumn(
        "weight", casts.finite_number("product_weight_g")
    )
    return (
        with_weight.where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.min("product_category_name").alias("product_category_name"),
            F.min(weight).alias("listed_weight_g"),
            F.min(when(weight > 0, weight)).alias("weight_g"),
        )
    )


def product_weights(source: Source) -> DataFrame:
    """Return ``product_id`` and ``weight_g`` for the products that have a weight."""
    return (
        products(source)
        .select("product_id", "weight_g")
        .where(all_not_null("weight_g"))
    )


def product_categories(source: Source) -> DataFrame:
    """Return ``product_id`` and ``category`` for the products that have a category."""
    categories = products(source).select(
        "product_id", col("product_category_name").alias("category")
    )
    return categories.where(all_not_null("category"))


def sales(source: Source) -> DataFrame:
    """Return order lines with order and product IDs and a finite ``price``; ``freight`` may be null.

    Unlike the Silver views, this excludes NaN and infinite values because reports sum the amounts.
    """
    lines = source.table("raw_items").where(all_not_null("order_id", "product_id"))
    return lines.where(casts.is_finite_number("price")).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        casts.checked_number("price").alias("price"),
        casts.finite_number("freight_value").alias("freight"),
    )


def sales_with_purchase_time(source: Source) -> DataFrame:
    """Join sales to their order's ``purchase_at``, dropping those without one."""
    purchase_times = orders_with_purchase_time(source).select("order_id", "purchase_at")
    return skew_join(sales(source), purchase_times, "order_id")


def baskets(source: Source) -> DataFrame:
    """Return distinct ``order_id`` and ``product_id`` pairs from order lines, regardless of price."""
    pairs = source.table("raw_items").select("order_id", "product_id")
    return pairs.where(all_not_null("order_id", "product_id")).distinct()


def scored_reviews(source: Source) -> DataFrame:
    """Return ``review_id``, ``order_id`` and ``score`` for reviews where all three are non-null."""
    score = casts.star_score("review_score").alias("score")
    reviews = source.table("raw_reviews").select("review_id", "order_id", score)
    return reviews.where(all_not_null("review_id", "order_id", "score"))


def order_ratings(source: Source) -> DataFrame:
    """Aggregate each order's distinct reviews into ``ratings``, ``score_sum`` and ``low_ratings``."""
    return (
        scored_reviews(source)
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("ratings"),
            F.sum("score").alias("score_sum"),
            count_if(col("score") <= MAX_LOW_SCORE).alias("low_ratings"),
        )
    )
