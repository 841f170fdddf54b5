"""Plausibility checks for values that parse successfully but are likely incorrect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlake.functions import casts
from marketlake.functions.calendar import utc_day
from marketlake.operators.frames import all_not_null
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.quantiles import medians
from marketlake.plans import entities
from marketlake.plans.silver.views import SILVER_REVIEWS, TYPED_ITEMS
from marketlake.sources import SourceLike, open_source


def price_outliers(
    spark: SparkSession, source: SourceLike, factor: float = 10.0
) -> DataFrame:
    """Return sales priced above ``factor`` times the product median, e.g. prices entered in cents.

    Zero and negative prices are not a meaningful baseline, so they are also excluded from the
    median. A product needs at least three sales for an outlier to be detected.
    """
    tables = open_source(spark, source)
    sales = entities.sales(tables).where(col("price") > 0)
    product_groups = Groups.measure(
        tables.table("raw_items").where(all_not_null("product_id")), "product_id"
    )
    median_prices = medians(sales, product_groups, ["price"]).withColumnRenamed(
        "price", "median_price"
    )
    sales_with_median = skew_join(sales, median_prices, "product_id")
    outliers = sales_with_median.where(col("price") > factor * col("median_price"))
    return outliers.select(
        "order_id", "order_item_id", "product_id", "price", "median_price"
    )


def events_before_purchase(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return shipping deadlines and reviews dated before their order's purchase date.

    Compares dates rather than timestamps because most reviews have a midnight timestamp.
    """
    tables = open_source(spark, source)
    deadlines = TYPED_ITEMS.read(tables).select(
        lit("SHIPPING_DEADLINE"), "order_id", "order_item_id", "ship_by"
    )
    reviews = SILVER_REVIEWS.read(tables).select(
        lit("REVIEW"), "order_id", "review_id", casts.timestamp("review_creation_date")
    )
    events = deadlines.union(reviews).toDF("event", "order_id", "event_id", "event_at")
    order_events = skew_join(
        events, entities.orders_with_purchase_time(tables), "order_id"
    )
    early_events = order_events.where(utc_day("event_at") < utc_day("purchase_at"))
    return early_events.select(*events.columns, "purchase_at")
