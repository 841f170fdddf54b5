"""Jobs that each create or replace one Silver view in the catalog and return it."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.silver import views
from marketlake.plans.silver.quarantine import write_quarantine, find_rejected_rows
from marketlake.plans.silver.views import SILVER_SCHEMA
from marketlake.sources import Lake, Source, SourceLike, open_source


def silver_products(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish all product rows, with weight cast to a number (null if unparseable)."""
    return views.SILVER_PRODUCTS.publish(open_source(spark, source), schema)


def silver_orders(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish all order rows, with purchase time cast to a timestamp (null if unparseable)."""
    return views.SILVER_ORDERS.publish(open_source(spark, source), schema)


def silver_payments(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish all payment rows, with amount cast to a number (null if unparseable)."""
    return views.SILVER_PAYMENTS.publish(open_source(spark, source), schema)


def typed_items(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish all order lines, casting price, freight and shipping deadline (null on failure)."""
    return views.TYPED_ITEMS.publish(open_source(spark, source), schema)


def silver_order_items(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish typed order lines that have an order id, a product id and a parseable price."""
    return views.SILVER_ORDER_ITEMS.publish(open_source(spark, source), schema)


def silver_sales(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish the order, product and price of each clean order line as input to the Gold table."""
    return views.SILVER_SALES.publish(open_source(spark, source), schema)


def silver_customers(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish customer rows that have an account id. Also publishes ``customer_profile``."""
    customer_profile(spark, source, schema)
    return views.SILVER_CUSTOMERS.publish(open_source(spark, source), schema)


def customer_profile(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish the ids and address of every customer row, including rows without an account id."""
    return views.CUSTOMER_PROFILE.publish(open_source(spark, source), schema)


def silver_reviews(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish review rows that have a review id, with their text unchanged."""
    return views.SILVER_REVIEWS.publish(open_source(spark, source), schema)


def silver_geolocation(
    spark: SparkSession, source: SourceLike, schema: str = SILVER_SCHEMA
) -> DataFrame:
    """Publish all geolocation rows from the logistics source unchanged."""
    return views.SILVER_GEOLOCATION.publish(open_source(spark, source), schema)


def typed_reviews(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schema: str = SILVER_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Publish reviews with an integer score and a creation timestamp.

    Rows with unparseable values are quarantined. With ``strict``, any such row fails the job before
    the view is published.
    """
    return _publish_strict(
        views.TYPED_REVIEWS, open_source(spark, source), target, schema, strict
    )


def typed_geolocation(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schema: str = SILVER_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Publish locations with exact decimal coordinates, quarantining as in ``typed_reviews``."""
    tables = open_source(spark, source)
    return _publish_strict(views.TYPED_GEOLOCATION, tables, target, schema, strict)


def _publish_strict(
    view: views.View, source: Source, target: str | None, schema: str, strict: bool
) -> DataFrame:
    rejected = find_rejected_rows(
        source.table(view.table).where(view.where), view.typed_columns
    )
    write_quarantine(Lake(source.spark, target), view.name, rejected, strict)
    return view.publish(source, schema)
