"""Declared schemas of the source tables and their change feeds.

The operational databases store numbers and timestamps as text and declare no keys, so every raw
column is a nullable string. Type casting happens in the Silver layer.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_change_feed_schema(table_schema: StructType) -> StructType:
    metadata_schema = _build_schema(
        delivery_id=LongType(),
        seq=LongType(),
        op=StringType(),
        changed_at=TimestampType(),
        received_at=TimestampType(),
    )
    return StructType([*metadata_schema, *table_schema])


RAW_TABLES = {
    "raw_orders": _text(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    ),
    "raw_items": _text(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "shipping_limit_date",
    ),
    "raw_payments": _text("order_id", "payment_type", "payment_value"),
    "raw_products": _text("product_id", "product_category_name", "product_weight_g"),
    "raw_customers": _text(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_reviews": _text(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
    ),
    "raw_geolocation": _text("zip_code", "lat", "lng", "city", "state"),
}

TABLES = {
    **RAW_TABLES,
    "category_names": _text("product_category_name", "product_category_name_english"),
    "product_changes": _build_change_feed_schema(RAW_TABLES["raw_products"]),
    "item_changes": _build_change_feed_schema(RAW_TABLES["raw_items"]),
    "stock_levels": _build_schema(
        entry_id=LongType(),
        product_id=StringType(),
        stock_day=DateType(),
        units_on_hand=LongType(),
        units_received=LongType(),
    ),
    "product_suppliers": _build_schema(
        product_id=StringType(), supplier_id=LongType(), lead_time_days=LongType()
    ),
    "shipments": _build_schema(
        shipment_id=LongType(),
        order_id=StringType(),
        carrier=StringType(),
        shipped_at=TimestampType(),
        delivered_at=TimestampType(),
    ),
}

TRANSACTION_TABLES = ("raw_orders", "raw_items", "raw_payments")
LOGISTICS_TABLES = ("raw_customers", "raw_reviews", "raw_geolocation")


@dataclass(frozen=True)
class ChangeFeed:
    """A change data capture (CDC) feed with its target raw table and key columns."""

    name: str
    table: str
    keys: tuple[str, ...]


PRODUCT_FEED = ChangeFeed("product_changes", "raw_products", ("product_id",))
ITEM_FEED = ChangeFeed("item_changes", "raw_items", ("order_id", "order_item_id"))
FEEDS = {feed.table: feed for feed in (PRODUCT_FEED, ITEM_FEED)}

# Sorting by these columns orders the changes to a key from oldest to newest.
CHANGE_ORDER_COLUMNS = ("seq", "delivery_id")
