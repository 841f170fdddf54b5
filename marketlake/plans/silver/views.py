"""Definitions of the single-table Silver views.

Each view is defined once and used both as a DataFrame transformation (batch or streaming) and as
the SQL definition of a catalog view.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, when

from marketlake import schemas
from marketlake.functions import casts
from marketlake.sources import Source
from marketlake.sources.catalog import Labels, publish_view

SILVER_SCHEMA = "silver"
CANCELED = "canceled"


@dataclass(frozen=True)
class TypedColumn:
    """A view column ``name``, parsed from the string column ``raw`` by ``reader``."""

    name: str
    reader: casts.ColumnParser
    raw: str

    def __str__(self) -> str:
        return f"{self.reader.sql(self.raw)} AS {self.name}"

    @property
    def unreadable(self) -> str:
        """SQL predicate that is true when the raw value is non-null but cannot be parsed."""
        return f"({self.raw} IS NOT NULL AND {self.reader.sql(self.raw)} IS NULL)"


@dataclass(frozen=True)
class View:
    """A view that selects ``columns`` from ``table``, filtered by ``where``.

    Unparseable values become null. A ``strict`` view drops the entire row instead.
    """

    name: str
    table: str
    columns: tuple[str | TypedColumn, ...]
    where: str = "true"
    strict: bool = False
    labels: Labels | None = None

    @property
    def typed_columns(self) -> list[TypedColumn]:
        return [column for column in self.columns if isinstance(column, TypedColumn)]

    def _selected(self) -> list[str]:
        def to_select_expr(column: str | TypedColumn) -> str:
            # A strict view's filter has already validated its numeric columns.
            if (
                self.strict
                and isinstance(column, TypedColumn)
                and column.reader is casts.number
            ):
                return str(replace(column, reader=casts.checked_number))
            return str(column)

        return [to_select_expr(column) for column in self.columns]

    def _condition(self) -> str:
        parse_checks = [
            f"NOT {column.unreadable}" for column in self.typed_columns if self.strict
        ]
        return " AND ".join([f"({self.where})", *parse_checks])

    def over(self, raw_df: DataFrame) -> DataFrame:
        """Apply the view's filter and projection to a DataFrame of raw table rows."""
        return raw_df.where(self._condition()).selectExpr(*self._selected())

    def read(self, source: Source) -> DataFrame:
        """Read the view from a source without publishing it."""
        return self.over(source.table(self.table))

    def sql(self, source: Source) -> str:
        columns = ", ".join(self._selected())
        return f"SELECT {columns} FROM {source.relation(self.table)} WHERE {self._condition()}"

    def publish(self, source: Source, schema: str = SILVER_SCHEMA) -> DataFrame:
        """Create or replace the catalog view, and return it."""
        return publish_view(
            source.spark, schema, self.name, self.sql(source), self.labels
        )


def unreadable_columns(columns: list[TypedColumn]) -> Column:
    """Return an array of the names of the raw columns that fail to parse in each row."""
    names = [when(expr(column.unreadable), column.raw) for column in columns]
    return array_compact(array(*names))


def _all_columns(table: str) -> tuple[str, ...]:
    return tuple(schemas.TABLES[table].names)


_VALID_SALE_CONDITION = f"order_id IS NOT NULL AND product_id IS NOT NULL AND {casts.is_number.sql('price')}"
_SALE_PRICE = TypedColumn("price", casts.checked_number, "price")

PRICE = TypedColumn("price", casts.number, "price")
FREIGHT = TypedColumn("freight", casts.number, "freight_value")
SHIP_BY = TypedColumn("ship_by", casts.timestamp, "shipping_limit_date")
AMOUNT = TypedColumn("amount", casts.number, "payment_value")
WEIGHT = TypedColumn("weight_g", casts.number, "product_weight_g")
PURCHASE_AT = TypedColumn("purchase_at", casts.timestamp, "order_purchase_timestamp")

# Inventory

SILVER_PRODUCTS = View(
    "silver_products",
    "raw_products",
    ("product_id", "product_category_name", WEIGHT),
    labels=Labels(source="mysql", owner="equipo_inventario"),
)

# Transactions

SILVER_ORDERS = View(
    "silver_orders",
    "raw_orders",
    ("order_id", "customer_id", "order_status", PURCHASE_AT),
    labels=Labels(source="spanner", owner="operaciones"),
)
SILVER_PAYMENTS = View(
    "silver_payments", "raw_payments", ("order_id", "payment_type", AMOUNT)
)
TYPED_ITEMS = View(
    "typed_items",
    "raw_items",
    ("order_id", "order_item_id", "product_id", "seller_id", PRICE, FREIGHT, SHIP_BY),
)
SILVER_ORDER_ITEMS = View(
    "silver_order_items",
    "raw_items",
    (
        "order_id",
        "order_item_id AS item_number",
        "product_id",
        "seller_id",
        _SALE_PRICE,
        FREIGHT,
        SHIP_BY,
    ),
    where=_VALID_SALE_CONDITION,
)
SILVER_SALES = View(
    "silver_sales",
    "raw_items",
    ("order_id", "product_id", _SALE_PRICE),
    where=_VALID_SALE_CONDITION,
)

# Logistics

SILVER_CUSTOMERS = View(
    "silver_customers",
    "raw_customers",
    _all_columns("raw_customers"),
    where="customer_id IS NOT NULL",
    labels=Labels(source="postgres", owner="logistica"),
)
CUSTOMER_PROFILE = View(
    "customer_profile", "raw_customers", _all_columns("raw_customers")
)
SILVER_REVIEWS = View(
    "silver_reviews",
    "raw_reviews",
    _all_columns("raw_reviews"),
    where="review_id IS NOT NULL",
)
SILVER_GEOLOCATION = View(
    "silver_geolocation", "raw_geolocation", _all_columns("raw_geolocation")
)
TYPED_REVIEWS = View(
    "typed_reviews",
    "raw_reviews",
    (
        "review_id",
        "order_id",
        TypedColumn("score", casts.integer, "review_score"),
        "review_comment_title",
        "review_comment_message",
        TypedColumn(
            "creation_date", casts.whole_second_timestamp, "review_creation_date"
        ),
    ),
    strict=True,
)
TYPED_GEOLOCATION = View(
    "typed_geolocation",
    "raw_geolocation",
    (
        "zip_code",
        TypedColumn("latitude", casts.exact_decimal, "lat"),
        TypedColumn("longitude", casts.exact_decimal, "lng"),
        "city",
        "state",
    ),
    strict=True,
)
