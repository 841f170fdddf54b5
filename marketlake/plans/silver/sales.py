"""Orders joined with their items and payments.

These joins fan out to one row per combination of order, item and payment. An order line with two
payments appears twice, so summing the joined rows overstates revenue; ``monthly_true_revenue``
shows by how much. The summaries here multiply per-order counts to avoid building the full join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from marketlake.functions import casts
from marketlake.operators.frames import total, union_all
from marketlake.operators.groups import skew_left_join
from marketlake.operators.joins import skew_join
from marketlake.plans.silver import views
from marketlake.plans.silver.quarantine import write_quarantine
from marketlake.plans.silver.views import SILVER_SCHEMA, TypedColumn, View
from marketlake.sources import Lake, Source, SourceLike, open_source
from marketlake.sources.catalog import publish_view
from marketlake.workspace import materialize, run_concurrently

VALIDATED_SALES = "validated_sales"

LIVE_ORDERS = View(
    "live_orders",
    "raw_orders",
    ("order_id", "customer_id", "order_status", views.PURCHASE_AT),
    where=f"order_status <> '{views.CANCELED}'",
    strict=True,
)
PRICED_ITEMS = View(
    "priced_items",
    "raw_items",
    ("order_id", "product_id", views.PRICE, views.FREIGHT),
    where="price <> ''",
    strict=True,
)
PAYMENTS = View(
    "payments",
    "raw_payments",
    (
        "order_id",
        "payment_type",
        TypedColumn("total_payment", casts.number, "payment_value"),
    ),
    strict=True,
)
# Listed in join order: the largest table comes last, so it is shuffled only once.
SALE_INPUT_VIEWS = (LIVE_ORDERS, PAYMENTS, PRICED_ITEMS)
SALE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchase_at",
    "product_id",
    "price",
    "freight",
    "payment_type",
    "total_payment",
)


def publish_validated_sales(source: Source, schema: str = SILVER_SCHEMA) -> DataFrame:
    """Create or replace the validated sales view and return it."""
    # The hash conditions are the SQL equivalent of skew_join: they let each join split hot keys.
    query = f"""
        SELECT o.{", ".join(SALE_COLUMNS)}
        FROM ({LIVE_ORDERS.sql(source)}) o
        JOIN ({PAYMENTS.sql(source)}) p
          ON o.order_id = p.order_id AND hash(o.order_id, 1) = hash(p.order_id, 1)
        JOIN ({PRICED_ITEMS.sql(source)}) i
          ON o.order_id = i.order_id AND hash(o.order_id, 2) = hash(i.order_id, 2)
    """
    return publish_view(source.spark, schema, VALIDATED_SALES, query)


def validated_sales(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schema: str = SILVER_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Publish the priced lines of non-canceled orders, joined to every payment for the order.

    Rows with an unparseable timestamp or amount are quarantined. With ``strict``, any such row
    fails the job before the view is published.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    steps = (
        lambda: write_quarantine(
            lake, VALIDATED_SALES, rejected_sales(spark, tables), strict
        ),
        lambda: publish_validated_sales(tables, schema),
    )
    _, view = [step() for step in steps] if strict else run_concurrently(spark, *steps)
    return view


def _has_parse_error(view: View) -> Column:
    return expr(" OR ".join(column.unreadable for column in view.typed_columns))


def rejected_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return rows excluded from ``validated_sales`` due to parse errors, with their raw values.

    Affected order ids are identified first, so only rows for those orders are joined.
    """
    tables = open_source(spark, source)
    inputs = {
        view: tables.table(view.table).where(view.where) for view in SALE_INPUT_VIEWS
    }
    error_ids = union_all(
        inputs[view].where(_has_parse_error(view)).select("order_id") for view in inputs
    )
    affected_order_ids = materialize(error_ids.distinct())

    def flag_parse_errors(view: View) -> DataFrame:
        raw_cols = [
            column.raw if isinstance(column, TypedColumn) else column
            for column in view.columns
        ]
        affected_rows = skew_join(inputs[view], affected_order_ids, "order_id")
        return affected_rows.select(*raw_cols, _has_parse_error(view).alias(view.name))

    orders, payments, items = map(flag_parse_errors, SALE_INPUT_VIEWS)
    flag_cols = [view.name for view in SALE_INPUT_VIEWS]
    joined = skew_join(skew_join(orders, payments, "order_id"), items, "order_id")
    typed_cols = [column for view in SALE_INPUT_VIEWS for column in view.typed_columns]
    rejected = joined.where(" OR ".join(flag_cols)).drop(*flag_cols)
    return rejected.withColumn(
        "unreadable_columns", views.unreadable_columns(typed_cols)
    )


def validated_sales_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the row count, price sum and null price count of validated sales."""
    tables = open_source(spark, source)
    orders = (
        LIVE_ORDERS.read(tables).groupBy("order_id").agg(count("*").alias("orders"))
    )
    payments = (
        PAYMENTS.read(tables).groupBy("order_id").agg(count("*").alias("payments"))
    )
    items = (
        PRICED_ITEMS.read(tables)
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.sum("price").alias("price"),
            count_if(col("price").isNull()).alias("unpriced"),
        )
    )
    fan_out = col("orders") * col("payments")
    return (
        orders.join(payments, "order_id")
        .join(items, "order_id")
        .agg(
            total(fan_out * col("items")).alias("sales_rows"),
            F.sum(fan_out * col("price")).alias("price_sum"),
            total(fan_out * col("unpriced")).alias("null_prices"),
        )
    )


def order_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Left join orders to their items and payments.

    An order appears once per item-payment pair. ``has_item`` and ``has_payment`` distinguish
    unmatched rows from matched rows with null values.
    """
    tables = open_source(spark, source)
    payments = views.SILVER_PAYMENTS.read(tables).withColumn("payment", lit(True))
    items = views.TYPED_ITEMS.read(tables).withColumn("item", lit(True))
    with_payments = skew_left_join(
        views.SILVER_ORDERS.read(tables), payments, "order_id"
    )
    return skew_left_join(with_payments, items, "order_id").select(
        "order_id",
        "order_status",
        "purchase_at",
        "product_id",
        "price",
        "payment_type",
        "amount",
        col("item").isNotNull().alias("has_item"),
        col("payment").isNotNull().alias("has_payment"),
    )


def order_null_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null purchase times, prices and amounts in ``order_coverage``."""
    tables = open_source(spark, source)

    def count_rows_and_nulls(view: View, column: str, name: str) -> DataFrame:
        return (
            view.read(tables)
            .groupBy("order_id")
            .agg(
                count("*").alias(name),
                count_if(col(column).isNull()).alias(f"null_{name}"),
            )
        )

    orders = count_rows_and_nulls(views.SILVER_ORDERS, "purchase_at", "orders")
    items = count_rows_and_nulls(views.TYPED_ITEMS, "price", "items")
    payments = count_rows_and_nulls(views.SILVER_PAYMENTS, "amount", "payments")
    # An unmatched left join yields one row with a null value, so both counts default to 1.
    per_order = (
        orders.join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .fillna(1)
    )
    return per_order.agg(
        total(expr("orders * items * payments")).alias("joined_rows"),
        total(expr("null_orders * items * payments")).alias("null_purchase_times"),
        total(expr("orders * null_items * payments")).alias("null_prices"),
        total(expr("orders * items * null_payments")).alias("null_amounts"),
    )
