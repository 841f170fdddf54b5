"""Summary queries for sanity-checking the casts in the typed views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    try_divide,
    try_sum,
    when,
)

from marketlake.functions import casts
from marketlake.operators.frames import all_not_null
from marketlake.operators.profiling import row_counts_wide, top_rows
from marketlake.plans.silver import views
from marketlake.sources import SourceLike, open_source


def _item_total(price: Column, freight: Column) -> Column:
    return (price + freight).alias("item_total")


def item_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each order line with its price, freight and their sum (null if either is null)."""
    items = views.TYPED_ITEMS.read(open_source(spark, source))
    item_total = _item_total(col("price"), col("freight"))
    return items.select(
        "order_id", "order_item_id", "product_id", "price", "freight", item_total
    )


def largest_item_totals(
    spark: SparkSession, source: SourceLike, count: int = 5
) -> DataFrame:
    """Return the top order lines by price plus freight, to help spot misplaced decimal points."""
    item_total = _item_total(
        casts.finite_number("price"), casts.finite_number("freight_value")
    )
    raw_items = open_source(spark, source).table("raw_items")
    totals = raw_items.select("order_id", "order_item_id", item_total)
    sort_order = [
        desc_nulls_last("item_total"),
        *map(asc_nulls_last, ("order_id", "order_item_id")),
    ]
    # Null totals sort last, and filtering them after ranking parses each value only once.
    return top_rows(totals, sort_order, count, "total_rank").where(
        all_not_null("item_total")
    )


def transaction_table_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the row counts of the typed order, item and payment views as a single row."""
    tables = open_source(spark, source)
    return row_counts_wide(
        {
            "total_orders": views.SILVER_ORDERS.read(tables),
            "total_items": views.TYPED_ITEMS.read(tables),
            "total_payments": views.SILVER_PAYMENTS.read(tables),
        }
    )


def price_stats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the sum, mean and maximum of all parseable prices."""
    return views.TYPED_ITEMS.read(open_source(spark, source)).agg(
        F.sum("price").alias("price_sum"),
        avg("price").alias("price_mean"),
        F.max("price").alias("price_max"),
    )


def clean_items_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize Silver items: row count, mean price, revenue and null price count (must be 0).

    Prices are summed as decimals, so half-cent rounding is deterministic under any partitioning.
    Falls back to doubles only for NaN, infinite values and sums beyond 1e20.
    """
    items_view = views.SILVER_ORDER_ITEMS
    items = open_source(spark, source).table(items_view.table).where(items_view.where)
    prices = items.select(
        casts.checked_number("price").alias("price"),
        casts.summable_decimal("price").alias("exact"),
    )
    exact_sum = when(F.count("exact") == F.count("*"), try_sum("exact"))

    def round_to_cents(exact: Column, fallback: Column) -> Column:
        return coalesce(F.round(exact, 2).cast("double"), F.round(fallback, 2))

    return prices.agg(
        F.count("*").alias("total_items"),
        round_to_cents(try_divide(exact_sum, F.count("*")), avg("price")).alias(
            "mean_price"
        ),
        round_to_cents(exact_sum, F.sum("price")).alias("total_revenue"),
        count_if(col("price").isNull()).alias("null_prices"),
    )
