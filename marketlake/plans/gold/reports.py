"""Reports that explain the replenishment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when, zeroifnull

from marketlake.operators.changes import flag_old_and_new_rows
from marketlake.operators.frames import all_not_null
from marketlake.plans.entities import UNKNOWN
from marketlake.plans.gold.replenishment import (
    MONITOR,
    STABLE,
    STANDARD_POLICY,
    URGENT,
    has_weight,
    classify_inventory,
    source_sales_per_product,
)
from marketlake.plans.silver.views import SILVER_PRODUCTS, SILVER_SALES, WEIGHT
from marketlake.schemas import CHANGE_ORDER_COLUMNS, ITEM_FEED, PRODUCT_FEED
from marketlake.sources import SourceLike, open_source

_ROWS_BY_STATUS = {
    "urgent_rows": URGENT,
    "monitor_rows": MONITOR,
    "stable_rows": STABLE,
}


def replenishment_exclusions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return products in the catalog or sales data that are excluded from Gold, with the reason.

    The ``reason`` is the first match among ``NOT_IN_CATALOG``, ``NO_WEIGHT`` and
    ``NEVER_SOLD``.
    """
    tables = open_source(spark, source)
    products = SILVER_PRODUCTS.read(tables).where(all_not_null("product_id"))
    catalog = products.groupBy("product_id").agg(
        count_if(has_weight()).alias("weighed_rows")
    )
    reason = (
        when(col("weighed_rows").isNull(), "NOT_IN_CATALOG")
        .when(col("weighed_rows") == 0, "NO_WEIGHT")
        .when(col("total_sales").isNull(), "NEVER_SOLD")
    )
    all_products = catalog.join(
        source_sales_per_product(spark, tables), "product_id", "full"
    )
    with_reason = all_products.select(
        "product_id",
        reason.alias("reason"),
        zeroifnull("total_sales").alias("total_sales"),
    )
    return with_reason.where(all_not_null("reason"))


def reorder_status_changes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return products whose reorder status changes when the feeds are applied, to notify buyers.

    A product with multiple Gold rows takes its highest-priority status; one with none gets null.
    """
    tables = open_source(spark, source)
    products, items = (
        flag_old_and_new_rows(
            tables.table(feed.table),
            tables.table(feed.name),
            feed.keys,
            CHANGE_ORDER_COLUMNS,
        )
        for feed in (PRODUCT_FEED, ITEM_FEED)
    )
    snapshot_flags = [col("is_old"), col("is_new")]
    # A product's minimum weight gives its highest velocity, and so its highest-priority status.
    weights = array(
        *(F.min(when(flag & has_weight(), col("weight_g"))) for flag in snapshot_flags)
    )
    grouped_products = products.selectExpr("*", str(WEIGHT)).groupBy("product_id")
    grouped_sales = items.where(SILVER_SALES.where).groupBy("product_id")
    affected = (
        grouped_products.agg(weights.alias("weights"))
        .join(
            grouped_sales.agg(array(*map(count_if, snapshot_flags)).alias("totals")),
            "product_id",
        )
        .where("NOT weights[0] <=> weights[1] OR totals[0] <> totals[1]")
    )
    for index, status_column in enumerate(("old_status", "new_status")):
        metrics = {
            "weight_g": col("weights")[index],
            "total_sales": col("totals")[index],
        }
        is_in_gold = all_not_null("weight_g") & (col("total_sales") > 0)
        classified = STANDARD_POLICY.rate(affected.withColumns(metrics))
        affected = classified.withColumn(
            status_column, when(is_in_gold, col("reorder_status"))
        )
    changed = affected.where("NOT old_status <=> new_status")
    return changed.select("product_id", "old_status", "new_status")


def category_reorder_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return Gold row counts by reorder status, and total sales, for each translated category.

    Untranslated categories keep their original name, and null categories are reported as unknown.
    """
    tables = open_source(spark, source)
    classified = classify_inventory(
        SILVER_PRODUCTS.read(tables), source_sales_per_product(spark, tables)
    )
    status = col("reorder_status")
    category_totals = classified.groupBy("product_category_name").agg(
        *(
            count_if(status == value).alias(column)
            for column, value in _ROWS_BY_STATUS.items()
        ),
        F.sum("total_sales").alias("total_sales"),
    )
    translated = category_totals.join(
        tables.table("category_names"), "product_category_name", "left"
    )
    category = coalesce(
        "product_category_name_english", "product_category_name", lit(UNKNOWN)
    )
    return translated.groupBy(category.alias("category")).agg(
        *(F.sum(column).alias(column) for column in (*_ROWS_BY_STATUS, "total_sales"))
    )
