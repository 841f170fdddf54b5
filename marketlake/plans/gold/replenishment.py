"""The replenishment table: a reorder status for every product with sales and a valid weight.

A product's sales velocity is its all-time order line count divided by its weight in grams.
"""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, try_divide, when

from marketlake.functions.calendar import as_utc
from marketlake.operators.frames import all_not_null
from marketlake.operators.joins import skew_join
from marketlake.plans.silver.views import SILVER_PRODUCTS, SILVER_SALES
from marketlake.sources import Lake, SourceLike, open_source

log = logging.getLogger(__name__)

GOLD_TABLE = "gold/replenishment"
GOLD_SCHEMA, GOLD_VIEW = "gold", "replenishment"
STATUS_COLUMNS = (
    "product_id",
    "weight_g",
    "total_sales",
    "sales_velocity",
    "reorder_status",
)
PROCESSING_TIMESTAMP_COLUMN = "processing_timestamp"

# Values of reorder_status, highest priority first.
URGENT = "URGENTE"
MONITOR = "MONITORIZAR"
STABLE = "ESTABLE"
VELOCITY_DECIMAL_PLACES = 6

# A fixed default keeps runs reproducible. The CLI passes the current time.
DEFAULT_RUN_AT = dt.datetime(2026, 3, 17, 6, tzinfo=dt.UTC)


def sales_velocity(sales: Column | str, weight_g: Column | str) -> Column:
    """Return sales per gram, rounded half up before any threshold is applied."""
    return F.round(try_divide(sales, weight_g), VELOCITY_DECIMAL_PLACES)


@dataclass(frozen=True)
class ReorderPolicy:
    """Sales velocity thresholds above which a product gets the urgent or monitor status."""

    urgent_above: float = 0.5
    monitor_above: float = 0.2

    def __post_init__(self) -> None:
        if self.monitor_above > self.urgent_above:
            raise ValueError("monitor_above must not exceed urgent_above")

    def rate(self, products: DataFrame) -> DataFrame:
        """Add ``sales_velocity`` and ``reorder_status`` from ``total_sales`` and ``weight_g``."""
        velocity = col("sales_velocity")
        status = (
            when(velocity > self.urgent_above, URGENT)
            .when(velocity > self.monitor_above, MONITOR)
            .otherwise(STABLE)
        )
        with_velocity = products.withColumn(
            "sales_velocity", sales_velocity("total_sales", "weight_g")
        )
        return with_velocity.withColumn("reorder_status", status)


STANDARD_POLICY = ReorderPolicy()


def has_weight() -> Column:
    """Check that ``weight_g`` is positive and not NaN, which Spark orders above every number."""
    return (col("weight_g") > 0) & ~isnan("weight_g")


def filter_eligible_inventory(products: DataFrame) -> DataFrame:
    """Keep Silver product rows with the non-null ID and positive weight needed for a velocity."""
    return products.where(all_not_null("product_id") & has_weight())


def count_sales_per_product(sales: DataFrame) -> DataFrame:
    """Count ``total_sales`` per product: lines with a non-null order ID, including duplicates."""
    valid_sales = sales.where(all_not_null("product_id"))
    return valid_sales.groupBy("product_id").agg(count("order_id").alias("total_sales"))


def classify_inventory(
    products: DataFrame,
    sales_totals: DataFrame,
    policy: ReorderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Inner join eligible product rows to their sales totals, and add velocity and status."""
    return policy.rate(
        skew_join(filter_eligible_inventory(products), sales_totals, "product_id")
    )


def select_gold_columns(classified: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Select the Gold status columns and append ``run_at`` as the processing timestamp."""
    return classified.select(
        *STATUS_COLUMNS, lit(as_utc(run_at)).alias(PROCESSING_TIMESTAMP_COLUMN)
    )


def replenishment(
    products: DataFrame,
    sales: DataFrame,
    run_at: dt.datetime,
    policy: ReorderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the Gold rows from Silver products and sales, aggregating sales before the join."""
    return select_gold_columns(
        classify_inventory(products, count_sales_per_product(sales), policy), run_at
    )


def replenishment_gold(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    policy: ReorderPolicy = STANDARD_POLICY,
    schema: str = GOLD_SCHEMA,
) -> DataFrame:
    """Rebuild ``gold/replenishment`` from the source's products and order lines, and return it.

    The table has one row per product row with sales and a positive weight, and is registered as
    ``<schema>.replenishment``. Every priced line counts as a sale, regardless of order status.
    """
    tables = open_source(spark, source)
    gold = Lake(spark, target).stored(GOLD_TABLE)
    gold_df = replenishment(
        SILVER_PRODUCTS.read(tables), SILVER_SALES.read(tables), run_at, policy
    )
    written_df = gold.replace(gold_df)
    if log.isEnabledFor(logging.INFO):
        # Nothing is filtered after the join, so the joined and written row counts are equal.
        row_count = written_df.count()
        log.info(
            "joined %d rows; wrote %d rows to %s", row_count, row_count, gold.location
        )
    gold.name_as(schema, GOLD_VIEW)
    return written_df


def source_sales_per_product(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count sales per product, pushing the aggregation down if the source is a database."""
    tables = open_source(spark, source)
    counts = tables.count_by(
        "raw_items", "product_id", present=["order_id"], numeric="price"
    )
    return counts.withColumnRenamed("row_count", "total_sales")
