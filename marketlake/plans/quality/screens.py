"""Approximate checks that accept a small, bounded error to avoid a full sort or shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx

from marketlake.operators.bloom import BloomFilter
from marketlake.operators.frames import union_all
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.sources import Lake, Source, SourceLike, open_source
from marketlake.sources.tables import Table

ORDER_FILTER_TABLE = "summaries/order_ids"

_ORDER_CHILD_TABLES = ("raw_items", "raw_payments", "raw_reviews")
_PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1_000


def store_order_filter(orders: DataFrame, table: Table) -> None:
    """Store a Bloom filter of order ids so other domains do not need to read the orders."""
    bloom_filter = BloomFilter.of(orders, "order_id")
    table.replace(bloom_filter.words, size=bloom_filter.size)


def find_unknown_order_ids(source: Source, table: Table) -> DataFrame:
    """Return item, payment and review order ids that are absent from the stored Bloom filter."""
    bloom_filter = BloomFilter(table.read(), table.version().properties["size"])
    child_keys = union_all(
        source.table(name).select(lit(name).alias("child_table"), "order_id")
        for name in _ORDER_CHILD_TABLES
    )
    orphans = bloom_filter.certainly_absent(child_keys, "order_id")
    return orphans.groupBy("child_table", "order_id").agg(
        count("*").alias("child_rows")
    )


def approx_orphan_screen(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Find orphaned order ids with a Bloom filter. May miss a few, but never flags a valid id."""
    tables = open_source(spark, source)
    filter_table = Lake(spark, target).stored(ORDER_FILTER_TABLE)
    store_order_filter(tables.table("raw_orders"), filter_table)
    return find_unknown_order_ids(tables, filter_table)


def approx_price_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate p50, p90 and p99 prices per category, for use as price check thresholds."""
    tables = open_source(spark, source)
    categories = entities.product_categories(tables)
    sales = skew_join(entities.sales(tables), categories, "product_id", "left")
    quantiles = percentile_approx(
        "price", list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    summary = (
        sales.fillna({"category": entities.UNKNOWN})
        .groupBy("category")
        .agg(count("*").alias("total_sales"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        col("quantiles")[i].alias(name) for i, name in enumerate(_PRICE_QUANTILES)
    )
    return summary.select("category", "total_sales", *quantile_cols)
