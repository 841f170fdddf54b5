"""Small, self-contained extracts of the transactional data, for development and debugging."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from marketlake.operators.frames import all_not_null
from marketlake.operators.joins import skew_join
from marketlake.operators.profiling import key_counts
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.workspace import run_concurrently

_HASH_BUCKETS = 2**32
_CHILD_TABLES = {
    "item_rows": "raw_items",
    "payment_rows": "raw_payments",
    "review_rows": "raw_reviews",
}


def consistent_order_sample(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of orders with all their items, payments and reviews under ``extract/``.

    Sampling is deterministic, using a hash of the order ID and seed, so an order stays in the
    sample as the tables grow. Returns each sampled order's row counts in the four extracts.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    hash_bucket = pmod(xxhash64(lit(seed), "order_id"), lit(_HASH_BUCKETS))
    is_sampled = all_not_null("order_id") & (hash_bucket < share * _HASH_BUCKETS)
    orders = lake.stored("extract/raw_orders").replace(
        tables.table("raw_orders").where(is_sampled)
    )
    order_ids = orders.select("order_id").distinct()

    def write_extract(name: str) -> DataFrame:
        # Pre-filter by hash to shrink the join input; the join then only has to drop orphan rows.
        sampled = tables.table(name).where(is_sampled)
        matched = skew_join(sampled, order_ids, "order_id", "left_semi")
        return lake.stored(f"extract/{name}").replace(matched.select(*sampled.columns))

    writes = [functools.partial(write_extract, name) for name in _CHILD_TABLES.values()]
    extracts = {
        "order_rows": orders,
        **dict(zip(_CHILD_TABLES, run_concurrently(spark, *writes))),
    }
    counts = key_counts(
        {count_column: df.select("order_id") for count_column, df in extracts.items()}
    )
    return counts.withColumnRenamed("key", "order_id")
