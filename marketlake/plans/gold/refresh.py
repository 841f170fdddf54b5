"""Full and incremental refreshes of the Gold layer from the change feeds."""

import datetime as dt
import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketlake.operators.changes import DELETE, OP, UPDATE
from marketlake.operators.checks import check_non_empty
from marketlake.operators.frames import literal_rows, all_not_null, total, union_all
from marketlake.plans.gold.replenishment import (
    DEFAULT_RUN_AT,
    GOLD_SCHEMA,
    GOLD_TABLE,
    GOLD_VIEW,
    STANDARD_POLICY,
    STATUS_COLUMNS,
    ReorderPolicy,
    classify_inventory,
    replenishment,
    replenishment_gold,
    count_sales_per_product,
)
from marketlake.plans.ingest.replicas import merge_changes, open_replica
from marketlake.plans.silver.views import (
    SILVER_PRODUCTS,
    SILVER_SALES,
    SILVER_SCHEMA,
    View,
)
from marketlake.schemas import FEEDS, ITEM_FEED, PRODUCT_FEED, ChangeFeed
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.sources.catalog import read_view
from marketlake.workspace import run_concurrently

log = logging.getLogger(__name__)

RAW_SCHEMA = "raw"
CURRENT_TABLE = "gold/replenishment_current"
TOTALS_TABLE = "gold/product_sales"


def lake_full_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    schema: str = SILVER_SCHEMA,
    policy: ReorderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Rebuild Raw, Silver and Gold from the initial snapshots and the full change feeds.

    Returns the row count and sales per reorder status of the new table, which is registered as
    ``gold.replenishment``. If a Silver view is empty, Gold is unchanged and the result is empty.
    Every stage replaces its output atomically, so an interrupted run is safe to retry.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)

    def rebuild_view(view: View) -> bool:
        feed = FEEDS[view.table]
        lake.replica(feed).rebuild(tables.table(feed.table), tables.table(feed.name))
        run_check = functools.partial(check_non_empty, view.name, view.read(lake))
        return run_concurrently(spark, run_check, lambda: view.publish(lake, schema))[
            0
        ].passed

    silver_views = (SILVER_PRODUCTS, SILVER_SALES)
    results = run_concurrently(
        spark, *(functools.partial(rebuild_view, view) for view in silver_views)
    )
    if empty_views := [
        view.name for view, has_rows in zip(silver_views, results) if not has_rows
    ]:
        log.error("Gold was not rebuilt: no rows in %s", " and ".join(empty_views))
        gold = replenishment(*(view.read(lake) for view in silver_views), run_at).limit(
            0
        )
    else:
        gold = replenishment_gold(spark, lake, lake.root, run_at, policy)
    return gold.groupBy("reorder_status").agg(
        F.count("*").alias("gold_rows"), F.sum("total_sales").alias("total_sales")
    )


def _for_each_feed(spark: SparkSession, action: Callable[[ChangeFeed], object]) -> None:
    run_concurrently(
        spark, *(functools.partial(action, feed) for feed in FEEDS.values())
    )


def live_lake_names(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    prefix: str = "live_",
) -> DataFrame:
    """Set up a lake with live catalog views, and return their row counts after each stage.

    The views are in the ``raw``, ``silver`` and ``gold`` schemas, each prefixed with ``prefix``.
    They are registered once, when the initial snapshots are ``loaded``, and stay current as the
    change feeds are ``merged``, Gold is ``rebuilt`` and later jobs write to the lake.
    Every view is resolved after each stage, but recounted only if its query plan has changed.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    views = {table: (prefix + RAW_SCHEMA, table) for table in FEEDS}
    views[SILVER_SALES.name] = (prefix + SILVER_SCHEMA, SILVER_SALES.name)
    views["gold"] = (prefix + GOLD_SCHEMA, GOLD_VIEW)
    gold, report = lake.stored(GOLD_TABLE), []
    counted_dfs: dict[str, DataFrame] = {}
    cached_counts: dict[str, int] = {}

    def load_snapshot(feed: ChangeFeed) -> None:
        lake.replica(feed).replace(tables.table(feed.table))
        lake.replica(feed).name_as(*views[feed.table])

    def merge_and_compact(feed: ChangeFeed) -> None:
        replica = lake.replica(feed)
        merge_changes(replica, tables.table(feed.name))
        # Until pending changes are compacted, every read of the view shuffles the whole table.
        replica.compact()

    def build_gold() -> None:
        gold.replace(
            replenishment(SILVER_PRODUCTS.read(lake), SILVER_SALES.read(lake), run_at)
        )

    def count_rows(relation: str) -> int:
        df = read_view(spark, *views[relation])
        # Published folders are immutable, so the cached count is valid if the plan is unchanged.
        if relation not in counted_dfs or not df.sameSemantics(counted_dfs[relation]):
            counted_dfs[relation], cached_counts[relation] = df, df.count()
        return cached_counts[relation]

    def record_counts(stage: str) -> None:
        counts = run_concurrently(
            spark, *(functools.partial(count_rows, name) for name in views)
        )
        report.extend((stage, name, count) for name, count in zip(views, counts))

    _for_each_feed(spark, load_snapshot)
    SILVER_SALES.publish(lake, prefix + SILVER_SCHEMA)
    build_gold()
    gold.name_as(*views["gold"])
    record_counts("loaded")
    _for_each_feed(spark, merge_and_compact)
    record_counts("merged")
    build_gold()
    record_counts("rebuilt")
    return literal_rows(
        spark, report, "stage string, relation_name string, row_count bigint"
    )


def replenishment_incremental(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Apply change batches to Raw and ``gold/replenishment_current``, and return the Gold table.

    The first run writes the initial snapshots, per-product sales totals and statuses. Each batch
    then adjusts the totals by the order lines it adds and removes, and only the affected products
    are reclassified. The result always matches a full rebuild, even if other jobs have changed Raw
    between runs.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    gold = _IncrementalGold(lake)
    if not gold.totals.exists():
        _for_each_feed(spark, lambda feed: open_replica(lake, feed, tables))
        gold.rate_all_products()

    def merge_feed(feed: ChangeFeed) -> None:
        if not (changes := tables.table(feed.name)).isEmpty():
            merge_changes(gold.raw[feed], changes, may_compact=False)

    _for_each_feed(spark, merge_feed)
    gold.rate_changed_products()
    gold.compact_if_due()
    return gold.statuses.read()


class _IncrementalGold:
    """Maintains reorder statuses and sales totals (a base count plus per-batch deltas).

    The totals are published last and record the Raw versions they reflect. Those versions are the
    checkpoint from which an interrupted run resumes.
    """

    def __init__(self, lake: Lake):
        self.raw = {feed: lake.replica(feed) for feed in FEEDS.values()}
        self.totals = lake.stored(TOTALS_TABLE)
        self.statuses = lake.keyed(CURRENT_TABLE, ["product_id"])

    def _raw_versions(self) -> dict[str, int]:
        return {feed.table: table.version().number for feed, table in self.raw.items()}

    def rate_all_products(self) -> None:
        staged_totals = self.totals.stage(
            count_sales_per_product(SILVER_SALES.over(self.raw[ITEM_FEED].read()))
        )
        products = SILVER_PRODUCTS.over(self.raw[PRODUCT_FEED].read())
        classified = classify_inventory(products, self.totals.scan(staged_totals))
        self.statuses.replace(classified.select(*STATUS_COLUMNS))
        self.totals.publish(staged_totals, **self._raw_versions())

    def rate_changed_products(self) -> None:
        checkpoint = self.totals.version()
        product_changes, item_changes = (
            self.raw[feed].changes_since(checkpoint.properties[feed.table])
            for feed in (PRODUCT_FEED, ITEM_FEED)
        )
        if product_changes is None or item_changes is None:
            self.rate_all_products()
        elif product_changes or item_changes:
            signed_changes = [(df, 0) for df, sign in product_changes if sign == 0]
            signed_changes += [
                (SILVER_SALES.over(df), sign) for df, sign in item_changes
            ]
            deltas = union_all(
                df.select("product_id", lit(sign).alias("total_sales"))
                for df, sign in signed_changes
            )
            staged_deltas = self.totals.stage(_sum_sales_deltas(deltas))
            self._rate(self.totals.scan(staged_deltas))
            self.totals.append(staged_deltas, checkpoint.number, **self._raw_versions())

    def _rate(self, deltas: DataFrame) -> None:
        """Replace the status rows of affected products, deleting those that no longer qualify."""
        affected_ids = deltas.select("product_id")
        sales_totals = _sum_sales_deltas(
            self.totals.read()
            .join(affected_ids, "product_id", "left_semi")
            .union(deltas)
        )
        products = SILVER_PRODUCTS.over(self.raw[PRODUCT_FEED].lookup(affected_ids))
        upserts = classify_inventory(products, sales_totals.where("total_sales > 0"))
        self.statuses.upsert(
            upserts.withColumn(OP, lit(UPDATE)).unionByName(
                affected_ids.withColumn(OP, lit(DELETE)), allowMissingColumns=True
            )
        )

    def compact_if_due(self) -> None:
        """Compact Raw if due. This discards its change history, so Gold must be caught up first."""
        old_versions = self._raw_versions()
        run_concurrently(
            self.totals.spark, *(table.compact_if_due for table in self.raw.values())
        )
        if (new_versions := self._raw_versions()) != old_versions:
            self.totals.replace(_sum_sales_deltas(self.totals.read()), **new_versions)


def _sum_sales_deltas(deltas: DataFrame) -> DataFrame:
    by_product = deltas.where(all_not_null("product_id")).groupBy("product_id")
    return by_product.agg(total("total_sales").alias("total_sales"))
