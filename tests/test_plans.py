"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when, xxhash64

from marketlake.jobs import JOBS
from marketlake.operators.encoding import target_encode
from marketlake.operators.groups import GROUP_LIMIT_SETTING, Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.running import running_sum, with_running_aggregates
from marketlake.plans.gold.replenishment import DEFAULT_RUN_AT, replenishment
from marketlake.plans.silver.views import SILVER_PRODUCTS, SILVER_SALES
from marketlake.sources import FileSource, MixedSource
from marketlake.sources.keyed_tables import KeyedTable
from tests.support import final_plan


@pytest.fixture
def source(spark, data_dir, configure) -> FileSource:
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    return FileSource(spark, data_dir / "sf0.1")


def test_gold_prunes_columns_pushes_down_filters_and_aggregates_before_join(source):
    gold = replenishment(
        SILVER_PRODUCTS.read(source), SILVER_SALES.read(source), DEFAULT_RUN_AT
    )
    plan = final_plan(gold)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "product_id:string,product_weight_g:string",
        "order_id:string,product_id:string,price:string",
    }
    assert re.search(
        r"PushedFilters: \[IsNotNull\(order_id\), IsNotNull\(product_id\)", plan
    )
    assert plan.index("Join") < plan.index("partial_count")
    assert "Python" not in plan


def test_join_to_aggregate_splits_hot_key_only_with_skew_join(spark, as_if_large):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    groups = spark.range(60_000).groupBy(expr("id div 2").alias("key"))
    totals = groups.agg(F.max(xxhash64("id")))
    assert "skew=true" not in final_plan(facts.join(totals, "key"))
    assert "skew=true" in final_plan(skew_join(facts, totals, "key"))


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("validated_sales", "raw_items", "order_id"),
        ("recent_sales_velocity", "raw_items", "order_id"),
        ("orphan_reviews", "raw_reviews", "order_id"),
        ("revenue_cube", "raw_items", "product_id"),
        ("customer_cohort_retention", "raw_orders", "customer_id"),
        ("geolocation_outliers", "raw_geolocation", "zip_code"),
    ],
)
def test_jobs_split_skewed_join_key(
    spark, source, tmp_path, as_if_large, name, table, key
):
    df = source.table(table)
    skewed_key = when(F.hash(*df.columns) < 0, "").otherwise(col(key))
    df.withColumn(key, skewed_key).repartition(16).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    mixed_source = MixedSource(
        spark, {table: FileSource(spark, tmp_path)}, others=source
    )
    plan = final_plan(JOBS[name](spark, mixed_source))
    assert "skew=true" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_not_in_does_not_broadcast_a_large_parent(spark, source, as_if_large):
    assert "Broadcast" not in final_plan(JOBS["orphan_order_lines"](spark, source))


def test_integrity_check_scans_each_table_once(spark, source):
    assert (
        final_plan(JOBS["review_order_integrity_check"](spark, source)).count(
            "FileScan"
        )
        <= 2
    )


@pytest.mark.parametrize("name", ["approx_best_sellers", "approx_column_cardinality"])
def test_sketches_are_merged_with_tree_aggregation(spark, source, name):
    assert "hashpartitioning(_tasks" in final_plan(JOBS[name](spark, source))


def test_status_changes_scan_order_lines_once(spark, source):
    assert (
        final_plan(JOBS["reorder_status_changes"](spark, source)).count("raw_items")
        == 1
    )


def test_largest_item_totals_uses_top_k_without_global_sort(spark, source):
    plan = final_plan(JOBS["largest_item_totals"](spark, source))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_replica_merge_on_read_splits_hot_key(spark, lake_dir, as_if_large):
    table = KeyedTable(spark, lake_dir, ["key"])
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    table.replace(df)
    table.upsert(df.where("key BETWEEN 1 AND 99").withColumn("op", lit("UPDATE")))
    assert "skew=true" in final_plan(table.read())


def test_running_aggregates_limit_rows_per_task_for_hot_key(
    spark, as_if_large, configure
):
    configure({GROUP_LIMIT_SETTING: 500})
    df = spark.range(60_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    running_df = with_running_aggregates(
        df, Groups.measure(df, "key"), ["id"], before=running_sum("id")
    )
    hot_key_df = running_df.withColumn("task", spark_partition_id()).where(
        "key = 0 AND before >= 0"
    )
    rows_per_task = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 20_000
    assert max(rows_per_task) <= 4_000


def test_target_encoding_distributes_hot_key_across_tasks(spark, configure):
    configure({GROUP_LIMIT_SETTING: 500, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key", "1D AS label"
    )
    encoded = target_encode(df, ["key"], "label", 0.5, 1)
    hot_key_df = encoded.withColumn("task", spark_partition_id()).where(
        "encoded > 0.9999"
    )
    rows_per_task = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 40_001
    assert max(rows_per_task) <= 15_000
