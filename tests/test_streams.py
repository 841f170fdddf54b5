"""Test that streams converge to the batch result regardless of batching, ordering and restarts."""

import random
import re

import pytest
from pyspark.sql.functions import input_file_name

from marketlake import schemas
from marketlake.expected import load_expected_sql
from marketlake.jobs import JOBS
from marketlake.operators.frames import literal_rows
from marketlake.sources import CatalogSource, FileSource, Lake
from marketlake.sources.catalog import ensure_schema
from marketlake.streaming.change_feeds import (
    change_log_archive_stream,
    product_replica_stream,
)
from marketlake.streaming.monitors import order_volume_stream, orphan_reviews_stream
from marketlake.streaming.runner import STATE_DEFAULTS, run_stream
from marketlake.streaming.sales_join import validated_sales_stream
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    make_change_row,
    make_item_row,
    make_source,
    recorded_writes,
    stop_at_publication,
)

EXPECTED = load_expected_sql()
STREAMED_TABLES = {
    "product_replica_stream": ["product_changes"],
    "change_log_archive_stream": ["product_changes"],
    "silver_items_stream": ["raw_items"],
    "replenishment_stream": ["raw_items"],
    "validated_sales_stream": ["raw_orders", "raw_items", "raw_payments"],
    "orphan_reviews_stream": ["raw_reviews", "raw_orders"],
    "order_volume_stream": ["raw_orders"],
    "order_fulfilment_stream": ["raw_orders", "raw_items", "shipments"],
}
OUTPUT_TABLES = {
    "product_replica_stream": "raw/raw_products",
    "replenishment_stream": "gold/replenishment_live",
    "validated_sales_stream": "silver/validated_sales",
    "orphan_reviews_stream": "monitors/orphan_reviews",
    "order_volume_stream": "monitors/order_volume",
}


def _delete_last_commit(lake_dir) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = lake_dir.glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_crash_between_item_table_writes_causes_no_loss_or_duplicates(
    spark, tmp_path, lake_dir
):
    name = "silver_items_stream"
    source = make_source(tmp_path)
    JOBS[name](spark, source, lake_dir)
    add_file(
        source, "raw_items", [make_item_row("o1", "p1"), make_item_row("o1", None)]
    )
    with stop_at_publication(2):
        JOBS[name](spark, source, lake_dir, every="1 second")
    assert not spark.streams.active
    assert_matches_sql(JOBS[name](spark, source, lake_dir), source, EXPECTED[name])


def test_silver_product_view_reflects_replica_updates(spark, tmp_path, lake_dir):
    source = make_source(
        tmp_path, raw_products=[(f"p{n}", None, str(n)) for n in range(5_000)]
    )
    for changes, weights in (
        ([], [1.0]),
        ([make_change_row(1, "UPDATE", "p1", None, "7")], [7.0]),
    ):
        add_file(source, "product_changes", changes)
        product_replica_stream(spark, source, lake_dir, schema="inventory")
        view = spark.table("inventory.silver_products")
        assert_rows(view.where("product_id = 'p1'").select("weight_g"), zip(weights))


def test_batch_is_deduplicated_only_against_archived_changes_with_same_seq(
    spark, tmp_path, lake_dir
):
    source = make_source(tmp_path, product_changes=[make_change_row(1, "INSERT", "p1")])
    change_log_archive_stream(spark, source, lake_dir)
    add_file(
        source, "product_changes", [make_change_row(1, "INSERT", "p1", delivery=2)]
    )
    with recorded_writes() as writes:
        change_log_archive_stream(spark, source, lake_dir)
    ((plan, row_count),) = writes
    assert row_count == 0 and re.search(r"Join \[seq#.*LeftSemi", plan)


def test_catalog_table_can_be_streamed(spark, lake_dir):
    ensure_schema(spark, "landing")
    for count in (1, 2):
        order = (f"o{count}", None, "canceled", "2025-01-01 03:00:00")
        df = literal_rows(spark, [order], schemas.TABLES["raw_orders"])
        df.write.saveAsTable("landing.raw_orders", mode="append")
        windows = order_volume_stream(spark, CatalogSource(spark, "landing"), lake_dir)
        assert_rows(
            windows.select("order_events", "canceled_events"), [(count, count)] * 4
        )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        orphan_reviews_stream(spark, tmp_path)


def test_orphan_is_cleared_permanently_when_its_order_arrives(
    spark, tmp_path, lake_dir
):
    source = make_source(
        tmp_path, raw_reviews=[("r2", "o1"), ("r1", "o1"), (None, "o2")]
    )
    assert_rows(orphan_reviews_stream(spark, source, lake_dir), [("o1", 2, "r1")])
    for table, row in (("raw_orders", ("o1",)), ("raw_reviews", ("r3", "o1"))):
        add_file(source, table, [row])
        assert_rows(orphan_reviews_stream(spark, source, lake_dir), [])
    assert all(spark.conf.get(setting, None) is None for setting in STATE_DEFAULTS)


def test_sale_is_emitted_only_after_all_join_inputs_arrive(spark, tmp_path, lake_dir):
    source = make_source(
        tmp_path,
        raw_items=[make_item_row("o1", "p1")],
        raw_payments=[("o1", "card", "9")],
    )
    assert validated_sales_stream(spark, source, lake_dir).isEmpty()
    add_file(source, "raw_orders", [("o1", "c1", "shipped", "2020-01-01 00:00:00")])
    assert validated_sales_stream(spark, source, lake_dir).count() == 1


@pytest.mark.usefixtures("as_if_large")
def test_order_that_becomes_hot_key_after_stream_start_is_split(spark, tmp_path):
    source = make_source(tmp_path)
    lake_dir = tmp_path / "lake"
    assert validated_sales_stream(spark, source, lake_dir).isEmpty()
    for file_index in range(16):
        items = [
            make_item_row("bulk", "p1", number=f"{file_index}.{n}")
            for n in range(15_000)
        ]
        add_file(source, "raw_items", items)
    add_file(source, "raw_orders", [("bulk", "c1", "shipped", "2024-01-01 00:00:00")])
    add_file(source, "raw_payments", [("bulk", "card", "9")])
    validated_sales_stream(spark, source, lake_dir)
    _delete_last_commit(lake_dir)
    sales = validated_sales_stream(spark, source, lake_dir)
    rows_per_task = [
        row["count"] for row in sales.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 240_000
    assert max(rows_per_task) <= 60_000


def test_running_stream_does_not_modify_session_config(spark, tmp_path, lake_dir):
    orders = FileSource(spark, make_source(tmp_path, raw_orders=[("o1",)])).stream(
        "raw_orders"
    )
    setting = next(iter(STATE_DEFAULTS))
    observed_values = []

    def record_config(batch, _) -> None:
        batch.count()
        observed_values.append(
            [session.conf.get(setting, None) for session in (spark, batch.sparkSession)]
        )

    run_stream(
        Lake(spark, lake_dir), "look", orders.writeStream.foreachBatch(record_config)
    )
    assert observed_values == [[None, STATE_DEFAULTS[setting]]]
