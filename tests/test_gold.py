"""Tests for the replenishment rules and for publishing and refreshing the Gold tables."""

import datetime as dt
import itertools
import logging
import math
from unittest import mock

import pytest

from marketlake.expected import load_expected_sql
from marketlake.operators.checks import check_fresh_volume
from marketlake.operators.frames import literal_rows
from marketlake.plans.gold import refresh
from marketlake.plans.gold.daily_run import replenishment_daily_run
from marketlake.plans.gold.over_time import replenishment_backfill
from marketlake.plans.gold.refresh import (
    lake_full_refresh,
    live_lake_names,
    replenishment_incremental,
)
from marketlake.plans.gold.replenishment import (
    GOLD_TABLE,
    STANDARD_POLICY,
    replenishment_gold,
)
from marketlake.plans.ingest.copies import raw_layer_copy
from marketlake.sources import Lake
from marketlake.sources.keyed_tables import KeyedTable
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_change_row,
    final_plan,
    make_item_row,
    make_source,
    recorded_writes,
    stop_at_publication,
    utc,
)


def test_thresholds_are_strict_and_apply_to_rounded_velocity(spark):
    expected = [
        (51, 100.0, 0.51, "URGENTE"),
        (50, 100.0, 0.5, "MONITORIZAR"),
        (5_000_004, 1e7, 0.5, "MONITORIZAR"),
        (5_000_005, 1e7, 0.500001, "URGENTE"),
        (21, 100.0, 0.21, "MONITORIZAR"),
        (20, 100.0, 0.2, "ESTABLE"),
        (41, 640.0, 0.064063, "ESTABLE"),
        (1, math.inf, 0.0, "ESTABLE"),
    ]
    inputs = [row[:2] for row in expected]
    products_df = literal_rows(spark, inputs, "total_sales long, weight_g double")
    assert_rows(STANDARD_POLICY.rate(products_df), expected)


def test_gold_includes_all_sold_product_rows_with_valid_weight(
    spark, tmp_path, lake_dir, caplog
):
    weights = [None, "0", "-1", "NaN", "250 g", "2", "10"]
    source = make_source(
        tmp_path,
        raw_products=[("sold", None, weight) for weight in weights]
        + [("unsold", None, "5")],
        raw_items=[make_item_row("o1", "sold")] * 2
        + [make_item_row(None, "sold"), make_item_row("o2", "sold", "")],
    )
    run_at = utc(2025, 5, 5, 6)
    caplog.set_level(logging.INFO, "marketlake")
    replenishment_gold(spark, source, lake_dir)
    replenishment_gold(spark, source, lake_dir, run_at.replace(tzinfo=None))
    assert_rows(
        Lake(spark, lake_dir).read(GOLD_TABLE),
        [
            ("sold", 2.0, 2, 1.0, "URGENTE", run_at),
            ("sold", 10.0, 2, 0.2, "ESTABLE", run_at),
        ],
    )
    assert "wrote 2 rows" in caplog.text


def _make_sales_source(tmp_path, *product_ids: str):
    return make_source(
        tmp_path,
        raw_products=[(product_id, None, "5") for product_id in product_ids],
        raw_items=[make_item_row("o1", product_id) for product_id in product_ids],
    )


def test_failed_or_interrupted_run_preserves_previous_table(spark, tmp_path, lake_dir):
    def run_daily_job(*product_ids: str):
        source = _make_sales_source(tmp_path, *product_ids)
        report_df = replenishment_daily_run(
            spark, source, lake_dir, row_threshold=1, schema="daily"
        )
        return report_df.where("check_name = 'gold_output'").select(
            "observed", "passed", "published"
        )

    for _ in range(2):
        assert_rows(run_daily_job("a", "b"), [(2, True, True)])
    assert_rows(run_daily_job("c"), [(1, False, False)])
    assert_rows(run_daily_job(), [(None, False, False)])
    with stop_at_publication(1):
        run_daily_job("d", "e")
    assert_rows(Lake(spark, lake_dir).read(GOLD_TABLE).select("product_id"), zip("ab"))
    assert_rows(spark.sql("SELECT product_id FROM daily.replenishment"), zip("ab"))


def test_freshness_check_excludes_rows_from_previous_day(spark):
    timestamps = [utc(2025, 5, 4, 23, 59)] * 3 + [utc(2025, 5, 5)]
    df = literal_rows(spark, zip(timestamps), "at timestamp")
    result = check_fresh_volume("gold", df, "at", utc(2025, 5, 5, 6), more_than=1)
    assert (result.observed, result.passed) == (1, False)


@pytest.fixture
def changing(tmp_path):
    """Return a CDC source: an item moves from "left" to "joined", "gone" is deleted, "still" is unchanged."""
    product_ids = ["left", "joined", "gone", "still"]
    return make_source(
        tmp_path,
        raw_products=[
            (product_id, None, "4") for product_id in [*product_ids, "joined"]
        ],
        raw_items=[
            make_item_row(f"o-{product_id}", product_id) for product_id in product_ids
        ],
        product_changes=[make_change_row(1, "DELETE", "gone")],
        item_changes=[make_change_row(2, "UPDATE", *make_item_row("o-left", "joined"))],
    )


EXPECTED_AFTER_CHANGES = [
    ("joined", 4.0, 2, 0.5, "MONITORIZAR"),
    ("joined", 4.0, 2, 0.5, "MONITORIZAR"),
    ("still", 4.0, 1, 0.25, "MONITORIZAR"),
]


@pytest.mark.parametrize("stop", [2, 3])
def test_full_refresh_can_be_restarted(spark, changing, lake_dir, stop):
    with stop_at_publication(stop):
        lake_full_refresh(spark, changing, lake_dir)
    assert_rows(lake_full_refresh(spark, changing, lake_dir), [("MONITORIZAR", 3, 5)])
    gold_df = Lake(spark, lake_dir).read(GOLD_TABLE)
    assert_rows(gold_df.drop("processing_timestamp"), EXPECTED_AFTER_CHANGES)
    assert (
        spark.table("silver.silver_sales").where("product_id = 'joined'").count() == 2
    )


def test_full_refresh_from_empty_source_preserves_gold(
    spark, changing, tmp_path, lake_dir
):
    lake_full_refresh(spark, changing, lake_dir)
    assert lake_full_refresh(spark, make_source(tmp_path), lake_dir).isEmpty()
    assert Lake(spark, lake_dir).read(GOLD_TABLE).count() == 3


@pytest.mark.parametrize("stop", [3, 4, 6, 8, 9, 11])
def test_incremental_update_can_be_restarted(spark, changing, lake_dir, stop):
    with stop_at_publication(stop):
        replenishment_incremental(spark, changing, lake_dir)
    assert_rows(
        replenishment_incremental(spark, changing, lake_dir), EXPECTED_AFTER_CHANGES
    )


def test_duplicate_and_stale_changes_are_ignored(spark, changing, tmp_path, lake_dir):
    stale_source = make_source(
        tmp_path,
        product_changes=[make_change_row(0, "INSERT", "gone", None, "1", delivery=8)],
        item_changes=[
            make_change_row(1, "UPDATE", *make_item_row("o-left", "still"), delivery=9)
        ],
    )
    for source in (changing, changing, stale_source):
        assert_rows(
            replenishment_incremental(spark, source, lake_dir), EXPECTED_AFTER_CHANGES
        )


def test_backfill_overwrites_only_requested_month_partitions(spark, tmp_path, lake_dir):
    def make_monthly_source(*months: int):
        return make_source(
            tmp_path,
            raw_products=[("p", None, "5")],
            raw_orders=[
                (f"o{m}", None, None, f"2025-{m:02d}-01 00:00:00") for m in months
            ],
            raw_items=[make_item_row(f"o{month}", "p") for month in months],
        )

    def select_monthly_totals(df):
        return df.selectExpr("month(month_start)", "total_sales")

    history_df = replenishment_backfill(spark, make_monthly_source(1, 4), lake_dir)
    assert_rows(select_monthly_totals(history_df), [(1, 1), (2, 1), (3, 1), (4, 2)])
    assert len({path.split("/")[-2] for path in history_df.inputFiles()}) == 4
    date_range = dt.date(2025, 2, 14), dt.date(2025, 3, 1)
    history_df = replenishment_backfill(
        spark, make_monthly_source(3, 3, 3, 4), lake_dir, *date_range
    )
    assert_rows(select_monthly_totals(history_df), [(1, 1), (3, 3), (4, 2)])


def test_previously_registered_gold_table_reflects_full_refresh(
    spark, changing, lake_dir
):
    replenishment_gold(spark, changing, lake_dir, schema="buyers")
    lake_full_refresh(spark, changing, lake_dir)
    for name in ("buyers.replenishment", "gold.replenishment"):
        assert_rows(
            spark.table(name).drop("processing_timestamp"), EXPECTED_AFTER_CHANGES
        )


def _make_many_products_source(tmp_path):
    product_ids = [f"p{i}" for i in range(5_000)]
    return make_source(
        tmp_path,
        raw_products=[(product_id, None, "4") for product_id in product_ids],
        raw_items=[
            make_item_row(f"o-{product_id}", product_id) for product_id in product_ids
        ],
    )


def _make_item_update_source(tmp_path, seq: int, product_id: str):
    return make_source(
        tmp_path,
        item_changes=[
            make_change_row(seq, "UPDATE", *make_item_row("o-p1", product_id))
        ],
    )


def test_single_change_scans_items_once_and_writes_few_rows(
    spark, tmp_path, lake_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    replenishment_incremental(spark, _make_many_products_source(tmp_path), lake_dir)
    (items_dir,) = (
        Lake(spark, lake_dir).raw("raw_items").version().parts["rows"].folders
    )
    with recorded_writes() as writes:
        status_df = replenishment_incremental(
            spark, _make_item_update_source(tmp_path, 1, "p2"), lake_dir
        )
    assert sum(plan.count(items_dir) for plan, _ in writes) == 1
    assert max(row_count for _, row_count in writes) <= 3
    assert_rows(status_df.groupBy("total_sales").count(), [(1, 4_998), (2, 1)])


def test_interrupted_update_recovers_on_next_batch(spark, tmp_path, lake_dir):
    replenishment_incremental(spark, _make_many_products_source(tmp_path), lake_dir)
    with stop_at_publication(3):
        replenishment_incremental(
            spark, _make_item_update_source(tmp_path, 1, "p2"), lake_dir
        )
    status_df = replenishment_incremental(
        spark, _make_item_update_source(tmp_path, 2, "p3"), lake_dir
    )
    affected_df = status_df.where("product_id IN ('p1', 'p2', 'p3')")
    assert_rows(affected_df.select("product_id", "total_sales"), [("p2", 1), ("p3", 2)])


def test_update_detects_raw_overwrite_by_another_job(
    spark, changing, tmp_path, lake_dir
):
    replenishment_incremental(spark, changing, lake_dir)
    raw_layer_copy(
        spark,
        _make_sales_source(tmp_path, "new"),
        lake_dir,
        ["raw_items", "raw_products"],
    )
    status_df = replenishment_incremental(spark, make_source(tmp_path), lake_dir)
    assert_rows(status_df, [("new", 5.0, 1, 0.2, "ESTABLE")])


def test_out_of_order_batches_of_messy_changes_match_full_rebuild(
    spark, tmp_path, lake_dir
):
    tables = make_messy_tables(4, non_finite=True)
    change_feeds = {
        name: tables.pop(name) for name in ("product_changes", "item_changes")
    }
    # The first batch is compacted immediately; later batches accumulate as pending changes.
    for batch_index, compaction_threshold in enumerate([0, math.inf, math.inf]):
        batch = {
            name: changes[batch_index::3] + changes[:2]
            for name, changes in change_feeds.items()
        }
        with mock.patch.object(KeyedTable, "max_pending_share", compaction_threshold):
            source = make_source(tmp_path, **tables, **batch)
            status_df = replenishment_incremental(spark, source, lake_dir)
    full_source = make_source(tmp_path, **tables, **change_feeds)
    assert_matches_sql(
        status_df, full_source, load_expected_sql()["replenishment_incremental"]
    )


def test_reading_live_tables_does_not_repeat_merge(spark, tmp_path):
    source = make_source(
        tmp_path,
        raw_items=[make_item_row(f"order {n}", "p") for n in range(20_000)],
        item_changes=[make_change_row(1, "DELETE", *make_item_row("order 7", "p"))],
    )
    counts = live_lake_names(spark, source, prefix="merged_once_").collect()
    assert ("merged", "silver_sales", 19_999) in counts
    assert "Join" not in final_plan(spark.table("merged_once_silver.silver_sales"))


def test_live_tables_are_counted_once_per_stored_version(spark, changing):
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as mock_count:
        counts_df = live_lake_names(spark, changing, prefix="counted_once_")
    assert_matches_sql(counts_df, changing, load_expected_sql()["live_lake_names"])
    # Each of the four tables has two versions across the three stages.
    assert mock_count.call_count == 8


def test_live_tables_are_recounted_after_concurrent_write(
    spark, changing, tmp_path, lake_dir
):
    original_build = refresh.replenishment
    call_counter = itertools.count(1)

    def build_with_concurrent_write(*args):
        if next(call_counter) == 2:
            raw_layer_copy(spark, make_source(tmp_path), lake_dir, ["raw_items"])
        return original_build(*args)

    with mock.patch.object(refresh, "replenishment", build_with_concurrent_write):
        counts_df = live_lake_names(spark, changing, lake_dir, prefix="overtaken_")
    expected_empty = [("rebuilt", "raw_items", 0), ("rebuilt", "silver_sales", 0)]
    assert_rows(counts_df.where("row_count = 0"), expected_empty)


def test_live_table_counts_with_null_keys_and_duplicates_are_stable_on_rerun(
    spark, tmp_path, lake_dir
):
    source = make_source(
        tmp_path,
        raw_products=[
            ("p", None, "5"),
            ("p", None, "5"),
            (None, None, "5"),
            ("", None, "5"),
            (),
        ],
        raw_items=[
            make_item_row("o", "p"),
            make_item_row("o", "p"),
            make_item_row(None, "p"),
            make_item_row("", "", price=None),
            (),
        ],
        item_changes=[make_change_row(1, "UPDATE", *make_item_row("o", ""))],
    )
    expected = {
        "raw_products": (5, 5, 5),
        "raw_items": (5, 4, 4),
        "silver_sales": (2, 1, 1),
        "gold": (2, 2, 1),
    }
    stages = ("loaded", "merged", "rebuilt")
    expected_rows = [
        (stage, name, n)
        for name in expected
        for stage, n in zip(stages, expected[name])
    ]
    for _ in range(2):
        assert_rows(
            live_lake_names(spark, source, lake_dir, prefix="odd_"), expected_rows
        )
