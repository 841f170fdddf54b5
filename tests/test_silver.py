"""Test view publishing, quarantine and labels. The unparseable values are synthetic."""

import math

import pyarrow as pa
import pytest

from marketlake.plans.housekeeping import label_view
from marketlake.plans.ingest.copies import domain_onboarding, raw_layer_copy
from marketlake.plans.ingest.replicas import item_replica_merge
from marketlake.plans.silver import publish, sales, summaries
from marketlake.plans.silver.domains import data_product_catalog
from marketlake.plans.silver.quarantine import RejectedRowsError
from marketlake.sources import CatalogSource, FileSource, Lake
from marketlake.sources.catalog import Labels, ensure_schema, publish_view
from tests.support import (
    add_file,
    assert_rows,
    make_change_row,
    make_item_row,
    make_source,
    recorded_writes,
    collect_sorted_rows,
    stop_at_publication,
)

NOON = "2024-01-01 12:00:00"


def test_view_is_not_materialized(spark, tmp_path):
    source = make_source(tmp_path, raw_payments=[("o1", "card", "1.5")])
    publish.silver_payments(spark, source)
    add_file(source, "raw_payments", [("o2", None, "1,5")])
    assert_rows(
        spark.table("silver.silver_payments"), [("o1", "card", 1.5), ("o2", None, None)]
    )


def test_orc_and_catalog_sources_are_supported(spark, tmp_path):
    schema = "order_id int, payment_type string, payment_value string, undeclared int"
    numeric_ids = spark.createDataFrame([(7, "card", "2", 0)], schema)
    ensure_schema(spark, "warehouse")
    numeric_ids.write.saveAsTable("warehouse.raw_payments")
    catalog = CatalogSource(spark, "warehouse")
    catalog.table("raw_payments").write.orc(str(tmp_path / "raw_payments.orc"))
    for source in (catalog, FileSource(spark, tmp_path, "orc")):
        assert_rows(publish.silver_payments(spark, source), [("7", "card", 2.0)])


def test_raw_copy_is_exact_and_idempotent_after_interruption(spark, tmp_path, lake_dir):
    payments = [("o1", "", " 1.5 "), ("o1", "", " 1.5 "), (None, None, "📦")]
    source = make_source(tmp_path, raw_payments=payments)
    with stop_at_publication(2):
        raw_layer_copy(spark, source, lake_dir)
    for _ in range(2):
        raw_layer_copy(spark, source, lake_dir)
    lake = Lake(spark, lake_dir)
    assert_rows(lake.table("raw_payments"), payments)
    assert_rows(
        publish.silver_payments(spark, lake).select("amount"), zip([1.5, 1.5, None])
    )


def test_order_line_appears_once_per_payment(spark, tmp_path):
    source = make_source(
        tmp_path,
        raw_orders=[("o1", "c1", "delivered", NOON)],
        raw_items=[make_item_row("o1", "p1", "10"), make_item_row("o1", "p2", "20")],
        raw_payments=[("o1", "card", "25"), ("o1", "voucher", "7")],
    )
    assert sales.validated_sales(spark, source).count() == 4
    assert_rows(sales.validated_sales_summary(spark, source), [(4, 60.0, 0)])


def test_only_rows_that_would_be_sales_are_rejected(spark, tmp_path, lake_dir):
    statuses = {
        "kept": "Canceled",
        "canceled": "canceled",
        "unknown": None,
        "unpaid": "shipped",
    }
    source = make_source(
        tmp_path,
        raw_orders=[(order, None, status, NOON) for order, status in statuses.items()],
        raw_items=[make_item_row("kept", "p1"), make_item_row("kept", "p2", "")]
        + [
            make_item_row(order, "p1", "n/a")
            for order in ("canceled", "unknown", "unpaid")
        ],
        raw_payments=[
            (order, "card", None) for order in ("kept", "canceled", "unknown")
        ],
    )
    valid_df = sales.validated_sales(spark, source, lake_dir, strict=True)
    assert_rows(valid_df.select("order_id", "product_id"), [("kept", "p1")])

    add_file(source, "raw_items", [make_item_row("kept", "p3", "n/a")])
    assert sales.validated_sales(spark, source, lake_dir).count() == 1
    quarantine = Lake(spark, lake_dir).read("quarantine/validated_sales")
    assert_rows(quarantine.select("price", "unreadable_columns"), [("n/a", ["price"])])
    with pytest.raises(RejectedRowsError):
        sales.validated_sales(spark, source, lake_dir, strict=True)


@pytest.mark.parametrize(
    ("job", "table", "row", "unreadable"),
    [
        (
            publish.typed_reviews,
            "raw_reviews",
            ("r", "o", "4.6", "", "", NOON),
            ["review_score"],
        ),
        (
            publish.typed_geolocation,
            "raw_geolocation",
            ("z", "", "NaN", "", "XA"),
            ["lat", "lng"],
        ),
    ],
)
def test_strict_mode_fails_before_publishing(
    spark, tmp_path, lake_dir, job, table, row, unreadable
):
    source = make_source(tmp_path, **{table: [row, ()]})
    name = job.__name__
    with pytest.raises(RejectedRowsError):
        job(spark, source, lake_dir, schema="marketing", strict=True)
    assert not spark.catalog.tableExists(f"marketing.{name}")
    assert_rows(Lake(spark, lake_dir).read(f"quarantine/{name}"), [(*row, unreadable)])
    job(spark, source, lake_dir, schema="marketing")
    assert spark.table(f"marketing.{name}").count() == 1


def test_nan_price_propagates_to_summaries(spark, tmp_path):
    source = make_source(
        tmp_path,
        raw_items=[make_item_row("o1", "p1", "5"), make_item_row("o1", "p1", "NaN")],
    )
    assert_rows(summaries.price_stats(spark, source), [(math.nan,) * 3])
    assert_rows(
        summaries.clean_items_summary(spark, source), [(2, math.nan, math.nan, 0)]
    )


@pytest.mark.parametrize(
    ("source", "owner"), [("sqlite", "logistica"), ("mysql", "Logistica")]
)
def test_invalid_label_values_are_rejected(source, owner):
    with pytest.raises(ValueError, match="must be one of"):
        Labels(source, owner)


def test_data_products_are_listed_from_catalog(spark, tmp_path):
    for name in ("carriers", "unlabelled"):
        publish_view(spark, "products", name, "SELECT 1 AS id")
    labelled = label_view(spark, "carriers", "postgres", "logistica", schema="products")
    assert_rows(labelled, [("carriers", "postgres", "logistica")])
    for _ in range(2):
        assert_rows(
            data_product_catalog(spark, make_source(tmp_path), schema="products"),
            [
                ("carriers", "postgres", "logistica", 1),
                ("silver_customers", "postgres", "logistica", 0),
                ("silver_orders", "spanner", "operaciones", 0),
                ("silver_products", "mysql", "equipo_inventario", 0),
            ],
        )


def test_lake_view_reflects_copies_and_merges(spark, tmp_path, lake_dir):
    source = make_source(tmp_path, raw_items=[make_item_row("o1", "p1")])
    raw_layer_copy(spark, source, lake_dir, ["raw_items"])
    publish.silver_order_items(spark, Lake(spark, lake_dir), schema="once")
    add_file(source, "raw_items", [make_item_row("o2", "p1")])
    raw_layer_copy(spark, source, lake_dir, ["raw_items"])
    assert spark.table("once.silver_order_items").count() == 2
    add_file(source, "item_changes", [make_change_row(1, "DELETE", "o1", "1")])
    item_replica_merge(spark, source, lake_dir)
    assert_rows(spark.table("once.silver_order_items").select("order_id"), [("o2",)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_view_has_declared_columns_regardless_of_file_schema(
    spark, tmp_path, file_format
):
    folder = tmp_path / "landing, 100%" / f"raw_items.{file_format}"
    folder.mkdir(parents=True)
    source = FileSource(spark, folder.parent, file_format)
    assert publish.typed_items(spark, source).isEmpty()
    mismatched_table = pa.table({"order_id": ["o1"], "price": ["2"], "undeclared": [0]})
    spark.createDataFrame(mismatched_table).write.save(
        str(folder), file_format, "append"
    )
    for df in (spark.table("silver.typed_items"), source.table("raw_items")):
        assert_rows(df.select("order_id", "seller_id"), [("o1", None)])


def test_quarantine_joins_only_orders_with_unparseable_rows(spark, tmp_path):
    orders = [f"o{number}" for number in range(50)]
    source = make_source(
        tmp_path,
        raw_orders=[(order, None, "shipped", NOON) for order in orders],
        raw_items=[make_item_row(order, "p1") for order in orders],
        raw_payments=[
            (order, "card", "n/a" if order == "o7" else "1") for order in orders
        ],
    )
    with recorded_writes() as writes:
        assert_rows(sales.rejected_sales(spark, source).select("order_id"), [("o7",)])
    assert [row_count for _, row_count in writes] == [1]


@pytest.mark.parametrize(
    ("prices", "mean", "revenue"),
    [
        (["0.01", "0.06"], 0.04, 0.07),
        (["-0.01", "-0.06"], -0.04, -0.07),
        (["1e15", "1.005", "-1e15"], 0.34, 1.01),
        (["9e19", "9e19"], 9e19, 1.8e20),
        (["1", "inf"], math.inf, math.inf),
    ],
)
def test_half_cents_round_away_from_zero(spark, tmp_path, prices, mean, revenue):
    source = make_source(tmp_path)
    for price in prices:
        add_file(source, "raw_items", [make_item_row("o1", "p1", price)])
    assert_rows(
        summaries.clean_items_summary(spark, source), [(len(prices), mean, revenue, 0)]
    )


def test_undeclared_table_is_onboarded_unchanged(spark, tmp_path, lake_dir):
    ledger = spark.sql(
        "SELECT * FROM VALUES (1, '', double('NaN'), TIMESTAMP_NTZ '2024-01-01 00:00:00'), "
        "(1, NULL, NULL, NULL) AS t(write, `a.b c`, amount, at)"
    )
    ledger.write.parquet(str(tmp_path / "ledger.parquet"))
    columns = zip(ledger.columns, range(1, 5), ["int", "string", "double", "timestamp"])
    expected = [
        ("ledger", *column, 2, int(column[1] > 1), "tax", "raw") for column in columns
    ]
    for _ in range(2):
        assert_rows(
            domain_onboarding(spark, tmp_path, lake_dir, "tax", ["ledger"]), expected
        )
    assert spark.table("tax_raw.ledger").dtypes == ledger.dtypes
    assert_rows(spark.table("tax_raw.ledger"), collect_sorted_rows(ledger))
