"""Tests that the key uniqueness audit gives exact counts while comparing only duplicate keys."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from marketlake.operators import bloom
from marketlake.operators.profiling import key_uniqueness
from marketlake.plans.quality.keys import key_uniqueness_audit
from tests.support import assert_rows, make_item_row, make_source, measure_shuffle_rows


def test_avoids_full_row_shuffle_for_unique_and_null_keys(spark):
    key_expr = "CASE WHEN id < 20 THEN id div 2 WHEN id < 15000 THEN id END AS key"
    df = spark.range(20_000, numPartitions=4).selectExpr(
        key_expr, "md5(string(id)) AS text"
    )
    counts_df = key_uniqueness(df, ["key"])
    assert 0 < sum(measure_shuffle_rows(counts_df)) < 200
    assert_rows(counts_df, [(20_000, 5_000, 14_990, 10, 10, 2)])


@pytest.mark.parametrize(
    "hashes", [xxhash64, lambda *_: lit(0)], ids=["spread", "colliding"]
)
def test_nulls_blanks_and_duplicates_are_counted_by_value(spark, tmp_path, hashes):
    source = make_source(
        tmp_path,
        raw_orders=[("copied", "c")] * 3
        + [("moved", "x", None), ("moved", None, "x"), ("one",)],
        raw_items=[
            make_item_row("o", "p", number=number)
            for number in ("1", "1", "01", "", None, None)
        ],
        raw_products=[
            ("", None),
            ("", ""),
            ("p",),
            ("P",),
            ("p ",),
            (None, "toys"),
            (),
        ],
        raw_customers=[(), (), (None, "person")],
    )
    with mock.patch.object(F, "xxhash64", hashes):
        audit_df = key_uniqueness_audit(spark, source)
    expected = [
        ("raw_orders", 6, 0, 3, 2, 1, 3),
        ("raw_items", 6, 2, 3, 1, 0, 2),
        ("raw_products", 7, 2, 4, 1, 1, 2),
        ("raw_customers", 3, 3, 0, 0, 0, 0),
        ("raw_reviews", 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(audit_df, expected)


def test_counts_all_duplicates_when_bloom_filter_is_saturated(spark):
    df = spark.range(6_000).selectExpr("id % 4000 AS key", "id < 5000 AS value")
    with (
        mock.patch.object(bloom, "_MAX_BROADCAST_WORDS", 5),
        mock.patch.object(F, "broadcast", side_effect=broadcast) as mock_broadcast,
    ):
        assert_rows(key_uniqueness(df, ["key"]), [(6_000, 0, 4_000, 2_000, 1_000, 2)])
    assert [call.args[0].count() for call in mock_broadcast.call_args_list] == [5]
