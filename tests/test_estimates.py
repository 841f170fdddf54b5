"""Check sketch-based estimates and samples against exact results."""

import math

from marketlake.plans.analytics.customers import approx_active_buyers
from marketlake.plans.analytics.revenue import approx_best_sellers
from marketlake.plans.ingest.extracts import consistent_order_sample
from marketlake.plans.quality.screens import (
    approx_orphan_screen,
    approx_price_quantiles,
)
from marketlake.plans.quality.values import approx_column_cardinality
from marketlake.sources import Lake
from tests.support import (
    assert_rows,
    query_reference_rows,
    collect_sorted_rows,
    run_sql,
)


def _is_close(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_column_cardinalities(spark, any_source):
    sql = """SELECT table_name, column_name, count(cell), count(DISTINCT cell)
             FROM raw_cells GROUP BY ALL"""
    exact_counts = {row[:2]: row[2:] for row in query_reference_rows(any_source, sql)}
    estimates = collect_sorted_rows(approx_column_cardinality(spark, any_source))
    assert len(estimates) == 33
    for table, column, non_null, estimate in estimates:
        exact_non_null, exact_distinct = exact_counts.get((table, column), (0, 0))
        assert non_null == exact_non_null
        assert _is_close(estimate, exact_distinct) and (estimate == 0) == (
            exact_distinct == 0
        )


def test_price_quantiles(spark, any_source):
    sql = """SELECT coalesce(product_category_name, 'unknown'), list(price)
             FROM finite_sales LEFT JOIN each_product USING (product_id) GROUP BY 1"""
    prices_by_category = dict(query_reference_rows(any_source, sql))
    for category, sales, *quantiles in collect_sorted_rows(
        approx_price_quantiles(spark, any_source)
    ):
        prices = prices_by_category.pop(category)
        assert sales == len(prices) and quantiles == sorted(quantiles)
        for level, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in prices
            assert (
                sum(price < quantile for price in prices) <= (level + 0.005) * sales + 1
            )
            assert (
                sum(price <= quantile for price in prices)
                >= (level - 0.005) * sales - 1
            )
    assert not prices_by_category


def test_best_sellers(spark, any_source):
    counts = dict(
        query_reference_rows(
            any_source, "SELECT product_id, count(*) FROM finite_sales GROUP BY 1"
        )
    )
    exact_total = sum(counts.values())
    for product, estimate, total_sales in collect_sorted_rows(
        approx_best_sellers(spark, any_source)
    ):
        exact_count = counts.pop(product)
        assert total_sales == exact_total
        assert abs(estimate - exact_count) <= 0.001 * exact_total <= exact_count
    assert all(count < 0.002 * exact_total for count in counts.values())


def test_orphan_screen(spark, any_source):
    detected = set(collect_sorted_rows(approx_orphan_screen(spark, any_source)))
    for table in ("raw_items", "raw_payments", "raw_reviews"):
        sql = f"""SELECT '{table}', order_id, count(*)
                  FROM {table} ANTI JOIN raw_orders USING (order_id)
                  WHERE order_id IS NOT NULL GROUP BY order_id"""
        orphans = set(query_reference_rows(any_source, sql))
        assert len(orphans - detected) <= max(2, 0.05 * len(orphans))
        detected -= orphans
    assert not detected


def test_active_buyers(spark, any_source):
    sql = """SELECT DISTINCT purchase_at::DATE AS day, count(*) OVER (PARTITION BY day) AS n,
                    count(DISTINCT customer_id) OVER (PARTITION BY day) AS today,
                    count(DISTINCT customer_id) OVER (ORDER BY day RANGE 29 PRECEDING) AS month
             FROM order_rows WHERE customer_id IS NOT NULL AND purchase_at IS NOT NULL"""
    estimates = collect_sorted_rows(approx_active_buyers(spark, any_source))
    for estimate, exact in zip(
        estimates, query_reference_rows(any_source, sql), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert all(map(_is_close, estimate[2:], exact[2:]))


def test_sample_contains_all_rows_for_ten_percent_of_orders(
    spark, any_source, lake_dir
):
    sample = collect_sorted_rows(consistent_order_sample(spark, any_source, lake_dir))
    sampled_ids = {row[0] for row in sample}
    all_ids = {row[0] for row in query_reference_rows(any_source, "FROM each_order")}
    assert sampled_ids <= all_ids
    assert abs(len(sampled_ids) - len(all_ids) / 10) <= 1.5 * math.sqrt(len(all_ids))
    for position, table in enumerate(
        ("raw_orders", "raw_items", "raw_payments", "raw_reviews"), 1
    ):
        source_rows = run_sql(any_source, f"FROM {table}").to_pylist()
        expected = [
            row.values() for row in source_rows if row["order_id"] in sampled_ids
        ]
        assert_rows(Lake(spark, lake_dir).read(f"extract/{table}"), expected)
        assert sum(row[position] for row in sample) == len(expected)


def test_larger_sample_is_superset_of_smaller_sample(spark, data_dir):
    source = data_dir / "sf0.001"
    small_df, large_df = (
        consistent_order_sample(spark, source, share=fraction)
        for fraction in (0.1, 0.3)
    )
    assert set(collect_sorted_rows(small_df)) < set(collect_sorted_rows(large_df))
