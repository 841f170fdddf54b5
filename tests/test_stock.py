"""Test inventory turnover and compare the reorder policy replay with a day-by-day simulation."""

import datetime as dt
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest

from marketlake.expected import load_expected_sql
from marketlake.operators.groups import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from marketlake.plans.analytics.stock import inventory_turnover, reorder_policy_replay
from marketlake.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query_reference_rows,
    final_plan,
    make_item_row,
    make_source,
    measure_shuffle_rows,
)


def test_reorder_replay_matches_daily_simulation(spark, any_source):
    sql = "SELECT product_id, purchase_at::DATE - DATE '2000-01-01' FROM timed_sales"
    sales = query_reference_rows(any_source, sql)
    demand = defaultdict(Counter)
    for product, day in sales:
        demand[product][day] += 1
    days = sorted({day for _, day in sales})

    expected = []
    for product, lead_time in query_reference_rows(any_source, "FROM lead_times"):
        if not (daily_demand := demand.get(product)):
            continue
        stock = target = -(
            -daily_demand.total() * (lead_time + 14) // (days[-1] - days[0] + 1)
        )
        arrivals, lost_units, stockout_days = {}, 0, 0
        for day in range(min(daily_demand), max(daily_demand) + 1):
            stock += arrivals.pop(day, 0)
            if day in daily_demand:
                sold_units = arrivals[day + lead_time] = min(stock, daily_demand[day])
                stock -= sold_units
                lost_units += daily_demand[day] - sold_units
                stockout_days += sold_units < daily_demand[day]
        expected.append(
            (
                product,
                lead_time,
                daily_demand.total(),
                target,
                lost_units,
                stockout_days,
            )
        )
    assert_rows(reorder_policy_replay(spark, any_source), expected)


def _check_turnover_and_get_query(spark, source):
    """Check turnover against the reference SQL and return the DataFrame passed to `materialize`."""
    with mock.patch(
        "marketlake.plans.analytics.stock.materialize", wraps=materialize
    ) as materialize_spy:
        turnover = inventory_turnover(spark, source)
    assert_matches_sql(turnover, source, load_expected_sql()["inventory_turnover"])
    return materialize_spy.call_args.args[0]


def test_turnover_shuffles_stock_entries_and_products_once(
    spark, data_dir, as_if_large
):
    plan = final_plan(_check_turnover_and_get_query(spark, data_dir / "sf0.01"))
    assert not re.search(r"hashpartitioning\(product_id#\d+, stock_day", plan)
    assert plan.count("FileScan") == 4
    assert "Broadcast" not in plan


def test_turnover_preaggregates_hot_product_before_shuffle(spark, tmp_path, configure):
    configure({GROUP_LIMIT_SETTING: 500})
    hot_rows = [(n, "hot", dt.date(2024, 1, 1 + n % 20), n) for n in range(10_000)]
    other_rows = [(10_000 + n, f"p{n}", dt.date(2024, 2, 1), n) for n in range(300)]
    totals_df = _check_turnover_and_get_query(
        spark, make_source(tmp_path, stock_levels=hot_rows + other_rows)
    )
    assert max(measure_shuffle_rows(totals_df)) == 20 + 300


@pytest.mark.parametrize("limit", [DEFAULT_GROUP_LIMIT, 3], ids=["ordinary", "crowded"])
def test_turnover_handles_null_duplicate_and_unmatched_rows(
    spark, tmp_path, configure, limit
):
    configure({GROUP_LIMIT_SETTING: limit})
    april = dt.date(2024, 4, 1)
    mid_april = dt.date(2024, 4, 16)
    june = dt.date(2024, 6, 1)
    source = make_source(
        tmp_path,
        stock_levels=[
            *[(2, "p", april, 10)] * 2,
            (1, "p", april, 99),
            (3, "p", april, None),
            (None, "p", april, 99),
            (4, "p", mid_april, -5),
            (None, "p", june, 99),
            (5, "p", None, 99),
            (6, None, april, 99),
            (7, "", june, 4),
            (),
        ],
        raw_products=[
            ("p", "toys"),
            ("p", "tools"),
            ("p", None),
            ("q", "unstocked"),
            (None, "x"),
        ],
        raw_orders=[
            ("o", None, None, "2024-04-30 23:59:59"),
            ("o", None, None, "2024-05-02 00:00:00"),
            ("early", None, None, "2024-01-01 00:00:00"),
        ],
        raw_items=[
            *[make_item_row("o", "p")] * 2,
            make_item_row("o", "q"),
            make_item_row("o", "new"),
            make_item_row("early", "p"),
            (),
        ],
    )
    may = dt.date(2024, 5, 1)
    expected = [
        ("tools", april, 5.0, 2, 0.4),
        ("tools", may, 0.0, 0, None),
        ("tools", june, 0.0, 0, None),
        ("unknown", april, 0.0, 1, None),
        ("unknown", may, 0.0, 0, None),
        ("unknown", june, 4.0, 0, 0.0),
    ]
    assert_rows(inventory_turnover(spark, source), expected)
