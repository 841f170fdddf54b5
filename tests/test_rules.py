"""Test declarative data quality rules. The failing rows are synthetic."""

import json

import pytest

from marketlake.plans.quality.rules import Rule, RuleSuite, quality_rule_suite
from marketlake.sources import Lake
from tests.support import assert_rows, make_item_row, make_source


def test_invalid_row_is_quarantined_once_with_all_failed_rules(
    spark, tmp_path, lake_dir
):
    invalid_row = make_item_row(None, "p1", "-3")
    quality_rule_suite(
        spark,
        make_source(tmp_path, raw_items=[make_item_row("o1", "p1"), invalid_row]),
        lake_dir,
    )
    quarantine = Lake(spark, lake_dir).read("quarantine/raw_items_rules")
    assert_rows(quarantine, [(*invalid_row, ["order_id_present", "price_positive"])])


def test_configured_suite_passes_at_exact_failure_threshold(spark, tmp_path):
    rules = [
        {
            "name": "known_type",
            "column": "payment_type",
            "expect": "value IN ('card', 'voucher')",
        },
        {"name": "amount", "column": "payment_value", "read_as": "number"},
    ]
    configuration = {"table": "raw_payments", "allowed_share": 0.29, "rules": rules}
    suite = RuleSuite.from_json(json.dumps(configuration))
    payments = (
        [("o", "card", "1")] * 70 + [("o", None, "1")] * 29 + [("o", "card", "inf")]
    )
    assert_rows(
        quality_rule_suite(
            spark, make_source(tmp_path, raw_payments=payments), suite=suite
        ),
        [
            ("known_type", 100, 29, True),
            ("amount", 100, 1, True),
            ("all_rules", 100, 30, False),
        ],
    )


def test_invalid_suite_definition_is_rejected():
    with pytest.raises(ValueError, match="read_as"):
        Rule("price", "price", read_as="money")
    with pytest.raises(ValueError, match="distinct"):
        RuleSuite("raw_items", (Rule("id", "order_id"), Rule("id", "product_id")))
