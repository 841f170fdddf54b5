"""Daily Gold build with data quality checks on its inputs and output."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.checks import CheckResult, check_fresh_volume
from marketlake.operators.frames import literal_rows, total
from marketlake.plans.gold.replenishment import (
    DEFAULT_RUN_AT,
    GOLD_SCHEMA,
    GOLD_TABLE,
    GOLD_VIEW,
    PROCESSING_TIMESTAMP_COLUMN,
    STANDARD_POLICY,
    ReorderPolicy,
    select_gold_columns,
    classify_inventory,
    count_sales_per_product,
)
from marketlake.plans.silver.views import SILVER_PRODUCTS, SILVER_SALES
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

# The daily table must exceed this row count to be considered complete.
GOLD_ROW_THRESHOLD = 28_000

_OUTPUT_CHECK = "gold_output"
_REPORT_SCHEMA = "check_name string, observed bigint, threshold bigint, passed boolean, published boolean"


def replenishment_daily_run(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    row_threshold: int = GOLD_ROW_THRESHOLD,
    policy: ReorderPolicy = STANDARD_POLICY,
    schema: str = GOLD_SCHEMA,
) -> DataFrame:
    """Publish a new ``gold/replenishment`` only if all checks pass, and return the check results.

    Both Silver inputs must be non-empty, and the staged table must have more than ``row_threshold``
    rows timestamped on the run date. Otherwise the previous version stays published. The timestamp
    and the freshness check both use ``run_at``, so a run that crosses midnight does not fail.
    """
    tables = open_source(spark, source)
    gold = Lake(spark, target).stored(GOLD_TABLE)
    products = SILVER_PRODUCTS.read(tables)
    sales = SILVER_SALES.read(tables)
    # Reuse the per-product totals for the check and the build, so order lines are read only once.
    product_row_count, sales_totals = run_concurrently(
        spark, products.count, lambda: materialize(count_sales_per_product(sales))
    )
    input_checks = [
        CheckResult(SILVER_PRODUCTS.name, product_row_count),
        CheckResult(
            SILVER_SALES.name, sales_totals.agg(total("total_sales")).first()[0]
        ),
    ]
    output_check = CheckResult(_OUTPUT_CHECK, None, row_threshold)
    if all(check.passed for check in input_checks):
        staged = gold.stage(
            select_gold_columns(
                classify_inventory(products, sales_totals, policy), run_at
            )
        )
        output_check = check_fresh_volume(
            _OUTPUT_CHECK,
            gold.scan(staged),
            PROCESSING_TIMESTAMP_COLUMN,
            run_at,
            row_threshold,
        )
        if output_check.passed:
            gold.publish(staged)
            gold.name_as(schema, GOLD_VIEW)
    checks = [*input_checks, output_check]
    log.info(
        "%s %s: %s",
        gold.location,
        "published" if output_check.passed else "unchanged",
        checks,
    )
    report = [
        (c.name, c.observed, c.threshold, c.passed, output_check.passed) for c in checks
    ]
    return literal_rows(spark, report, _REPORT_SCHEMA)
