"""Key integrity checks. No source enforces key constraints, and none can do so across domains."""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from marketlake.operators.checks import check_foreign_key
from marketlake.operators.frames import all_not_null, summary_rows, total, union_all
from marketlake.operators.joins import not_in_rows, find_orphan_rows, skew_join
from marketlake.operators.profiling import key_counts, key_uniqueness
from marketlake.plans.silver.views import SILVER_ORDERS, SILVER_REVIEWS, TYPED_ITEMS
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import run_concurrently

# Rule name and result values reported by the referential integrity check.
INTEGRITY_RULE = "expect_foreign_key_to_exist_across_domains"
SUCCESS, FAILED = "SUCCESS", "FAILED"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``child.column`` exists in ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("raw_items", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_payments", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_reviews", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_items", "product_id", "raw_products", "product_id"),
    ForeignKey("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ForeignKey(
        "raw_products",
        "product_category_name",
        "category_names",
        "product_category_name",
    ),
    ForeignKey(
        "raw_customers", "customer_zip_code_prefix", "raw_geolocation", "zip_code"
    ),
)

NATURAL_KEYS = {
    "raw_orders": ("order_id",),
    "raw_items": ("order_id", "order_item_id"),
    "raw_products": ("product_id",),
    "raw_customers": ("customer_id",),
    "raw_reviews": ("review_id",),
}


def orphan_reviews(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return reviews with no matching order in the transactional domain."""
    tables = open_source(spark, source)
    reviews = SILVER_REVIEWS.read(tables).select("review_id", "order_id")
    return find_orphan_rows(reviews, SILVER_ORDERS.read(tables), "order_id")


def review_order_integrity_check(
    spark: SparkSession, source: SourceLike, examples: int = 5
) -> DataFrame:
    """Check that every review's order exists, and report the orphan count with examples.

    Reviews and orders are stored in different databases, so no constraint can enforce this.
    ``result`` is ``SUCCESS`` or ``FAILED``; examples are formatted as ``<review id>|<order id>``.
    """
    tables = open_source(spark, source)
    example_expr = concat_ws("|", "review_id", "order_id")
    orphan_summary = check_foreign_key(
        SILVER_REVIEWS.read(tables),
        SILVER_ORDERS.read(tables),
        "order_id",
        example_expr,
        examples,
    )
    result = when(col("orphan_count") == 0, SUCCESS).otherwise(FAILED)
    return orphan_summary.select(
        lit(INTEGRITY_RULE).alias("rule_name"), result.alias("result"), "*"
    )


def orphan_order_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return typed order lines whose order id is ``NOT IN`` orders, using SQL null semantics."""
    tables = open_source(spark, source)
    return not_in_rows(TYPED_ITEMS.read(tables), SILVER_ORDERS.read(tables), "order_id")


def orphan_order_key_count(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows and distinct order ids in ``orphan_order_lines``.

    Under ``NOT IN`` semantics, a single order with a null id makes both counts 0, so the number of
    null parent keys is also reported.
    """
    tables = open_source(spark, source)
    counts = key_counts(
        {
            name: tables.table(name).select("order_id")
            for name in ("raw_items", "raw_orders")
        }
    )
    is_unmatched = all_not_null("key") & (col("raw_orders") == 0)
    totals = counts.agg(
        total("raw_items").alias("lines"),
        total("raw_orders").alias("orders"),
        total("raw_items", is_unmatched).alias("unmatched_lines"),
        count_if(is_unmatched).alias("unmatched_ids"),
        total("raw_orders", col("key").isNull()).alias("null_parent_keys"),
    )
    has_null_parent_key = col("null_parent_keys") > 0
    orphan_count = when(col("orders") == 0, col("lines")).otherwise(
        col("unmatched_lines")
    )
    return totals.select(
        when(has_null_parent_key, 0).otherwise(orphan_count).alias("orphan_rows"),
        when(has_null_parent_key, 0)
        .otherwise(col("unmatched_ids"))
        .alias("orphan_order_ids"),
        "null_parent_keys",
    )


def foreign_key_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null and orphaned values for each foreign key.

    ``passed`` is true if the key has no orphans; nulls are counted but allowed.
    """
    return audit_foreign_keys(open_source(spark, source), FOREIGN_KEYS)


def audit_foreign_keys(source: Source, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Build the ``foreign_key_audit`` report for the given foreign keys."""
    audits = union_all(
        summary_rows(
            counts,
            (
                _build_orphan_aggregates(count_col, fk)
                for count_col, fk in children.items()
            ),
        )
        for counts, children in _count_keys_by_parent(source, foreign_keys)
    )
    return audits.withColumn("passed", col("orphan_rows") == 0)


def _count_keys_by_parent(
    source: Source, foreign_keys: Sequence[ForeignKey]
) -> Iterator[tuple[DataFrame, dict[str, ForeignKey]]]:
    """Yield ``key_counts`` per parent column, with a map of child count columns to foreign keys.

    Grouping lets foreign keys with the same parent share one parent scan and one shuffle.
    """
    by_parent = defaultdict(dict)
    for i, fk in enumerate(foreign_keys):
        by_parent[fk.parent, fk.parent_column][f"child_{i}"] = fk
    for (parent, column), children in by_parent.items():
        child_keys = {
            count_col: source.table(fk.child).select(fk.column)
            for count_col, fk in children.items()
        }
        yield key_counts(
            {"parent": source.table(parent).select(column), **child_keys}
        ), children


def _build_orphan_aggregates(count_col: str, fk: ForeignKey) -> dict[str, Column | str]:
    is_orphan = all_not_null("key") & (col("parent") == 0) & (col(count_col) > 0)
    return {
        "child_table": fk.child,
        "child_column": fk.column,
        "parent_table": fk.parent,
        "child_rows": total(count_col),
        "null_keys": total(count_col, col("key").isNull()),
        "orphan_rows": total(count_col, is_orphan),
        "orphan_keys": count_if(is_orphan),
    }


def repairable_orphans(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orphaned values that match a parent key after normalization.

    Matching ignores case, surrounding spaces and leading zeros. Each value has its ``child_rows``
    count, the number of matching parent keys (``candidates``) and the smallest of those keys
    (``suggested_value``).
    """
    tables = open_source(spark, source)
    normalized_key = regexp_replace(lower(trim("key")), "^0+", "")
    reports = []
    for counts, children in _count_keys_by_parent(tables, FOREIGN_KEYS):
        keys = counts.withColumn("loose", normalized_key).where(col("loose") != "")
        parent_candidates = (
            keys.where(col("parent") > 0)
            .groupBy("loose")
            .agg(count("*").alias("candidates"), F.min("key").alias("suggested_value"))
        )
        child_structs = [
            struct(
                lit(fk.child).alias("child_table"),
                lit(fk.column).alias("child_column"),
                col("key").alias("orphan_value"),
                col(count_col).alias("child_rows"),
            )
            for count_col, fk in children.items()
        ]
        matched = skew_join(keys.where(col("parent") == 0), parent_candidates, "loose")
        orphan_fields = inline(array(*child_structs))
        reports.append(matched.select(orphan_fields, "candidates", "suggested_value"))
    return union_all(reports).where(col("child_rows") > 0)


def key_uniqueness_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null, duplicate and conflicting natural keys in each table.

    A key is conflicting if its rows differ. Any duplicate causes fan-out in a join on that key.
    """
    tables = open_source(spark, source)

    def audit_table(name: str, keys: Sequence[str]) -> DataFrame:
        return key_uniqueness(tables.table(name), keys).select(
            lit(name).alias("table_name"), "*"
        )

    audits = (
        functools.partial(audit_table, name, keys)
        for name, keys in NATURAL_KEYS.items()
    )
    return union_all(run_concurrently(spark, *audits))
