"""Declarative data quality rules for validating a table and quarantining failing rows."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from marketlake.functions import casts
from marketlake.operators.frames import summary_rows
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.sources.tables import Table

ALL_RULES = "all_rules"

_PARSERS = {
    "text": col,
    "number": casts.finite_number,
    "integer": casts.integer,
    "time": casts.timestamp,
}


@dataclass(frozen=True)
class Rule:
    """A check that ``column``, parsed as ``read_as``, satisfies the SQL predicate ``expect``.

    ``read_as`` is text, number, integer or time. The predicate refers to the parsed column as
    ``value``. Unparseable values become null, and a predicate that evaluates to null fails.
    """

    name: str
    column: str
    read_as: str = "text"
    expect: str = "value IS NOT NULL"

    def __post_init__(self) -> None:
        if self.read_as not in _PARSERS:
            raise ValueError(f"{self.name}: read_as must be one of {sorted(_PARSERS)}")


@dataclass(frozen=True)
class RuleSuite:
    """Rules for one table. A rule passes if its failure rate is at most ``allowed_share``."""

    table: str
    rules: tuple[Rule, ...]
    allowed_share: float = 0.01

    def __post_init__(self) -> None:
        names = [ALL_RULES, *(rule.name for rule in self.rules)]
        if not self.rules or len(set(names)) < len(names):
            raise ValueError(
                f"a suite needs rules with distinct names other than {ALL_RULES}"
            )

    @classmethod
    def from_json(cls, text: str) -> "RuleSuite":
        """Parse a suite from JSON whose keys match the ``RuleSuite`` and nested ``Rule`` fields."""
        fields = json.loads(text)
        return cls(
            **{**fields, "rules": tuple(Rule(**rule) for rule in fields["rules"])}
        )


ORDER_LINE_SUITE = RuleSuite(
    "raw_items",
    (
        Rule("order_id_present", "order_id"),
        Rule("product_id_present", "product_id"),
        Rule("price_positive", "price", "number", "value > 0"),
        Rule("freight_not_negative", "freight_value", "number", "value >= 0"),
        Rule("ship_by_readable", "shipping_limit_date", "time"),
    ),
)


def find_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each failing row once, with the names of all violated rules in ``broken_rules``."""
    checked = df.select(struct(*df.columns).alias("row"))
    violation_cols = [f"broken_{i}" for i in range(len(rules))]
    for violation_col, rule in zip(violation_cols, rules):
        parsed = checked.withColumn(
            "value", _PARSERS[rule.read_as](f"row.{rule.column}")
        )
        checked = parsed.withColumn(
            violation_col, when(~expr(rule.expect).eqNullSafe(True), rule.name)
        )
    failing_rows = checked.where(coalesce(*violation_cols).isNotNull())
    return failing_rows.select(
        "row.*", array_compact(array(*violation_cols)).alias("broken_rules")
    )


def evaluate_suite(df: DataFrame, suite: RuleSuite, quarantine: Table) -> DataFrame:
    """Overwrite the quarantine table with the failing rows and compute per-rule results from it."""
    failing_rows = quarantine.replace(find_failing_rows(df, suite.rules))
    names = [rule.name for rule in suite.rules]
    failure_counts = {
        name: count_if(array_contains("broken_rules", name)) for name in names
    }
    failure_counts[ALL_RULES] = F.count("*")
    row_count = df.count()
    max_failures = int(Decimal(str(suite.allowed_share)) * row_count)
    metrics = (
        {
            "rule_name": name,
            "row_count": lit(row_count).cast("long"),
            "failed_rows": count,
        }
        for name, count in failure_counts.items()
    )
    return summary_rows(failing_rows, metrics).withColumn(
        "passed", col("failed_rows") <= max_failures
    )


def quality_rule_suite(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    suite: RuleSuite = ORDER_LINE_SUITE,
) -> DataFrame:
    """Validate a table (order lines by default) and write its failing rows to ``quarantine/``."""
    quarantine = Lake(spark, target).stored(f"quarantine/{suite.table}_rules")
    return evaluate_suite(
        open_source(spark, source).table(suite.table), suite, quarantine
    )
