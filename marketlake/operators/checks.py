"""Generic pass/fail data quality checks."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    flatten,
    least,
    lit,
    sort_array,
)

from marketlake.functions.calendar import as_utc, utc_day
from marketlake.operators.frames import total
from marketlake.operators.joins import find_orphan_rows


@dataclass(frozen=True)
class CheckResult:
    """A check passes if ``observed`` exceeds ``threshold``; a check that did not run fails."""

    name: str
    observed: int | None
    threshold: int = 0

    @property
    def passed(self) -> bool:
        return self.observed is not None and self.observed > self.threshold


def check_non_empty(name: str, rows: DataFrame) -> CheckResult:
    """Check that the table is non-empty. Stops at the first row, so ``observed`` is 0 or 1."""
    return CheckResult(name, 0 if rows.isEmpty() else 1)


def check_fresh_volume(
    name: str, rows: DataFrame, timestamp_col: str, run_at: dt.datetime, more_than: int
) -> CheckResult:
    """Check that over ``more_than`` rows have ``timestamp_col`` on the UTC date of ``run_at``."""
    fresh_rows = rows.where(utc_day(timestamp_col) == lit(as_utc(run_at).date()))
    return CheckResult(name, fresh_rows.count(), more_than)


def check_foreign_key(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    example_col: Column,
    max_examples: int,
) -> DataFrame:
    """Return one row with ``orphan_count`` and the first orphans in sort order as ``examples``."""
    # Both uses below read the same shuffle, so the anti-join runs once.
    orphan_counts = (
        find_orphan_rows(child, parent, key)
        .groupBy(example_col.alias("example"))
        .count()
    )
    repeated = array_repeat("example", least("count", lit(max_examples)).cast("int"))
    example_array = F.slice(
        sort_array(flatten(collect_list(repeated))), 1, max_examples
    )
    top_examples = (
        orphan_counts.orderBy("example").limit(max_examples).agg(example_array).scalar()
    )
    return orphan_counts.agg(total("count").alias("orphan_count")).withColumn(
        "examples", top_examples
    )
