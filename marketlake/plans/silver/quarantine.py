"""Quarantine rows rejected by strict views so that data owners can fix them."""

from pyspark.sql import DataFrame

from marketlake.plans.silver.views import TypedColumn, unreadable_columns
from marketlake.sources import Lake


class RejectedRowsError(ValueError):
    """Raised when a job in strict mode encounters unparseable values."""


def find_rejected_rows(raw_df: DataFrame, columns: list[TypedColumn]) -> DataFrame:
    """Return rows where any of ``columns`` fail to parse, naming them in ``unreadable_columns``."""
    rejected = raw_df.where(" OR ".join(column.unreadable for column in columns))
    return rejected.withColumn("unreadable_columns", unreadable_columns(columns))


def write_quarantine(
    lake: Lake, view_name: str, rejected: DataFrame, strict: bool
) -> None:
    """Overwrite ``quarantine/<view_name>``, then raise in strict mode if it is not empty."""
    table = lake.stored(f"quarantine/{view_name}")
    quarantined = table.replace(rejected)
    if strict and (count := quarantined.count()):
        raise RejectedRowsError(
            f"{view_name} has {count} unreadable rows; see {table.location}"
        )
