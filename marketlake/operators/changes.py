"""Apply change data capture (CDC) records to a table.

Each change contains the full new row and an ``op``. ``DELETE`` removes the key; any other op is an
upsert that replaces all existing rows with that key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from marketlake.operators.joins import skew_join

OP = "op"
DELETE = "DELETE"
UPDATE = "UPDATE"


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, according to ``order_by``.

    Partial aggregation reduces a hot key's changes within each task before the shuffle.
    """
    value_cols = [column for column in changes.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    return (
        changes.groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
        .select(*changes.columns)
    )


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge the changes into the snapshot, tolerating out-of-order and duplicate changes."""
    unchanged = skew_join(snapshot, changes.select(*keys).distinct(), keys, "left_anti")
    upserts = get_latest_changes(changes, keys, order_by).where(col(OP) != DELETE)
    return unchanged.select(*snapshot.columns).unionByName(
        upserts.select(*snapshot.columns)
    )


def flag_old_and_new_rows(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Flag the rows present before (``is_old``) and after (``is_new``) the changes in one pass."""
    changed_keys = changes.select(*keys, lit(False).alias("is_new")).distinct()
    old = skew_join(snapshot, changed_keys, keys, "left").fillna({"is_new": True})
    upserts = get_latest_changes(changes, keys, order_by).where(col(OP) != DELETE)
    new = upserts.select(*snapshot.columns, lit(True).alias("is_new"))
    return old.withColumn("is_old", lit(True)).unionByName(
        new.withColumn("is_old", lit(False))
    )
