"""Running sums, minimums and maximums over ordered groups of any size.

A window processes a whole group in one task. Oversized groups and globally ordered tables are
split into consecutive blocks instead. Each block is aggregated independently and then combined
with the aggregate of the preceding blocks, which gives exactly the same result as the window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from marketlake.operators.groups import Groups, get_group_limit
from marketlake.operators.joins import skew_join
from marketlake.workspace import materialize

_BLOCK = "_block"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` with a null-safe function for combining partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of the preceding values, which is 0 on a group's first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of the preceding values.

    For a struct whose first field is the sort key, this gives the previous row.
    """
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of the preceding values."""
    return RunningAggregate(value, F.min, least)


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    rows: DataFrame, groups: Groups, order: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows in each group.

    ``order`` should be unique within a group; the order of tied rows is nondeterministic.
    """
    regular, oversized = groups.split(
        rows if groups.oversized is None else materialize(rows)
    )
    window = _preceding_rows_window(groups.keys, order)
    result = regular.withColumns(
        {
            name: agg.combine(agg.aggregate(agg.value).over(window), lit(None))
            for name, agg in aggs.items()
        }
    )
    if oversized is None:
        return result
    return result.unionByName(
        with_blockwise_running_aggregates(oversized, groups.keys, order, **aggs)
    )


def with_blockwise_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Like ``with_running_aggregates``, for large groups. Empty ``keys`` means the whole table."""
    # Row IDs increase in sort order, but depend on the sort's partition boundaries. Materialize
    # them so that both uses below see the same blocks.
    block_id = expr(
        f"monotonically_increasing_id() div {get_group_limit(rows.sparkSession)}"
    )
    blocks = materialize(rows.orderBy(*keys, *order).withColumn(_BLOCK, block_id))
    block_keys = [*keys, _BLOCK]
    window = _preceding_rows_window(block_keys, order)
    with_prefixes = skew_join(
        blocks, _aggregate_preceding_blocks(blocks, keys, aggs), block_keys
    )
    result = with_prefixes.withColumns(
        {
            name: agg.combine(
                agg.aggregate(agg.value).over(window), col(f"_carried_{name}")
            )
            for name, agg in aggs.items()
        }
    )
    return result.select(*rows.columns, *aggs)


def _aggregate_preceding_blocks(
    blocks: DataFrame, keys: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each block, aggregate all preceding blocks using a window with one row per block."""
    summaries = blocks.groupBy(*keys, _BLOCK).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    window = _preceding_rows_window(keys, [_BLOCK])
    prefix_aggs = [
        agg.aggregate(name).over(window).alias(f"_carried_{name}")
        for name, agg in aggs.items()
    ]
    return summaries.select(*keys, _BLOCK, *prefix_aggs)
