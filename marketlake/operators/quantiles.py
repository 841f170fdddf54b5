"""Exact medians, quantiles, quantile scores and modes for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.running import (
    running_sum,
    with_running_aggregates,
    with_blockwise_running_aggregates,
)
from marketlake.workspace import materialize


def medians(df: DataFrame, groups: Groups, columns: Sequence[str]) -> DataFrame:
    """Compute the per-group median of each non-null double column, keeping the column names.

    Spark's ``median`` holds whole groups in memory. Here values are ranked by sorting, which can
    spill, and oversized groups are reduced to value counts and then ranked across tasks.
    """
    keys = groups.keys
    series_keys = [*groups.keys, "_column"]
    regular, oversized = groups.split(df.select(*keys, *columns))
    window = Window.partitionBy(*series_keys)
    # One shuffle by the keys serves both the ranking and the final aggregation.
    ranked = _unpivot_columns(regular.repartition(*keys), keys, columns).withColumns(
        {
            "_rows": lit(1),
            "_below": row_number().over(window.orderBy("_value")) - 1,
            "_size": count("*").over(window),
        }
    )
    result = _average_middle_values(ranked, keys, columns)
    if oversized is None:
        return result
    values = _unpivot_columns(oversized, keys, columns)
    counts = materialize(
        values.groupBy(*series_keys, "_value").agg(count("*").alias("_rows"))
    )
    sizes = counts.groupBy(*series_keys).agg(F.sum("_rows").alias("_size"))
    ranked = with_blockwise_running_aggregates(
        counts, series_keys, ["_value"], _below=running_sum("_rows")
    )
    return result.unionByName(
        _average_middle_values(skew_join(ranked, sizes, series_keys), keys, columns)
    )


def _unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.select(*keys, posexplode(array(*columns)).alias("_column", "_value"))


def _average_middle_values(
    ranked: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Average the one or two middle-ranked values for each group and column."""
    rank_start = col("_below")
    rank_end = col("_below") + col("_rows")
    middle = ranked.where(col("_size").between(2 * rank_start, 2 * rank_end))
    means = (
        avg(when(col("_column") == position, col("_value"))).alias(column)
        for position, column in enumerate(columns)
    )
    return middle.groupBy(*keys).agg(*means)


def quantiles(df: DataFrame, groups: Groups, column: str, **levels: float) -> DataFrame:
    """Compute the ``count`` and exact quantiles of the column's non-null values per group.

    A quantile lies at position ``level * (count - 1)`` of the sorted values, interpolated linearly.
    """
    counts = df.where(col(column).isNotNull()).groupBy(*groups.keys, column).count()
    sizes = counts.groupBy(*groups.keys).agg(F.sum("count").alias("_size"))
    ranked = with_running_aggregates(
        counts, groups, [column], _below=running_sum("count")
    )

    def interpolate_quantile(level: float) -> Column:
        position = level * (col("_size") - 1)
        low, high = (
            F.max(when(col("_below") <= round_fn(position), col(column)))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * F.max(position % 1)

    values = (interpolate_quantile(level).alias(name) for name, level in levels.items())
    grouped = skew_join(ranked, sizes, groups.keys).groupBy(*groups.keys)
    return grouped.agg(F.sum("count").alias("count"), *values)


def quantile_scores(df: DataFrame, levels: int, **values: Column) -> DataFrame:
    """Add a score from 1 to ``levels`` for each non-null integer expression.

    A score is 1 plus ``levels`` times the fraction of rows with a smaller value, rounded down, so
    ties get the same score. Only the score thresholds are collected, and ``df`` is never sorted.
    """
    typed = df.select(
        *(value.cast("long").alias(name) for name, value in values.items())
    )
    counts = (
        typed.unpivot([], list(values), "name", "value")
        .groupBy("name", "value")
        .count()
    )
    ranked = with_blockwise_running_aggregates(
        counts, ["name"], ["value"], below=running_sum("count")
    )
    bucket = expr(f"below * {levels} div {max(df.count(), 1)}").alias("step")
    thresholds = (
        ranked.groupBy("name", bucket).agg(F.min("value").alias("start")).collect()
    )

    def build_score(name: str) -> Column:
        scores = (
            when(values[name] >= t.start, t.step + 1)
            for t in thresholds
            if t.name == name
        )
        return array_max(array(lit(1), *scores))

    return df.withColumns({name: build_score(name) for name in values})


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate value counts into the non-null mode, breaking ties by the smallest value."""
    sort_key = struct(
        (-col(count_column)).alias("rarity"), col(value_column).alias("value")
    )
    return F.min(when(col(value_column).isNotNull(), sort_key))["value"]
