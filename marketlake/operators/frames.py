"""Helpers for building, combining and aggregating DataFrames."""

import functools
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few Python rows, so Spark knows its size at planning time."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would send every copy of a
    heavily duplicated row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def summary_rows(
    df: DataFrame, summaries: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Compute one output row per summary in a single pass, even if the input is empty.

    A summary maps output column names to aggregate expressions or string literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in summary.items()))
        for summary in summaries
    ]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), body)[0]


def group_by_partition_range(df: DataFrame, range_size: int = 1_000) -> GroupedData:
    """Group rows by ranges of input partitions, so that sketches are merged in two stages.

    A global aggregation would send one sketch per input partition to a single task.
    """
    return df.withColumn(
        "_tasks", expr(f"spark_partition_id() div {range_size}")
    ).groupBy("_tasks")


def all_not_null(*columns: str) -> Column:
    """Build a predicate that no given column is null. Unlike ``dropna``, it supports pushdown."""
    return functools.reduce(
        operator.and_, (col(column).isNotNull() for column in columns)
    )
