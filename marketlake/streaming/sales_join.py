"""Join the order, item and payment streams into validated sales.

A stream-stream join pins each order to one state partition, however large the order grows. To
handle skew, the join inputs are stored in a table instead and each micro-batch is joined to it
with batch joins, where adaptive query execution (AQE) splits whichever order keys are hot.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlake.operators.frames import all_not_null, union_all
from marketlake.operators.joins import skew_join
from marketlake.plans.silver.sales import SALE_COLUMNS, SALE_INPUT_VIEWS
from marketlake.plans.silver.views import TypedColumn, View
from marketlake.sources import Lake, SourceLike, open_source
from marketlake.streaming.runner import run_stream
from marketlake.workspace import release_materialized, materialize

SALES_TABLE = "silver/validated_sales"
SALE_INPUTS_TABLE = "silver/sale_parts"


def validated_sales_stream(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each sale to ``silver/validated_sales`` once its order, item and payment are all in.

    Only rows that can make a sale are kept, typed, in ``silver/sale_parts``. A batch reads that
    table once, and joins just the earlier parts of its own orders.
    """
    tables = open_source(spark, source)
    lake = Lake(spark, target)
    streams = (
        view.over(tables.stream(view.table)).withColumn("part", lit(view.name))
        for view in SALE_INPUT_VIEWS
    )
    combined = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), streams
    )
    events = combined.where(all_not_null("order_id"))
    sales_table = lake.stored(SALES_TABLE)
    inputs_table = lake.stored(SALE_INPUTS_TABLE)
    sales_table.create_if_missing(events.select(*SALE_COLUMNS).schema)
    inputs_table.create_if_missing(events.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = inputs_table.stage(batch)
        new = inputs_table.scan(staged)
        order_ids = new.select("order_id").distinct()
        existing = materialize(
            skew_join(inputs_table.read(), order_ids, "order_id", "left_semi")
        )
        # Commit sales first, so a replayed batch never joins against its own stored input rows.
        sales_table.append(join_sales_incrementally(existing, new), batch_id)
        inputs_table.append(staged, batch_id)
        release_materialized(existing)

    run_stream(
        lake, "validated_sales", events.writeStream.foreachBatch(write_batch), every
    )
    return sales_table.read()


def join_sales_incrementally(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Return the sales that include at least one new input row.

    Each sale is emitted once, by the delta join for its first new input.
    """

    def select_view_rows(view: View, df: DataFrame) -> DataFrame:
        names = (
            column.name if isinstance(column, TypedColumn) else column
            for column in view.columns
        )
        return df.where(col("part") == view.name).select(*names)

    def join_inputs(*inputs: DataFrame) -> DataFrame:
        orders, payments, items = map(select_view_rows, SALE_INPUT_VIEWS, inputs)
        return skew_join(skew_join(orders, payments, "order_id"), items, "order_id")

    combined = existing.unionByName(new)
    deltas = (
        join_inputs(new, combined, combined),
        join_inputs(existing, new, combined),
        join_inputs(existing, existing, new),
    )
    return union_all(deltas).select(*SALE_COLUMNS)
