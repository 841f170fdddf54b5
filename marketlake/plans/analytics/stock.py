"""Inventory analytics comparing stock on hand with sales and supplier lead times.

Stock entries and order lines are first reduced to one row per product and day. This bounds even a
best seller's history by the number of calendar days, so it fits in a single task.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    day,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from marketlake.functions.calendar import utc_day, utc_month
from marketlake.operators.frames import let, all_not_null, total
from marketlake.operators.groups import reduce_skewed_partitions
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize

# A fixed default keeps calls without a run date reproducible. The CLI passes the current date.
DEFAULT_RUN_DATE = dt.date(2026, 1, 1)

_QUANTITY_COLUMNS = ("units_on_hand", "units_received")


def _get_daily_stock_levels(source: Source, by_product: bool = False) -> DataFrame:
    """Return the latest entry with a non-null ``units_on_hand`` for each product and day.

    ``by_product`` returns the same rows using a shuffle and sort that ``_history`` can reuse.
    """
    is_complete = all_not_null("product_id", "stock_day", "units_on_hand")
    entries = source.table("stock_levels").where(is_complete)
    return (
        _get_latest_daily_entries_by_product(entries)
        if by_product
        else _get_latest_daily_entries(entries)
    ).drop("entry_id")


def _get_latest_daily_entries(entries: DataFrame) -> DataFrame:
    latest_quantities = (
        max_by(name, "entry_id").alias(name) for name in _QUANTITY_COLUMNS
    )
    daily_groups = entries.groupBy("product_id", "stock_day")
    return daily_groups.agg(F.max("entry_id").alias("entry_id"), *latest_quantities)


def _get_latest_daily_entries_by_product(entries: DataFrame) -> DataFrame:
    """Like ``_get_latest_daily_entries``, but shuffle only by product, except for skewed products."""
    entry_window = Window.partitionBy("product_id").orderBy("stock_day", "entry_id")
    is_last = ~lead("stock_day").over(entry_window).eqNullSafe(col("stock_day"))
    flagged = reduce_skewed_partitions(
        entries, "product_id", _get_latest_daily_entries
    ).withColumn("is_last", is_last)
    # Match max_by semantics: an entry with a null ID yields null quantities.
    quantities = (
        when(all_not_null("entry_id"), col(name)).alias(name)
        for name in _QUANTITY_COLUMNS
    )
    return flagged.where("is_last").select(
        "product_id", "stock_day", "entry_id", *quantities
    )


def _get_min_lead_times(source: Source) -> DataFrame:
    """Return the minimum positive lead time for each product."""
    product_suppliers = source.table("product_suppliers").where(
        col("lead_time_days") > 0
    )
    return product_suppliers.groupBy("product_id").agg(
        F.min("lead_time_days").alias("lead_time_days")
    )


def _history() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("stock_day")


def stock_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find stock snapshots that differ from the previous snapshot plus receipts minus units sold.

    Each order line deducts one unit on its purchase day, regardless of price or order status.
    ``unexplained_units`` is positive for a gain and negative for a loss.
    """
    tables = open_source(spark, source)
    lines = skew_join(
        tables.table("raw_items"),
        entities.orders_with_purchase_time(tables),
        "order_id",
    )
    daily_sales = lines.groupBy(
        "product_id", utc_day("purchase_at").alias("stock_day")
    ).count()
    stock_and_sales = _get_daily_stock_levels(tables).join(
        daily_sales, ["product_id", "stock_day"], "full"
    )
    with_cumulative_sales = stock_and_sales.withColumn(
        "taken", zeroifnull(F.sum("count").over(_history()))
    )

    def previous_value(column: str) -> Column:
        return lag(column).over(_history())

    units_sold = col("taken") - previous_value("taken")
    expected_units = (
        previous_value("units_on_hand") + zeroifnull("units_received") - units_sold
    )
    reconciled = with_cumulative_sales.where(all_not_null("units_on_hand")).select(
        "product_id",
        "stock_day",
        previous_value("stock_day").alias("previous_day"),
        "units_on_hand",
        units_sold.alias("units_sold"),
        expected_units.alias("expected_units"),
        (col("units_on_hand") - expected_units).alias("unexplained_units"),
    )
    return reconciled.where(col("unexplained_units") != 0)


def days_of_stock_cover(
    spark: SparkSession,
    source: SourceLike,
    run_date: dt.date = DEFAULT_RUN_DATE,
    days: int = 90,
) -> DataFrame:
    """Compute days of cover from each product's latest stock level before ``run_date``.

    The sales rate is averaged over the preceding ``days`` days. ``below_lead_time`` flags stock
    that would run out before a reorder could arrive. Negative stock (backorders) counts as zero,
    and ``days_of_cover`` is null for products without recent sales.
    """
    tables = open_source(spark, source)
    entries = tables.table("stock_levels").where(
        all_not_null("product_id", "units_on_hand")
    )
    latest_entry = F.max(struct("stock_day", "entry_id", "units_on_hand")).alias("last")
    latest_stock = (
        entries.where(col("stock_day") < run_date)
        .groupBy("product_id")
        .agg(latest_entry)
    )
    age_days = datediff(lit(run_date), utc_day("purchase_at"))
    recent_sales = (
        entities.sales_with_purchase_time(tables)
        .where(age_days.between(1, days))
        .groupBy("product_id")
        .count()
    )
    days_of_cover = (
        greatest("last.units_on_hand", lit(0)).cast("double") * days / col("count")
    )
    enriched_stock = latest_stock.join(recent_sales, "product_id", "left").join(
        _get_min_lead_times(tables), "product_id", "left"
    )
    return enriched_stock.select(
        "product_id",
        "last.stock_day",
        "last.units_on_hand",
        zeroifnull("count").alias("recent_sales"),
        days_of_cover.alias("days_of_cover"),
        "lead_time_days",
        (days_of_cover < col("lead_time_days")).alias("below_lead_time"),
    )


def stockout_episodes(
    spark: SparkSession, source: SourceLike, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find each product's contiguous out-of-stock periods before ``run_date``.

    ``back_on`` is null for ongoing stockouts. ``peak_backorder`` is the maximum units backordered.
    """
    snapshots = _get_daily_stock_levels(open_source(spark, source)).where(
        col("stock_day") < run_date
    )
    is_out_of_stock = col("units_on_hand") <= 0
    # Exclude the current row so the snapshot that ends an episode gets the same run number.
    preceding_window = _history().rowsBetween(Window.unboundedPreceding, -1)
    runs = snapshots.withColumn(
        "run", count_if(~is_out_of_stock).over(preceding_window)
    )
    episodes = runs.groupBy("product_id", "run").agg(
        F.min(when(is_out_of_stock, col("stock_day"))).alias("out_from"),
        F.min(when(~is_out_of_stock, col("stock_day"))).alias("back_on"),
        (-F.min("units_on_hand")).alias("peak_backorder"),
    )
    days_out = datediff(coalesce("back_on", lit(run_date)), "out_from").alias(
        "days_out"
    )
    return episodes.where(all_not_null("out_from")).select(
        "product_id", "out_from", "back_on", days_out, "peak_backorder"
    )


def inventory_turnover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute mean daily stock and turnover (sales / mean stock) by category and month.

    Stock levels carry forward until the product's next snapshot, and negative stock (backorders)
    counts as zero. To avoid generating a row per product and day, each snapshot is converted to a
    delta that applies to the rest of its month and all later months.
    """
    tables = open_source(spark, source)

    def with_category(df: DataFrame) -> DataFrame:
        categorized = df.join(entities.product_categories(tables), "product_id", "left")
        return categorized.fillna({"category": entities.UNKNOWN}).drop("product_id")

    units = greatest("units_on_hand", lit(0))
    stock_delta = (units - lag(units, 1, 0).over(_history())).cast("decimal(20,0)")
    snapshots = _get_daily_stock_levels(tables, by_product=True).withColumn(
        "step", stock_delta
    )
    deltas = snapshots.select(
        "product_id",
        trunc("stock_day", "month").alias("month_start"),
        "step",
        (col("step") * (day("stock_day") - 1)).alias("missed"),
    )
    sales = (
        entities.sales_with_purchase_time(tables)
        .groupBy("product_id", utc_month("purchase_at").alias("month_start"))
        .agg(count("*").alias("total_sales"))
    )
    # Aggregate deltas and sales in one query so they can share the products scan and shuffle.
    deltas_and_sales = with_category(deltas).unionByName(
        with_category(sales), allowMissingColumns=True
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("step", "missed", "total_sales"))
    monthly_totals = materialize(
        deltas_and_sales.groupBy("category", "month_start").agg(*sum_exprs)
    )
    monthly_stock = monthly_totals.where(all_not_null("step"))
    month_range = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    months = monthly_stock.agg(month_range).scalar()
    categories = (
        monthly_stock.select("category").distinct().withColumn("months", months)
    )
    month_spine = categories.select("category", explode("months").alias("month_start"))
    closing_stock = F.sum("step").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    days_in_month = day(last_day("month_start"))
    mean_stock = (
        zeroifnull(closing_stock) * days_in_month - zeroifnull("missed")
    ).cast("double") / days_in_month
    gap_filled = month_spine.join(monthly_totals, month_spine.columns, "left")
    return gap_filled.select(
        *month_spine.columns,
        mean_stock.alias("mean_stock"),
        zeroifnull("total_sales").alias("total_sales"),
    ).withColumn("turnover", try_divide("total_sales", "mean_stock"))


def reorder_policy_replay(
    spark: SparkSession, source: SourceLike, safety_days: int = 14
) -> DataFrame:
    """Simulate lost sales per product under a base-stock policy that reorders sold units immediately.

    Stock starts at ``target_units``, enough to cover mean daily demand for the lead time plus
    ``safety_days``. ``lost_units`` is the unmet demand, and ``short_days`` counts shortage days.
    """
    tables = open_source(spark, source)
    epoch_day = unix_date(utc_day("purchase_at")).alias("day")
    daily_groups = entities.sales_with_purchase_time(tables).groupBy(
        "product_id", epoch_day
    )
    daily_demand = materialize(daily_groups.agg(count("*").alias("units")))
    period_days = daily_demand.agg(F.max("day") - F.min("day") + 1).first()[0] or 1
    demand_histories = daily_demand.groupBy("product_id").agg(
        total("units").alias("demand_units"),
        sort_array(collect_list(struct("day", "units"))).alias("days"),
    )
    numerator_sql = (
        f"demand_units * (CAST(lead_time_days AS DECIMAL(20, 0)) + {safety_days:d})"
    )
    target_units = expr(f"({numerator_sql} + {period_days - 1}) div {period_days}")
    with_target = demand_histories.join(
        _get_min_lead_times(tables), "product_id"
    ).withColumn("target_units", target_units)
    return with_target.withColumn("replay", _simulate_inventory(col("days"))).select(
        "product_id",
        "lead_time_days",
        "demand_units",
        "target_units",
        "replay.lost_units",
        "replay.short_days",
    )


def _simulate_inventory(days: Column) -> Column:
    """Fold over a product's daily demand. Stock always equals the target minus units in transit."""

    def update_state(state: Column, demand: Column) -> Column:
        in_transit = F.filter(
            state["reorders"],
            lambda reorder: demand["day"] - reorder["day"] < col("lead_time_days"),
        )
        on_hand = aggregate(
            in_transit, col("target_units"), lambda acc, reorder: acc - reorder["units"]
        )
        return let(
            least(demand["units"], greatest(on_hand, lit(0))),
            lambda fulfilled: struct(
                array_append(in_transit, demand.withField("units", fulfilled)).alias(
                    "reorders"
                ),
                (state["lost_units"] + demand["units"] - fulfilled).alias("lost_units"),
                (
                    state["short_days"] + (fulfilled < demand["units"]).cast("long")
                ).alias("short_days"),
            ),
        )

    state_schema = "reorders: array<struct<day: int, units: long>>, lost_units: long, short_days: long"
    initial_state = struct(array(), lit(0), lit(0)).cast(f"struct<{state_schema}>")
    return aggregate(days, initial_state, update_state)
