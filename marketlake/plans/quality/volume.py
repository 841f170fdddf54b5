"""Anomaly detection for daily order volume against a rolling baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    explode,
    get,
    sequence,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from marketlake.functions.calendar import utc_day
from marketlake.operators.frames import all_not_null
from marketlake.plans.silver.views import SILVER_ORDERS
from marketlake.sources import SourceLike, open_source
from marketlake.workspace import materialize


def daily_volume_anomalies(
    spark: SparkSession,
    source: SourceLike,
    baseline_days: int = 28,
    factor: float = 2.0,
) -> DataFrame:
    """Compare each day's order row count with the median of the preceding ``baseline_days``.

    Days without orders count as 0. A day is flagged ``LOW`` below ``baseline / factor`` and
    ``HIGH`` above ``baseline * factor``.
    """
    day = unix_date(utc_day("purchase_at")).alias("day")
    daily_counts = SILVER_ORDERS.read(open_source(spark, source)).groupBy(day).count()
    active_days = materialize(daily_counts).where(all_not_null("day"))
    start_day, end_day = (
        active_days.agg(F.min("day"), F.max("day") + 1).fillna(0).first()
    )
    date_spine = spark.range(start_day, end_day).select(
        col("id").cast("int").alias("day")
    )

    # Explode each count to the days whose lookback period includes it, avoiding a global window.
    target_day = explode(sequence(col("day") + 1, col("day") + baseline_days))
    exploded = active_days.withColumn("day", target_day)
    lookback_counts = exploded.groupBy("day").agg(
        sort_array(collect_list("count"), asc=False).alias("past")
    )
    # Days without orders would sort last, so an out-of-bounds index means a count of 0.
    median_low, median_high = (
        zeroifnull(get("past", (baseline_days - n) // 2)) for n in (0, 1)
    )
    with_baseline = (
        date_spine.join(active_days, "day", "left")
        .join(lookback_counts, "day", "left")
        .select(
            date_from_unix_date("day").alias("purchase_day"),
            zeroifnull("count").alias("order_rows"),
            when(
                col("day") >= start_day + baseline_days, (median_low + median_high) / 2
            ).alias("baseline"),
        )
    )
    row_count = col("order_rows")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "NO_BASELINE")
        .when(row_count < baseline / factor, "LOW")
        .when(row_count > baseline * factor, "HIGH")
        .otherwise("OK")
    )
    return with_baseline.withColumn("verdict", verdict)
