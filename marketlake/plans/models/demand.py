"""Forecast daily sales per category.

A single category is often too sparse to estimate a trend and weekly seasonality, so total market
sales are fitted first and each category is forecast as its recent share of that fit. The full
history is used, with each day downweighted by its age and the size of its residual.
"""

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    datediff,
    inline,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from marketlake.functions.calendar import utc_day
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.sources import SourceLike, open_source
from marketlake.workspace import materialize

# A fixed default keeps calls without a run date reproducible. The CLI passes the current date.
DEFAULT_FIRST_DAY = dt.date(2025, 12, 4)

_DAYS_PER_WEEK = 7
_MARKET_HALF_LIFE = 26 * _DAYS_PER_WEEK
# Regularisation shrinks weekday effects and the trend by about half at these history lengths.
_DAYS_TO_HALF_TRUST_WEEKDAYS = _DAYS_PER_WEEK
_DAYS_TO_HALF_TRUST_A_TREND = 8 * _DAYS_PER_WEEK
# Downweight promotions and outages: a day's weight halves at this multiple of the typical residual.
_OUTLIER_DEVIATIONS = 5
_REWEIGHTING_ITERATIONS = 4
# A category's half-life is roughly the time to make this many sales, with the soft bounds below.
_SALES_PER_HALF_LIFE = 1_000
_SHORTEST_HALF_LIFE, _LONGEST_HALF_LIFE = 3, 120


@dataclass(frozen=True)
class _MarketFit:
    """Total market sales: fitted values for past ``days`` and the forecast for future ones.

    ``usualness`` holds each past day's robustness weight. Days are offsets from the forecast start.
    """

    days: np.ndarray
    past: np.ndarray
    usualness: np.ndarray
    future: np.ndarray


def category_demand_forecast(
    spark: SparkSession,
    source: SourceLike,
    run_date: dt.date = DEFAULT_FIRST_DAY,
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual sales per category for ``days`` days starting at ``run_date``.

    Only sales before ``run_date`` are used for training.
    """
    tables = open_source(spark, source)
    categories = entities.product_categories(tables)
    sales = skew_join(
        entities.sales_with_purchase_time(tables), categories, "product_id"
    )
    day_offset = datediff(utc_day("purchase_at"), lit(run_date)).alias("day")
    daily_sales = materialize(
        sales.groupBy("category", day_offset).agg(count("*").alias("sales"))
    )
    history = daily_sales.where(col("day") < 0)
    market_fit = _fit_market(history, days)
    market_forecast = posexplode(lit(market_fit.future)).alias("day", "market")
    forecast = _estimate_category_shares(history, market_fit).select(
        "*", market_forecast
    )
    return forecast.join(daily_sales, ["category", "day"], "left").select(
        "category",
        date_add(lit(run_date), "day").alias("forecast_day"),
        zeroifnull("sales").alias("actual_sales"),
        (col("share") * col("market")).alias("forecast_sales"),
    )


def _fit_market(history: DataFrame, horizon: int) -> _MarketFit:
    """Fit a trend and weekday effects to daily totals, collecting only one row per date."""
    totals = dict(history.groupBy("day").agg(F.sum("sales")).collect())
    days = np.arange(min(totals, default=-1), horizon)
    is_past = days < 0
    # The square-root transform stabilises the variance of count data.
    sqrt_sales = np.sqrt([totals.get(day, 0) for day in days[is_past]])
    weekday_dummies = (
        days % _DAYS_PER_WEEK == weekday for weekday in range(_DAYS_PER_WEEK)
    )
    design = np.column_stack([np.ones(len(days)), days, *weekday_dummies])
    ridge_penalties = [0, _DAYS_TO_HALF_TRUST_A_TREND**3 / 12]
    ridge_penalties += [_DAYS_TO_HALF_TRUST_WEEKDAYS / _DAYS_PER_WEEK] * _DAYS_PER_WEEK

    recency_weights = 2.0 ** (days[is_past] / _MARKET_HALF_LIFE)
    robust_weights = np.ones(len(sqrt_sales))
    for _ in range(_REWEIGHTING_ITERATIONS):
        weighted_design = design[is_past].T * recency_weights * robust_weights
        normal_matrix = weighted_design @ design[is_past] + np.diag(ridge_penalties)
        fitted = design @ np.linalg.solve(normal_matrix, weighted_design @ sqrt_sales)
        abs_residuals = np.abs(sqrt_sales - fitted[is_past])
        median_residual = np.quantile(
            abs_residuals, 0.5, weights=recency_weights, method="inverted_cdf"
        )
        robust_weights = 1 / (
            1
            + (abs_residuals / (_OUTLIER_DEVIATIONS * np.hypot(median_residual, 0.3)))
            ** 6
        )
    expected = np.maximum(fitted, 0) ** 2
    return _MarketFit(
        days[is_past].astype(np.int32),
        expected[is_past],
        robust_weights,
        expected[~is_past],
    )


def _estimate_category_shares(history: DataFrame, market_fit: _MarketFit) -> DataFrame:
    """Estimate each category's ``share`` of the market fit, downweighting old and outlier days."""
    sales_rate = F.sum("sales") / len(market_fit.days) / _SALES_PER_HALF_LIFE
    half_life = _SHORTEST_HALF_LIFE + 1 / (sales_rate + 1 / _LONGEST_HALF_LIFE)
    categories = history.groupBy("category").agg(half_life.alias("half_life"))
    daily_fit = arrays_zip(
        lit(market_fit.days), lit(market_fit.past), lit(market_fit.usualness)
    )
    date_spine = categories.select(
        "*", inline(daily_fit).alias("day", "market", "usualness")
    )
    weight = col("usualness") * F.pow(2, col("day") / col("half_life"))
    share = try_divide(F.sum(weight * col("sales")), F.sum(weight * col("market")))
    daily_sales = date_spine.join(history, ["category", "day"], "left")
    return daily_sales.groupBy("category").agg(zeroifnull(share).alias("share"))
