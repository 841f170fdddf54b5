"""Predict which orders are likely to get a poor review."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    lower,
    nanvl,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from marketlake.functions.calendar import utc_day
from marketlake.operators.encoding import target_encode
from marketlake.operators.frames import all_not_null
from marketlake.operators.groups import balanced_lookup_join
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.plans.models.training import fit_linear
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize

DEFAULT_TRAIN_BEFORE = dt.date(2025, 7, 1)

_ORDER_ATTRIBUTES = ["order_status", "customer_state"]
_LINE_ATTRIBUTES = ["seller_id", "product_id", "category"]
_PRIOR_ORDERS = 20


def low_review_risk_model(
    spark: SparkSession,
    source: SourceLike,
    train_before: dt.date = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Predict the ``risk`` of a score of 1 or 2 for each rated order on or after ``train_before``.

    Uses logistic regression on the order's freight share and size, and the historical low-score
    rates for its status, destination, sellers, products and categories.
    """
    tables = open_source(spark, source)
    orders = materialize(_get_rated_orders(tables, train_before))
    low_count, other_count = orders.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    # Laplace smoothing keeps the rate strictly between 0 and 1, so its log-odds are finite.
    prior = (low_count + 1) / (low_count + other_count + 2)
    risk = lit(prior)
    if low_count and other_count:
        orders = materialize(_with_features(orders, tables, prior))
        risk = 1 / (1 + exp(-fit_linear(LogisticRegression(regParam=0.01), orders)))
    return orders.where(col("label").isNull()).select(
        "order_id", "is_low", risk.alias("risk")
    )


def _get_rated_orders(source: Source, train_before: dt.date) -> DataFrame:
    """Return one row per rated order. Only training orders have a ``label``."""
    is_low = col("low_ratings") > 0
    rated_orders = entities.orders_with_purchase_time(source).join(
        entities.order_ratings(source), "order_id"
    )
    return skew_join(
        rated_orders, entities.accounts(source), "customer_id", "left"
    ).select(
        "order_id",
        is_low.alias("is_low"),
        when(utc_day("purchase_at") < train_before, is_low.cast("double")).alias(
            "label"
        ),
        lower(trim("order_status")).alias("order_status"),
        upper(trim("customer_state")).alias("customer_state"),
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _unpivot_attributes(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.unpivot(["order_id", "label"], columns, "trait", "value").where(
        all_not_null("value")
    )


def _with_features(orders: DataFrame, source: Source, prior: float) -> DataFrame:
    """Build the ``features`` array for each order. Missing attributes fall back to the prior."""
    sales = skew_join(
        entities.sales(source), orders.select("order_id", "label"), "order_id"
    )
    sales = materialize(sales.drop("price", "freight"))
    order_items = balanced_lookup_join(
        sales, entities.product_categories(source), ["product_id"]
    )
    attributes = (
        _unpivot_attributes(order_items, _LINE_ATTRIBUTES)
        .distinct()
        .union(_unpivot_attributes(orders, _ORDER_ATTRIBUTES))
    )
    encoded = target_encode(
        materialize(attributes), ["trait", "value"], "label", prior, _PRIOR_ORDERS
    )
    effect = _log_odds(col("encoded")) - _log_odds(lit(prior))
    attribute_names = _ORDER_ATTRIBUTES + _LINE_ATTRIBUTES
    effects = encoded.groupBy("order_id").agg(
        *(
            avg(when(col("trait") == name, effect)).alias(name)
            for name in attribute_names
        )
    )
    freight = F.sum(F.abs("freight"))
    price = F.sum(F.abs("price"))
    order_stats = (
        entities.sales(source)
        .groupBy("order_id")
        .agg(
            nanvl(try_divide(freight, freight + price), lit(0.0)).alias(
                "freight_share"
            ),
            log1p(count("*")).alias("size"),
        )
    )
    labels = orders.select("order_id", "is_low", "label")
    joined = labels.join(effects, "order_id", "left").join(
        order_stats, "order_id", "left"
    )
    features = array(*map(zeroifnull, (*attribute_names, "freight_share", "size")))
    return joined.select(*labels.columns, features.alias("features"))
