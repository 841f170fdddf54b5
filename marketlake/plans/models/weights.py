"""Impute missing product weights. Products without a weight are excluded from the Gold table."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    lit,
    log,
    lower,
    trim,
    when,
    zeroifnull,
)

from marketlake.operators.encoding import target_encode
from marketlake.operators.frames import all_not_null
from marketlake.plans import entities
from marketlake.plans.gold.replenishment import STANDARD_POLICY, ReorderPolicy
from marketlake.plans.models.training import clamp, fit_linear, is_held_out
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize

# Default estimate when there are no known weights to train on.
FALLBACK_WEIGHT_G = 500.0

_PRIOR_PRODUCTS = 1


def product_weight_imputation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a ``predicted_weight_g`` for sold products that have no weight or are held out.

    The model relies on weight correlating with freight cost and being similar within a category.
    Held-out products also include their actual ``weight_g``.
    """
    estimates = _estimate_weights(open_source(spark, source))
    return estimates.select("product_id", "weight_g", "predicted_weight_g")


def provisional_reorder_status(
    spark: SparkSession, source: SourceLike, policy: ReorderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return a reorder status based on imputed weight for sold products that have no weight."""
    missing_weight = _estimate_weights(open_source(spark, source)).where(
        col("weight_g").isNull()
    )
    imputed_weight = col("predicted_weight_g").alias("weight_g")
    return policy.rate(
        missing_weight.select("product_id", imputed_weight, "total_sales")
    )


def _estimate_weights(source: Source) -> DataFrame:
    """Regress log weight on the target-encoded category and the product's freight and price."""
    sales_stats = (
        entities.sales(source)
        .groupBy("product_id")
        .agg(
            count("*").alias("total_sales"),
            count(log("freight")).alias("freights"),
            avg(log("freight")).alias("log_freight"),
            avg(log("price")).alias("log_price"),
        )
    )
    label = when(~is_held_out("product_id"), log("weight_g"))
    normalised_category = lower(trim("product_category_name"))
    all_products = entities.products(source).withColumns(
        {"label": label, "category": normalised_category}
    )
    products = materialize(all_products.join(sales_stats, "product_id"))
    train_stats = (
        products.where(all_not_null("label"))
        .agg(
            *(avg(name).alias(name) for name in ("label", "log_freight", "log_price")),
            count_distinct("category").alias("categories"),
            F.min("label").alias("lightest"),
            F.max("label").alias("heaviest"),
        )
        .first()
    )
    if train_stats.lightest == train_stats.heaviest:
        constant = coalesce(exp(lit(train_stats.label)), lit(FALLBACK_WEIGHT_G))
        return products.where(col("label").isNull()).withColumn(
            "predicted_weight_g", constant
        )

    # With a single category, leave-one-out encoding would only leak the product's own label.
    category = (
        col("encoded") - train_stats.label if train_stats.categories > 1 else lit(0.0)
    )
    freight = zeroifnull(col("log_freight") - train_stats.log_freight)
    price = zeroifnull(col("log_price") - train_stats.log_price)
    # Freight also varies by destination, so its mean is more reliable with more observations.
    reliability = col("freights") / (col("freights") + 1)
    features = array(
        category,
        category * reliability,
        freight,
        freight * reliability,
        freight**2,
        price,
    )
    encoded = target_encode(
        products, ["category"], "label", train_stats.label, _PRIOR_PRODUCTS
    )
    with_features = encoded.withColumn("features", features)
    log_weight = fit_linear(GeneralizedLinearRegression(regParam=0.001), with_features)
    clamped = clamp(log_weight, train_stats.lightest, train_stats.heaviest)
    return with_features.where(col("label").isNull()).withColumn(
        "predicted_weight_g", exp(clamped)
    )
