"""Recommend products to known customers from full purchase histories, without self-joining them.

A product's score combines its share of all purchases, its category share times the number of
products the customer owns in that category, and an association rule bonus from each owned product
it is often ordered with. The exact top k is found without scoring every customer-product pair: a
recommendation with no bonus must be among the most popular overall or in a customer's categories.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketlake.functions.calendar import utc_day
from marketlake.operators.frames import all_not_null, union_all
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.operators.running import running_sum, with_blockwise_running_aggregates
from marketlake.plans import entities
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import release_materialized, materialize, run_concurrently

DEFAULT_TRAIN_BEFORE = dt.date(2025, 10, 1)

# Weight of the global popularity prior, as an equivalent number of owned products.
_PRIOR_PRODUCTS = 10
# Pseudo-count added to a product's orders to discount rules with little support.
_PRIOR_ORDERS = 10
_MIN_CONFIDENCE = 0.01
_BONUS_WEIGHT = 0.3
_RANKS_PER_ROW = 1_024
# A ranking's top ranks are its first ``offers`` plus this many, which covers most customers.
_EXTRA_RANKS = 20
_MAX_BROADCAST_RANKS = 200_000
_RANKS_PER_TASK = 1_000_000
_FIXED_POINT_SCALE = 10**9
# The ``shelf`` column identifies a popularity ranking: one per category, plus this global one.
_ALL_PRODUCTS = "all"


def product_recommendations(
    spark: SparkSession,
    source: SourceLike,
    train_before: dt.date = DEFAULT_TRAIN_BEFORE,
    offers: int = 10,
) -> DataFrame:
    """Return each customer's top unpurchased products, using purchases before ``train_before``."""
    tables = open_source(spark, source)
    purchases = materialize(_read_purchases(tables, train_before))
    owned = materialize(purchases.select("person", "product").distinct())
    rankings, rules = run_concurrently(
        spark,
        lambda: materialize(
            _build_popularity_rankings(owned, entities.product_categories(tables))
        ),
        lambda: _rules(purchases.select("order_id", "product")),
    )
    products = materialize(_build_product_features(rankings))
    profiles = materialize(_build_user_profiles(owned, products, offers + _EXTRA_RANKS))
    release_materialized(purchases, rankings)
    rule_candidates = skew_join(
        owned.withColumnRenamed("product", "bought"), rules, "bought"
    )
    fallback_candidates = skew_join(
        _get_fallback_ranks(profiles, offers),
        _explode_rankings(products),
        ["shelf", "place"],
    )
    # A null bonus marks already purchased products for removal.
    bonuses = (
        rule_candidates.select("person", "product", "bonus")
        .union(fallback_candidates.select("person", "product", lit(0)))
        .union(owned.select("person", "product", lit(None)))
    )
    bonus_totals = bonuses.groupBy("person", "product").agg(
        F.sum("bonus").alias("bonus"), every(all_not_null("bonus")).alias("is_new")
    )
    candidates = skew_join(bonus_totals.where("is_new"), products, "product")
    category_counts = profiles.select("person", col("shelf").alias("category"), "count")
    scored = _score_candidates(
        skew_join(candidates, category_counts, ["person", "category"], "left")
    )

    # Each profile explodes into many rows, so Spark cannot size the partitions from input bytes.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        profiles.count() * offers // _RANKS_PER_TASK,
    )
    popular = _recommend_from_top_ranks(
        profiles.repartition(num_partitions, "person"), products, offers
    )
    top_candidates = (
        _select_top_k(scored, offers)
        .union(popular)
        .repartition(num_partitions, "person")
    )
    recommendations = _select_top_k(
        _deduplicate_candidates(top_candidates), offers
    ).select("person", "rank", "product")
    return recommendations.toDF("customer_unique_id", "offer_rank", "product_id")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    category_affinity = zeroifnull(col("count") * col("share"))
    score = col("bonus") + _to_fixed_point(
        _PRIOR_PRODUCTS * col("overall") + category_affinity
    )
    return candidates.select("person", "product", "overall_place", score.alias("score"))


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("person").orderBy(desc("score"), "overall_place")
    return scored.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def _deduplicate_candidates(scored: DataFrame) -> DataFrame:
    """Keep the highest score per customer and product, as it includes every score component."""
    return scored.groupBy("person", "product", "overall_place").agg(
        F.max("score").alias("score")
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert to fixed point so that sums are order-independent and ties break consistently."""
    return (value * _FIXED_POINT_SCALE).cast("long")


def _read_purchases(source: Source, before: dt.date) -> DataFrame:
    training_orders = entities.orders(source).where(utc_day("purchase_at") < before)
    customer_orders = skew_join(
        training_orders, entities.identified_accounts(source), "customer_id"
    )
    order_items = skew_join(entities.baskets(source), customer_orders, "order_id")
    return order_items.selectExpr(
        "order_id", "customer_unique_id AS person", "product_id AS product"
    )


def _build_popularity_rankings(owned: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each product's buyer ``share`` and 0-based rank (``place``) in each ranking."""
    buyer_counts = owned.groupBy("product").agg(count("*").alias("buyers"))
    ranking_keys = array(lit(_ALL_PRODUCTS), concat(lit("category "), "category"))
    with_category = materialize(
        buyer_counts.join(categories.toDF("product", "category"), "product", "left")
    )
    exploded = with_category.select(
        "product", "buyers", explode(array_compact(ranking_keys)).alias("shelf")
    )
    totals = exploded.groupBy("shelf").agg(F.sum("buyers").alias("all_buyers"))
    order_by = [desc("buyers"), "product"]
    ranked = with_blockwise_running_aggregates(
        exploded, ["shelf"], order_by, place=running_sum(lit(1))
    )
    share = (col("buyers") / col("all_buyers")).alias("share")
    return skew_join(ranked, totals, "shelf").select("product", "shelf", "place", share)


def _build_product_features(rankings: DataFrame) -> DataFrame:
    """Return one row per product with its rank and share overall and in its category, if any."""
    is_overall = col("shelf") == _ALL_PRODUCTS
    overall = (
        rankings.where(is_overall)
        .drop("shelf")
        .toDF("product", "overall_place", "overall")
    )
    by_category = rankings.where(~is_overall).toDF(
        "product", "category", "category_place", "share"
    )
    return overall.join(by_category, "product", "left")


def _explode_rankings(products: DataFrame) -> DataFrame:
    """Explode each row into one per ranking (``shelf``), with the product's rank (``place``)."""
    overall = struct(
        lit(_ALL_PRODUCTS).alias("shelf"), col("overall_place").alias("place")
    )
    by_category = struct(
        col("category").alias("shelf"), col("category_place").alias("place")
    )
    return products.select("*", inline(array(overall, by_category))).where(
        all_not_null("shelf")
    )


def _build_user_profiles(
    owned: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Count owned products per customer and ranking, and collect their ranks within ``top_n``."""
    owned_ranks = collect_list(when(col("place") < top_n, col("place"))).alias("taken")
    ranked = _explode_rankings(skew_join(owned, products, "product"))
    return ranked.groupBy("person", "shelf").agg(count("*").alias("count"), owned_ranks)


def _rules(order_items: DataFrame) -> DataFrame:
    """Mine association rules from ``bought`` to ``product``, each with a score ``bonus``.

    An order of n products gives each pair a weight of 1 / (n - 1), so bulk orders add little to any
    pair. Confidence is the pair's total weight, minus the largest (which may be noise), per order
    of the antecedent product. Orders whose weight is below the minimum confidence cannot form a
    rule alone, so they are not expanded into pairs; they only add weight to existing pairs.
    """
    order_groups = Groups.measure(
        order_items, "order_id", limit=int(1 / _MIN_CONFIDENCE) + 1
    )
    small_orders, large_orders = order_groups.split(order_items)
    baskets = small_orders.groupBy("order_id").agg(
        collect_list("product").alias("products")
    )
    basket_pairs = (
        baskets.withColumn("bought", explode("products"))
        .withColumn("product", explode("products"))
        .where("bought < product")
    )
    # Co-occurrence weights are symmetric, so each pair is counted once.
    pair_keys = ["bought", "product"]
    weight = _cooccurrence_weight(size("products"))
    pairs = materialize(
        basket_pairs.groupBy(*pair_keys).agg(
            (F.sum(weight) - F.max(weight)).alias("vote")
        )
    )
    pair_weights = pairs.where("vote > 0")
    if large_orders is not None:
        pair_weights = union_all(
            [
                pair_weights,
                _get_large_order_cooccurrences(pairs.select(*pair_keys), large_orders),
            ]
        )
        pair_weights = pair_weights.groupBy(*pair_keys).agg(F.sum("vote").alias("vote"))
    directed_pairs = pair_weights.union(
        pair_weights.select("product", "bought", "vote")
    )
    order_counts = order_items.groupBy(col("product").alias("bought")).count()
    confidence = col("vote") / _FIXED_POINT_SCALE / (col("count") + _PRIOR_ORDERS)
    rules = skew_join(directed_pairs, order_counts, "bought").where(
        confidence >= _MIN_CONFIDENCE
    )
    rules = materialize(
        rules.select(
            *pair_keys, _to_fixed_point(_BONUS_WEIGHT * confidence).alias("bonus")
        )
    )
    release_materialized(pairs)
    return rules


def _cooccurrence_weight(order_size: Column) -> Column:
    return _to_fixed_point(try_divide(lit(1), order_size - 1))


def _get_large_order_cooccurrences(
    pairs: DataFrame, large_orders: DataFrame
) -> DataFrame:
    """Return a weight (``vote``) per pair for each large order that contains both products.

    Only orders of the less frequent product are searched. A best seller appears in many pairs and
    many large orders, so joining the two would grow quadratically with its sales.
    """
    large_orders = materialize(large_orders)
    counts = large_orders.groupBy("product").count()
    pairs = skew_join(pairs, counts.toDF("bought", "bought_count"), "bought")
    by_frequency = when(col("bought_count") <= col("count"), array("bought", "product"))
    by_frequency = by_frequency.otherwise(array("product", "bought"))
    probe_pairs = skew_join(pairs, counts, "product").select(
        by_frequency[0].alias("rarer"), by_frequency[1].alias("product")
    )
    candidates = skew_join(
        probe_pairs, large_orders.withColumnRenamed("product", "rarer"), "rarer"
    )
    matches = skew_join(candidates, large_orders, large_orders.columns, "left_semi")
    order_weights = large_orders.groupBy("order_id").agg(
        _cooccurrence_weight(count("*")).alias("vote")
    )
    return skew_join(matches, order_weights, "order_id").select(
        least("rarer", "product").alias("bought"),
        greatest("rarer", "product").alias("product"),
        "vote",
    )


def _recommend_from_top_ranks(
    profiles: DataFrame, products: DataFrame, offers: int
) -> DataFrame:
    """Return each customer's best candidates from the top of their rankings, ignoring bonuses."""
    top_n = offers + _EXTRA_RANKS
    top_products = materialize(_explode_rankings(products).where(col("place") < top_n))
    if top_products.count() <= _MAX_BROADCAST_RANKS:
        top_products = broadcast(top_products)
    else:
        top_products = top_products.hint("merge")
    ranks = sequence(lit(0).cast("long"), size("taken") + offers - 1)
    category_count = when(col("shelf") != _ALL_PRODUCTS, col("count")).alias("count")
    unowned_rank = explode(array_except(ranks, "taken")).alias("place")
    candidates = profiles.select(
        "person", "shelf", category_count, unowned_rank, lit(0).alias("bonus")
    )
    scored = _score_candidates(candidates.join(top_products, ["shelf", "place"]))
    # A product appears in at most two rankings, so 2 * offers rows suffice before deduplication.
    return _select_top_k(
        _deduplicate_candidates(_select_top_k(scored, 2 * offers)), offers
    )


def _get_fallback_ranks(profiles: DataFrame, offers: int) -> DataFrame:
    """Return extra ranks for customers who own too many top-ranked products to fill ``offers``."""
    last_rank = col("count") + offers - 1
    # Explode in chunks so that a bulk buyer's ranks do not end up in a single array or task.
    chunk_starts = explode(
        sequence(lit(offers + _EXTRA_RANKS), last_rank, lit(_RANKS_PER_ROW))
    )
    fallback_profiles = profiles.where(size("taken") > _EXTRA_RANKS)
    chunks = fallback_profiles.withColumn("start", chunk_starts).repartition(
        "person", "start"
    )
    ranks = sequence("start", least(last_rank, col("start") + _RANKS_PER_ROW - 1))
    return chunks.select("person", "shelf", explode(ranks).alias("place")).hint("merge")
