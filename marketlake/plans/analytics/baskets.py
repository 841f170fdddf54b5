"""Market basket analysis. A basket is the set of distinct products in an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from marketlake.operators.basket_graph import BasketGraph
from marketlake.operators.itemsets import frequent_itemsets
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize


def _materialize_basket_items(source: Source) -> DataFrame:
    return materialize(entities.baskets(source).toDF("basket", "item"))


def products_bought_together(
    spark: SparkSession, source: SourceLike, min_baskets: int = 3
) -> DataFrame:
    """Return frequently co-purchased product pairs with their lift.

    A pair must appear ``together`` in at least ``min_baskets`` orders. A ``lift`` of 1 means the
    products co-occur as often as expected if they were bought independently.
    """
    basket_items = _materialize_basket_items(open_source(spark, source))
    item_counts, pairs = frequent_itemsets(basket_items, min_baskets, max_size=2)
    pair_counts = pairs.toDF("product_a", "product_b", "together")
    for side in "ab":
        join_key = f"product_{side}"
        pair_counts = skew_join(
            pair_counts, item_counts.toDF(join_key, f"baskets_{side}"), join_key
        )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = (col("together") * total_baskets / lift_denominator).alias("lift")
    return pair_counts.select(
        "product_a", "product_b", "together", "baskets_a", "baskets_b", lift
    )


def frequent_bundles(
    spark: SparkSession, source: SourceLike, min_baskets: int = 5
) -> DataFrame:
    """Return frequent itemsets of three or four products that could be stocked as bundles.

    Products are listed in ascending order, and ``product_4`` is null for three-product bundles.
    """
    basket_items = _materialize_basket_items(open_source(spark, source))
    *_, triples, quadruples = frequent_itemsets(basket_items, min_baskets, max_size=4)
    bundles = quadruples.unionByName(triples, allowMissingColumns=True)
    return bundles.toDF("product_1", "product_2", "product_3", "product_4", "baskets")


def copurchase_rank(
    spark: SparkSession, source: SourceLike, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-purchase graph to show which stockouts affect the most products.

    Two products are ``neighbours`` if they share an order, and their edge weight grows with the
    number of shared orders. ``centrality`` sums to 1 over all products that have neighbours.
    """
    graph = BasketGraph(_materialize_basket_items(open_source(spark, source)))
    return graph.measures(steps, damping).toDF("product_id", "neighbours", "centrality")
