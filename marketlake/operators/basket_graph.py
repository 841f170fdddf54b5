"""Item co-occurrence graph, in which items are connected by the baskets they share.

Edges are materialized only for small baskets, where an item has a bounded number of neighbours.
The edge count is quadratic in basket size, so large baskets are kept as membership lists, and each
metric computes their exact contribution from aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    expr,
    getbit,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from marketlake.operators.frames import union_all
from marketlake.operators.groups import Groups
from marketlake.operators.itemsets import ITEMS_PER_BASKET
from marketlake.operators.joins import skew_join
from marketlake.workspace import release_materialized, materialize, run_concurrently

# Iterations in one plan reuse one shuffle of the edges; longer plans take too long to optimise.
_STEPS_PER_PLAN = 5
# The size of Spark's bitmaps.
_BITMAP_BITS = 32_768


class BasketGraph:
    """Co-occurrence graph built from distinct, non-null ``basket`` and ``item`` pairs.

    An edge's weight is the number of baskets its two items share. The edges are read many times,
    so item names are encoded as numeric ids internally.
    """

    def __init__(self, members: DataFrame, items_per_basket: int = ITEMS_PER_BASKET):
        names = members.select(col("item").alias("name")).distinct()
        self._names, baskets = run_concurrently(
            members.sparkSession,
            lambda: materialize(
                names.withColumn("item", monotonically_increasing_id())
            ),
            lambda: Groups.measure(members, "basket", limit=items_per_basket),
        )
        encoded = skew_join(
            members.withColumnRenamed("item", "name"), self._names, "name"
        )
        small, large = baskets.split(encoded.drop("name"))
        pairs = small.join(small.withColumnRenamed("item", "partner"), "basket")
        edges = pairs.where(col("item") != col("partner")).groupBy("item", "partner")
        self._links = materialize(edges.agg(count("*").alias("weight")))
        self._large = None if large is None else _number_baskets(large)

    def measures(self, steps: int, damping: float) -> DataFrame:
        """Return each connected ``item`` with its ``degree`` and its PageRank as ``rank``."""
        metrics = self._degrees().join(self._page_rank(steps, damping), "item")
        with_names = metrics.join(self._names, "item")
        return with_names.select(col("name").alias("item"), "degree", "rank")

    def _page_rank(self, steps: int, damping: float) -> DataFrame:
        edges = self._links
        weights = self._links.select("item", "weight")
        if self._large is not None:
            # Model each large basket as a virtual node that forwards contributions to all members.
            # A negative self-loop cancels the contribution that returns to the sender.
            edges = edges.union(self._large.select("item", "basket", lit(1)))
            edges = edges.union(self._large.select("item", "item", lit(-1)))
            weights = weights.union(self._large.select("item", col("size") - 1))
        strengths = materialize(
            weights.groupBy("item").agg(F.sum("weight").alias("strength"))
        )
        share = (col("weight") / col("strength")).alias("share")
        transitions = skew_join(edges, strengths, "item").select(
            "item", "partner", share
        )

        uniform_rank = 1 / max(strengths.count(), 1)
        ranks = strengths.select("item", lit(uniform_rank).alias("rank"))
        checkpoint = ranks
        for step in range(steps):
            if step and step % _STEPS_PER_PLAN == 0:
                ranks = materialize(ranks)
                release_materialized(checkpoint)
                checkpoint = ranks
            by_target = skew_join(transitions, ranks, "item").groupBy("partner")
            contributions = by_target.agg(
                F.sum(col("share") * col("rank")).alias("amount")
            )
            rank = (1 - damping) * uniform_rank + damping * col("amount")
            ranks = self._pass_on(contributions, strengths).select(
                "item", rank.alias("rank")
            )
        return ranks

    def _pass_on(self, contributions: DataFrame, items: DataFrame) -> DataFrame:
        """Sum each item's direct contributions and those via its large baskets into ``amount``."""
        if self._large is None:
            return contributions.withColumnRenamed("partner", "item")
        routes = self._large.select("basket", "item").union(
            items.select("item", "item")
        )
        routed = skew_join(routes.toDF("partner", "item"), contributions, "partner")
        return routed.groupBy("item").agg(F.sum("amount").alias("amount"))

    def _degrees(self) -> DataFrame:
        if self._large is None:
            return self._links.groupBy("item").agg(count("*").alias("degree"))
        return materialize(_degrees_with_large_baskets(self._links, self._large))


def _number_baskets(members: DataFrame) -> DataFrame:
    """Add each basket's ``size`` and assign it a negative id that cannot collide with item ids."""
    sizes = members.groupBy("basket").agg(count("*").alias("size"))
    basket_ids = materialize(
        sizes.withColumn("number", -1 - monotonically_increasing_id())
    )
    joined = skew_join(members, basket_ids, "basket")
    return materialize(joined.select(col("number").alias("basket"), "item", "size"))


def _degrees_with_large_baskets(
    edges: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Count each item's neighbours in large baskets, plus those found only in small baskets.

    Large basket membership is encoded as bitmaps, whose union over an item's baskets is counted but
    never materialized. Items in exactly the same large baskets form an equivalence class
    (``family``), and the union is computed once per class.
    """
    item_index = materialize(_group_equivalent_items(large_baskets))
    members = skew_join(large_baskets, item_index, "item")
    bitmaps = members.groupBy("basket", "page").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    class_baskets = members.where(col("item") == col("family")).select(
        "family", "basket"
    )
    pages = skew_join(class_baskets, bitmaps, "basket").groupBy("family", "page")
    class_bitmaps = pages.agg(bitmap_or_agg("bitmap").alias("bitmap"))
    class_degrees = class_bitmaps.groupBy("family").agg(
        (F.sum(bitmap_count("bitmap")) - 1).alias("partners")
    )

    neighbour_bits = item_index.select(col("item").alias("partner"), "page", "bit")
    class_edges = skew_join(edges, item_index.select("item", "family"), "item")
    probed = skew_join(
        skew_join(class_edges, neighbour_bits, "partner"),
        class_bitmaps,
        ["family", "page"],
    )
    byte = expr(
        "CAST(conv(hex(substring(bitmap, INT(bit div 8) + 1, 1)), 16, 10) AS INT)"
    )
    double_counted = getbit(byte, col("bit").cast("int") % 8)
    partial_degrees = [
        skew_join(item_index, class_degrees, "family").select("item", "partners"),
        edges.select("item", lit(1).alias("partners")),
        probed.select("item", (-double_counted).alias("partners")),
    ]
    return (
        union_all(partial_degrees)
        .groupBy("item")
        .agg(F.sum("partners").alias("degree"))
    )


def _group_equivalent_items(large_baskets: DataFrame) -> DataFrame:
    """Assign each item a bitmap position and ``family``, the minimum item id with its basket set.

    Sets of large baskets are compared by a 128-bit digest to avoid collecting a hot item's baskets.
    Items are ordered by their largest basket, so that a basket's members span few bitmap pages.
    """
    digest_halves = [bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2)]
    items = large_baskets.groupBy("item").agg(
        array(*digest_halves).alias("baskets"),
        F.max(struct("size", "basket")).alias("largest"),
    )
    classes = items.groupBy("baskets").agg(F.min("item").alias("family"))
    sorted_items = skew_join(items, classes, "baskets").orderBy("largest", "item")
    return sorted_items.withColumn("place", monotonically_increasing_id()).selectExpr(
        "item",
        "family",
        f"place div {_BITMAP_BITS} AS page",
        f"place % {_BITMAP_BITS} AS bit",
    )
