"""Frequent itemset mining with exact support counts for baskets of any size.

Itemsets grow one item at a time: two frequent itemsets that differ only in their last item and
co-occur in a basket form a candidate. Only regular-sized baskets are self-joined directly, which
bounds the fan-out per item, and their pairs are counted without being materialized.

Large baskets are searched only for candidate pairs. A frequent pair co-occurs either in a regular
basket, which makes it a candidate, or in ``n`` large ones, where ``n`` is the minimum support. In
that case one shared basket is outside the ``n - 1`` largest of either item, and another is outside
the ``n - 2`` largest, so pairing the few items common to two such baskets finds the pair.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
)

from marketlake.operators.frames import union_all
from marketlake.operators.groups import Groups
from marketlake.operators.joins import skew_join
from marketlake.workspace import materialize

ITEMS_PER_BASKET = 256
# Items in more large baskets than this are paired directly instead of by intersecting baskets.
BASKETS_PER_ITEM = 32


def item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's items, in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    items_per_basket: int = ITEMS_PER_BASKET,
    baskets_per_item: int = BASKETS_PER_ITEM,
) -> Iterator[DataFrame]:
    """Yield itemsets in at least ``min_baskets`` baskets, one table per size up to ``max_size``.

    ``basket_items`` holds distinct, non-null ``basket`` and ``item`` pairs. Each table has the
    columns ``item_1`` to ``item_<size>``, and ``baskets``. The last two arguments affect only the
    query plan.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    occurrences = basket_items.select("basket", col("item").alias("item_1"))
    for size in range(1, max_size + 1):
        items = item_columns(size)
        counts = occurrences.groupBy(*items).agg(count("*").alias("baskets"))
        frequent = counts.where(col("baskets") >= min_baskets)
        yield frequent
        if size == max_size:
            return
        pruned = materialize(skew_join(occurrences, frequent, items, "left_semi"))
        baskets = Groups.measure(pruned, "basket", *items[:-1], limit=items_per_basket)
        regular, large = baskets.split(pruned) if min_baskets > 1 else (pruned, None)
        occurrences = _extend_itemsets(regular, regular, size)
        if large is not None:
            extended = _extend_in_large_baskets(
                regular, large, size, min_baskets, baskets_per_item
            )
            occurrences = occurrences.unionByName(extended)


def _extend_itemsets(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    *prefix, last, added = item_columns(size + 1)
    join_keys = ["basket", *prefix]
    suffixes = right.select(*join_keys, col(last).alias(added))
    return (
        left.select(*join_keys, last)
        .join(suffixes, join_keys)
        .where(col(last) < col(added))
    )


def _extend_in_large_baskets(
    regular: DataFrame,
    large: DataFrame,
    size: int,
    min_baskets: int,
    baskets_per_item: int,
) -> DataFrame:
    """Return all large-basket occurrences of candidate itemsets with ``size + 1`` items."""
    *prefix, last, added = item_columns(size + 1)
    items = [*prefix, last]
    large_support = materialize(large.groupBy(*items).agg(count("*").alias("reach")))
    basket_ranks = _largest_baskets(large, size, min_baskets - 1)

    def with_support_key(df: DataFrame) -> DataFrame:
        """Prefix the last item with its large-basket support, so the rarer item sorts first."""
        sort_key = struct("reach", col(last).alias("item"))
        return skew_join(df, large_support, items).withColumn(last, sort_key)

    large = materialize(
        with_support_key(skew_join(large, basket_ranks, ["basket", *items], "left"))
    )
    frequent = large.where(col("reach") >= min_baskets)
    is_rare = col("reach") <= baskets_per_item
    tail = frequent.where(col("place").isNull())
    rare_tail = frequent.where(
        is_rare & coalesce(col("place") == min_baskets - 1, lit(True))
    )
    overlaps = (
        rare_tail.join(rare_tail.select(*items, col("basket").alias("other")), items)
        .where(col("basket") < col("other"))
        .withColumn("basket", struct("basket", "other"))
    )
    keyed_regular = with_support_key(regular)
    inputs = (
        (keyed_regular, keyed_regular),
        (overlaps, overlaps),
        (tail, tail.where(~is_rare)),
    )
    candidates = union_all(
        _extend_itemsets(*dfs, size).drop("basket") for dfs in inputs
    ).distinct()

    partial_matches = skew_join(candidates, large.select("basket", *items), items)
    suffixes = large.select("basket", *prefix, col(last).alias(added))
    pair = (col(last)["item"], col(added)["item"])
    return skew_join(partial_matches, suffixes, suffixes.columns, "left_semi").select(
        "basket", *prefix, least(*pair).alias(last), greatest(*pair).alias(added)
    )


def _largest_baskets(occurrences: DataFrame, size: int, top_n: int) -> DataFrame:
    """Return each itemset's ``top_n`` largest baskets, with a 1-based rank in ``place``."""
    items = item_columns(size)
    basket_keys = ["basket", *items[:-1]]
    with_sizes = skew_join(
        occurrences, occurrences.groupBy(*basket_keys).count(), basket_keys
    )
    # Spark applies a row_number limit in every task before the shuffle, so hot itemsets stay small.
    rank = row_number().over(
        Window.partitionBy(*items).orderBy(desc("count"), "basket")
    )
    return (
        with_sizes.withColumn("place", rank).where(col("place") <= top_n).drop("count")
    )
