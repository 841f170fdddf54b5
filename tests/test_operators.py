"""Compare the generic operators with brute-force results, using low limits to force group splits."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, md5

from marketlake.operators.basket_graph import BasketGraph
from marketlake.operators.bloom import BloomFilter
from marketlake.operators.components import connected_components
from marketlake.operators.encoding import target_encode
from marketlake.operators.frames import literal_rows
from marketlake.operators.groups import Groups, skew_left_join
from marketlake.operators.itemsets import frequent_itemsets
from marketlake.operators.joins import not_in_rows, find_orphan_rows, skew_join
from marketlake.operators.proximity import neighbourhoods
from marketlake.operators.quantiles import medians, quantile_scores, quantiles
from marketlake.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_rows, recorded_writes, collect_sorted_rows


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize(
    ("parent_keys", "orphans", "not_in"),
    [
        (["1", "1"], ["3", "3"], ["3", "3"]),
        (["1", None], ["3", "3"], []),
        ([], ["1", "3", "3"], ["1", "3", "3", None]),
    ],
)
def test_orphan_rows_and_not_in_handle_nulls_differently(
    spark, parent_keys, orphans, not_in
):
    child = literal_rows(spark, zip(["1", "3", "3", None]), "key string")
    parent = literal_rows(spark, zip(parent_keys), "key string")
    assert_rows(find_orphan_rows(child, parent, "key"), zip(orphans))
    assert_rows(not_in_rows(child, parent, "key"), zip(not_in))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), "id")


@pytest.mark.usefixtures("small_groups")
def test_skew_left_join_matches_plain_left_join(spark):
    left_keys = ["hot", "hot", "cold", "alone", None]
    left = literal_rows(spark, enumerate(left_keys), "a int, key string")
    right_keys = ["hot"] * 9 + ["cold"] + ["unknown", None] * 5
    right = literal_rows(spark, enumerate(right_keys), "b int, key string")
    assert_rows(
        skew_left_join(left, right, "key"),
        collect_sorted_rows(left.join(right, "key", "left")),
    )


def test_split_handles_many_oversized_groups(spark):
    df = spark.range(3_001).select(expr("id div 2").alias("key"))
    regular_df, oversized_df = Groups.measure(df, "key", limit=1).split(df)
    assert (regular_df.count(), oversized_df.count()) == (1, 3_000)


@pytest.mark.usefixtures("small_groups")
def test_running_aggregates_over_preceding_rows(spark, chance):
    keys = ["hot"] * 60 + ["warm"] * 5 + ["a", "a", "b"]
    rows = [
        (key, position, chance.choice([None, *range(-5, 9)]))
        for position, key in enumerate(keys)
    ]
    df = literal_rows(spark, rows, "key string, at int, value bigint")
    aggregates = {
        "total": running_sum("value"),
        "most": running_max("value"),
        "least": running_min("value"),
    }
    result = with_running_aggregates(
        df, Groups.measure(df, "key"), [desc("at")], **aggregates
    )

    def compute_expected_row(key, position, value):
        preceding = [
            v for k, pos, v in rows if k == key and pos > position and v is not None
        ]
        return (
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
        )

    assert_rows(result, itertools.starmap(compute_expected_row, rows))


@pytest.mark.usefixtures("small_groups")
def test_medians(spark, chance):
    groups = {
        size: [(float(chance.randrange(4)), chance.uniform(-9, 9)) for _ in range(size)]
        for size in (*range(1, 12), 50, 51)
    }
    rows = [(key, *values) for key, group in groups.items() for values in group]
    df = literal_rows(spark, rows, "key int, tied double, spread double")
    assert_rows(
        medians(df, Groups.measure(df, "key"), ["tied", "spread"]),
        [(key, *map(statistics.median, zip(*group))) for key, group in groups.items()],
    )


@pytest.mark.usefixtures("small_groups")
def test_ties_share_a_quantile_score(spark):
    values = [-4, 1, 1, 1, 1, 1, 1, 2, 3, 9]
    scored = quantile_scores(
        literal_rows(spark, zip(values), "v int"), 5, score=col("v")
    )
    assert_rows(scored, zip(values, [1, 1, 1, 1, 1, 1, 1, 4, 5, 5]))


def _reference_components(nodes, edges) -> list[tuple]:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in component.items()]


@pytest.mark.parametrize("edges_per_chunk", [1, 25, 10_000])
def test_connected_components(spark, chance, edges_per_chunk):
    nodes = ["", "é", "\N{PACKAGE}", "￮", *(f"n{n}" for n in range(200))]
    chance.shuffle(nodes)
    chain_edges = list(itertools.pairwise(nodes[:70]))
    star_edges = [(node, nodes[70]) for node in nodes[70:120]]
    random_edges = [tuple(chance.choices(nodes[120:], k=2)) for _ in range(60)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    result = connected_components(
        literal_rows(spark, zip(nodes), "id string"),
        literal_rows(spark, chance.sample(edges, len(edges)), "a string, b string"),
        edges_per_chunk,
    )
    assert_rows(result, _reference_components(nodes, edges))


def _haversine_km(start, end) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*start, *end))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


@pytest.mark.parametrize("points_per_cell", [8, 1_000])
def test_neighbourhoods_in_a_city_at_the_pole_and_across_the_date_line(
    spark, chance, points_per_cell
):
    coords = [
        *((chance.gauss(-23.5, 0.15), chance.gauss(-46.6, 0.15)) for _ in range(250)),
        *((chance.uniform(89.6, 90), chance.uniform(-180, 180)) for _ in range(40)),
        *(
            (chance.random(), sign * chance.uniform(179.8, 180))
            for sign in [1, -1] * 20
        ),
        *[(0.0, 0.0)] * 30,
    ]
    rows = [(n, *coord, n % 7) for n, coord in enumerate(coords)]
    points = literal_rows(
        spark, rows, "id int, latitude double, longitude double, weight int"
    )
    partials_df = neighbourhoods(points, 25, points_per_cell)
    neighbours = {
        a: [b for b, q in enumerate(coords) if _haversine_km(p, q) <= 25]
        for a, p in enumerate(coords)
    }
    assert_rows(
        partials_df.groupBy("id").sum("points", "weight"),
        [(a, len(ids), sum(b % 7 for b in ids)) for a, ids in neighbours.items()],
    )
    all_pairs = [(a, b) for a, ids in neighbours.items() for b in ids]
    edges = collect_sorted_rows(partials_df.select("id", "least_id"))
    assert _reference_components(neighbours, edges) == _reference_components(
        neighbours, all_pairs
    )


def test_neighbourhoods_avoid_enumerating_pairs_in_dense_cluster(spark):
    jitter = col("id") * 1e-9
    points = spark.range(20_000).withColumns(
        {"latitude": 10 + jitter, "longitude": 20 - jitter, "weight": lit(1)}
    )
    row_count, pair_count = (
        neighbourhoods(points, 25).agg(F.count("*"), F.sum("points")).first()
    )
    assert pair_count == 20_000**2
    assert row_count <= 8 * 20_000


@pytest.fixture
def baskets(chance) -> list[list[int]]:
    sizes = [1, 1, *[2, 3, 4] * 8, 6, 6, 7, 9, 12, 14]
    return [sorted(chance.sample(range(16), size)) for size in sizes] + [
        [99],
        [*range(40, 49)],
    ]


def _make_basket_items(spark, baskets):
    rows = [
        (f"b{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return literal_rows(spark, rows, "basket string, item int")


@pytest.mark.parametrize(
    ("min_baskets", "items_per_basket", "baskets_per_item"),
    [(3, 100, 32), (3, 4, 3), (1, 4, 32)],
)
def test_frequent_itemsets(
    spark, baskets, min_baskets, items_per_basket, baskets_per_item
):
    basket_items = _make_basket_items(spark, baskets)
    levels = frequent_itemsets(
        basket_items, min_baskets, 4, items_per_basket, baskets_per_item
    )
    for size, level in enumerate(levels, start=1):
        subsets = (itertools.combinations(basket, size) for basket in baskets)
        counts = Counter(itertools.chain.from_iterable(subsets))
        expected = [
            (*items, count) for items, count in counts.items() if count >= min_baskets
        ]
        assert expected
        assert_rows(level, expected)


@pytest.mark.parametrize("items_per_basket", [100, 4, 1])
def test_basket_graph(spark, baskets, items_per_basket):
    adjacency = defaultdict(Counter)
    for a, b in (
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    ):
        adjacency[a][b] += 1
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(5):
        contribs = {
            b: ranks[b] / neighbours.total() for b, neighbours in adjacency.items()
        }
        ranks = {
            a: 0.15 / len(adjacency)
            + 0.85 * sum(contribs[b] * weight for b, weight in neighbours.items())
            for a, neighbours in adjacency.items()
        }
    graph = BasketGraph(_make_basket_items(spark, baskets), items_per_basket)
    expected = [
        (item, len(neighbours), ranks[item]) for item, neighbours in adjacency.items()
    ]
    assert_rows(graph.measures(steps=5, damping=0.85), expected)


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    basket_items = _make_basket_items(spark, [range(60_000), range(70_000), [1, 2]])
    _, pairs = frequent_itemsets(basket_items, min_baskets=3, max_size=2)
    assert_rows(pairs, [(1, 2, 3)])
    by_degree = (
        BasketGraph(basket_items).measures(steps=2, damping=0.85).groupBy("degree")
    )
    assert_rows(by_degree.agg(F.count("*"), F.sum("rank")), [(69_999, 70_000, 1.0)])


def test_writes_for_overlapping_large_baskets_do_not_exceed_input_size(spark, chance):
    baskets_by_item = [chance.sample(range(16), 6) for _ in range(1_000)]
    baskets = [
        [
            item
            for item, basket_ids in enumerate(baskets_by_item)
            if basket in basket_ids
        ]
        for basket in range(16)
    ]
    with recorded_writes() as writes:
        measures = BasketGraph(_make_basket_items(spark, baskets)).measures(
            steps=1, damping=0.85
        )
    cooccurring = (
        set().union(*(baskets[basket] for basket in basket_ids))
        for basket_ids in baskets_by_item
    )
    assert_rows(
        measures.select("item", "degree"),
        enumerate(len(items) - 1 for items in cooccurring),
    )
    assert max(row_count for _, row_count in writes) <= 6_000


def test_large_baskets_with_low_overlap_generate_no_candidate_pairs(spark):
    indices = range(300)
    grid_baskets = [[300 * row + column for column in indices] for row in indices]
    grid_baskets += [[300 * row + column for row in indices] for column in indices]
    grid_baskets += [
        [300 * row + (row + shift) % 300 for row in indices] for shift in indices
    ]
    with recorded_writes() as writes:
        _, pairs = frequent_itemsets(
            _make_basket_items(spark, [*grid_baskets, [0, 1], [0, 1]]), 3, max_size=2
        )
    assert_rows(pairs, [(0, 1, 3)])
    assert max(row_count for _, row_count in writes) <= 270_004


@pytest.mark.usefixtures("small_groups")
def test_quantiles_are_interpolated_in_groups_of_any_size(spark, chance):
    sizes = {"two": 2, "few": 3, "many": 40}
    values = {
        key: [float(chance.randrange(25)) for _ in range(n)] for key, n in sizes.items()
    }
    rows = [(key, value) for key, group in values.items() for value in group] + [
        ("none", None)
    ]
    rows = literal_rows(spark, rows, "key string, value double")
    deciles = {
        key: statistics.quantiles(v, n=10, method="inclusive")
        for key, v in values.items()
    }
    assert_rows(
        quantiles(rows, Groups.measure(rows, "key"), "value", middle=0.5, high=0.9),
        [
            (key, sizes[key], cut_points[4], cut_points[8])
            for key, cut_points in deciles.items()
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).select("id", md5(col("id").cast("string")).alias("key"))
    absent = BloomFilter.of(keys.where("id < 30000"), "key").certainly_absent(
        keys, "key"
    )
    min_id, absent_count = absent.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 30_000
    assert absent_count > 0.995 * 30_000


def test_target_encoding_is_leave_one_out(spark):
    rows = [("a", 1.0), ("a", 0.0), ("a", None), ("b", None), (None, 1.0)]
    encoded = target_encode(
        literal_rows(spark, rows, "key string, y double"), ["key"], "y", 0.2, 1
    )
    assert_rows(
        encoded, [(*row, mean) for row, mean in zip(rows, [0.1, 0.6, 0.4, 0.2, 0.2])]
    )
