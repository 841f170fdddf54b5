"""Tests for model accuracy on held-out data and for leakage of that data into training.

The review texts in this module are synthetic.
"""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest

from marketlake import schemas
from marketlake.plans.models import recommendations
from marketlake.plans.models.delivery import delivery_promise_model
from marketlake.plans.models.demand import category_demand_forecast
from marketlake.plans.models.hubs import delivery_hub_clusters
from marketlake.plans.models.recommendations import product_recommendations
from marketlake.plans.models.review_risk import low_review_risk_model
from marketlake.plans.models.review_text import (
    review_complaint_topics,
    review_text_score_model,
)
from marketlake.plans.models.weights import (
    product_weight_imputation,
    provisional_reorder_status,
)
from marketlake.workspace import materialize
from tests.support import (
    assert_rows,
    query_reference_rows,
    measure_join_rows,
    make_item_row,
    make_source,
    collect_sorted_rows,
    run_jobs,
    run_sql,
)

HELD_OUT_CONDITION = "right({}, 1) IN ('0', '1', '2')"
MODELS = (
    category_demand_forecast,
    delivery_hub_clusters,
    delivery_promise_model,
    low_review_risk_model,
    product_recommendations,
    product_weight_imputation,
    review_complaint_topics,
    review_text_score_model,
)


@pytest.fixture(scope="module")
def output_of(spark, any_source):
    """Run all models on the source and return a function that gets a model's sorted output rows."""
    results = run_jobs(spark, {model.__name__: any_source for model in MODELS})
    return lambda model: collect_sorted_rows(results[model.__name__].result())


def test_forecast_beats_weekly_seasonal_naive_baseline(any_source, output_of):
    sql = """SELECT product_category_name, purchase_at::DATE - DATE '2025-12-04', count(*)
             FROM timed_sales JOIN each_product USING (product_id)
             WHERE product_category_name IS NOT NULL GROUP BY ALL"""
    sales = Counter(
        {
            (category, day): count
            for category, day, count in query_reference_rows(any_source, sql)
        }
    )
    rows = output_of(category_demand_forecast)
    forecast = {(category, day.day - 4): value for category, day, _, value in rows}
    assert len(rows) == len(forecast)
    assert set(forecast) == {
        (c, horizon) for c, day in sales if day < 0 for horizon in range(28)
    }
    assert [row[2] for row in rows] == [sales[key] for key in forecast]
    assert all(0 <= value < math.inf for value in forecast.values())
    if (actual_total := sum(row[2] for row in rows)) >= 2_000:
        assert sum(forecast.values()) == pytest.approx(actual_total, rel=0.2)
        squared_error = sum(
            (sales[key] - value) ** 2 for key, value in forecast.items()
        )
        assert squared_error < sum(
            (sales[c, day] - sales[c, day % 7 - 7]) ** 2 for c, day in forecast
        )


def test_forecast_uses_sales_older_than_one_year(spark, tmp_path):
    days = [
        dt.date(2025, 12, 4) - dt.timedelta(days=days_ago) for days_ago in range(1, 500)
    ]
    orders = [(str(day), None, None, f"{day} 12:00:00") for day in days]
    products = [("p", "toys")]

    def forecast_total_sales(older_daily_sales: int) -> float:
        sale_dates = days[:400] * 3 + days[400:] * older_daily_sales
        items = [make_item_row(str(day), "p") for day in sale_dates]
        source = make_source(
            tmp_path, raw_products=products, raw_orders=orders, raw_items=items
        )
        return (
            category_demand_forecast(spark, source)
            .groupBy()
            .sum("forecast_sales")
            .first()[0]
        )

    assert forecast_total_sales(2) > forecast_total_sales(3) == pytest.approx(3 * 28)


def test_delivery_promises_meet_coverage_and_beat_constant_baseline(
    any_source, output_of
):
    sql = """SELECT order_id, if(days >= 0, days, NULL), purchase_at >= '2025-07-01'
             FROM (SELECT order_id, purchase_at,
                          (min(epoch_us(delivered_at)) - epoch_us(purchase_at)) / 86400e6 AS days
                   FROM each_order LEFT JOIN shipments USING (order_id)
                   WHERE purchase_at IS NOT NULL GROUP BY 1, 2)"""
    orders = query_reference_rows(any_source, sql)
    rows = output_of(delivery_promise_model)
    assert Counter(row[:2] for row in rows) == Counter(
        order[:2] for order in orders if order[2]
    )
    assert all(0 < row[2] < math.inf for row in rows)
    if (
        len(
            train_days := [
                days for _, days, is_held_out in orders if days and not is_held_out
            ]
        )
        >= 2_000
    ):
        actual, promised = np.array([row[1:] for row in rows if row[1] is not None]).T
        quantile_losses = [
            np.maximum(9 * (actual - predicted), predicted - actual).mean()
            for predicted in (promised, np.quantile(train_days, 0.9))
        ]
        assert 0.86 <= np.mean(actual <= promised) <= 0.94
        assert quantile_losses[0] <= 0.85 * quantile_losses[1]


def test_text_score_model_beats_mean_baseline(any_source, output_of):
    sql = f"""SELECT review_id, order_id,
                     if(review_score SIMILAR TO ' *[1-5] *', review_score, NULL)::INT AS score,
                     score IS NOT NULL AND NOT {HELD_OUT_CONDITION.format("review_id")}
              FROM raw_reviews WHERE review_id IS NOT NULL AND review_comment_message IS NOT NULL"""
    reviews = query_reference_rows(any_source, sql)
    rows = output_of(review_text_score_model)
    assert Counter(row[:3] for row in rows) == Counter(
        r[:3] for r in reviews if not r[3]
    )
    assert all(1 <= row[3] <= 5 for row in rows)
    if (
        len(
            train_scores := [
                score for _, _, score, is_training in reviews if is_training
            ]
        )
        >= 1_000
    ):
        actual, predicted = np.array([row[2:] for row in rows if row[2]]).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.7 * np.abs(actual - np.mean(train_scores)).mean()
        )


def test_text_score_model_handles_missing_score_classes(spark, tmp_path):
    reviews = [
        ("a", "o", "2", None, "llegó roto"),
        ("b", "o", "5", None, "excelente"),
        ("c", "o", None, None, "LLEGO ROTO"),
        ("d", "o", "", None, "Excelente"),
    ]
    source = make_source(tmp_path, raw_reviews=reviews)
    predictions_df = review_text_score_model(spark, source).select(
        "review_id", "predicted_score"
    )
    assert_rows(predictions_df, [("c", 2.0), ("d", 5.0)])


def test_low_rated_orders_get_higher_risk_scores(any_source, output_of):
    sql = """SELECT order_id, min(score) <= 2, purchase_at >= '2025-07-01'
             FROM each_rating JOIN each_order USING (order_id)
             WHERE purchase_at IS NOT NULL GROUP BY ALL"""
    orders = query_reference_rows(any_source, sql)
    rows = output_of(low_review_risk_model)
    assert [row[:2] for row in rows] == [order[:2] for order in orders if order[2]]
    assert all(0 <= row[2] <= 1 for row in rows)
    if len(orders) - len(rows) >= 1_000:
        positive_scores, negative_scores = (
            [risk for _, is_low, risk in rows if is_low == label]
            for label in (True, False)
        )
        roc_auc = np.searchsorted(
            sorted(negative_scores), positive_scores
        ).mean() / len(negative_scores)
        assert roc_auc >= 0.65


def test_weight_imputation_beats_median_baseline(any_source, output_of):
    sql = f"""SELECT product_id, weight_g,
                     weight_g IS NOT NULL AND NOT {HELD_OUT_CONDITION.format("product_id")}
              FROM each_product SEMI JOIN finite_sales USING (product_id)"""
    products = query_reference_rows(any_source, sql)
    rows = output_of(product_weight_imputation)
    assert Counter(row[:2] for row in rows) == Counter(
        p[:2] for p in products if not p[2]
    )
    assert all(0 < row[2] < math.inf for row in rows)
    if (
        len(
            train_weights := [
                weight for _, weight, is_training in products if is_training
            ]
        )
        >= 1_000
    ):
        actual, predicted = np.log([row[1:] for row in rows if row[1]]).T
        baseline_mae = np.abs(
            actual - math.log(statistics.median(train_weights))
        ).mean()
        assert np.abs(actual - predicted).mean() <= 0.6 * baseline_mae


def test_product_with_missing_weight_gets_provisional_status(spark, tmp_path):
    source = make_source(
        tmp_path,
        raw_products=[
            ("weighed", "toys", "4"),
            ("unweighed", "toys", "n/a"),
            ("unsold", "toys"),
        ],
        raw_items=[
            make_item_row("o1", "weighed"),
            *[make_item_row("o1", "unweighed")] * 3,
        ],
    )
    assert_rows(
        provisional_reorder_status(spark, source),
        [("unweighed", 4.0, 3, 0.75, "URGENTE")],
    )


def test_provisional_status_uses_weight_imputed_from_freight(spark, tmp_path):
    freight_by_product = {f"weighed {grams}g": grams for grams in range(2, 60)} | {
        "light": 3,
        "heavy": 50,
    }
    products = [
        (p, "toys", str(f) if "weighed" in p else None)
        for p, f in freight_by_product.items()
    ]
    items = [
        ("o1", "1", product, "s", "10", str(freight))
        for product, freight in freight_by_product.items()
    ]
    source = make_source(tmp_path, raw_products=products, raw_items=items * 2)
    heavy_row, light_row = collect_sorted_rows(
        provisional_reorder_status(spark, source)
    )
    assert (light_row[1], heavy_row[1]) == pytest.approx((3, 50), rel=0.25)
    assert (light_row[-1], heavy_row[-1]) == ("URGENTE", "ESTABLE")


def test_recommendations_use_first_purchase_in_long_history(spark, tmp_path):
    baskets = {
        "regular": [["lamp"], *([f"trinket {i}"] for i in range(60))],
        **{f"reader {i}": [["lamp", "bulb"]] for i in range(20)},
        **{f"other {i}": [["best seller"]] for i in range(21)},
        "wholesaler": [["lamp", "bulb", "best seller", *map(str, range(300))]],
    }
    orders = [
        (f"{customer} {n}", customer, basket)
        for customer in baskets
        for n, basket in enumerate(baskets[customer])
    ]
    source = make_source(
        tmp_path,
        raw_customers=[(customer, customer) for customer in baskets],
        raw_orders=[
            (order, customer, None, "2025-01-01 00:00:00")
            for order, customer, _ in orders
        ],
        raw_items=[
            make_item_row(order, product)
            for order, _, products in orders
            for product in products
        ],
    )
    recommendations_df = product_recommendations(spark, source).where(
        "customer_unique_id = 'regular'"
    )
    top_two_df = recommendations_df.where("offer_rank <= 2").select(
        "offer_rank", "product_id"
    )
    assert_rows(top_two_df, [(1, "bulb"), (2, "best seller")])


def test_recommendations_beat_popularity_baseline(any_source, output_of):
    sql = """SELECT DISTINCT customer_unique_id, product_id, purchase_at < '2025-10-01'
             FROM basket_members
             JOIN each_order USING (order_id) JOIN each_account USING (customer_id)
             WHERE purchase_at IS NOT NULL AND customer_unique_id IS NOT NULL"""
    train_purchases = defaultdict(set)
    held_out_purchases = defaultdict(set)
    for customer, product, is_training in query_reference_rows(any_source, sql):
        (train_purchases if is_training else held_out_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    ranks_by_customer = defaultdict(dict)
    for customer, rank, product in output_of(product_recommendations):
        assert (
            product in buyer_counts
            and product not in train_purchases[customer]
            and product not in ranks_by_customer[customer]
        )
        ranks_by_customer[customer][product] = rank

    model_hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        best_sellers = [
            p for p in popular_products[: 10 + len(purchased)] if p not in purchased
        ][:10]
        assert sorted(ranks_by_customer[customer].values()) == list(
            range(1, len(best_sellers) + 1)
        )
        model_hits += len(
            held_out_purchases[customer].intersection(ranks_by_customer[customer])
        )
        baseline_hits += len(held_out_purchases[customer].intersection(best_sellers))
    if len(train_purchases) >= 2_000:
        assert model_hits > baseline_hits


def _make_basket_source(base_dir, baskets: list[list[str]], categories: dict[str, str]):
    """Create a source with one customer and one order per basket, both keyed by basket index."""
    basket_ids = [str(i) for i in range(len(baskets))]
    return make_source(
        base_dir,
        raw_products=categories.items(),
        raw_customers=[(basket_id, basket_id) for basket_id in basket_ids],
        raw_orders=[
            (basket_id, basket_id, None, "2024-01-01 12:00:00")
            for basket_id in basket_ids
        ],
        raw_items=[
            make_item_row(basket_id, p)
            for basket_id, basket in zip(basket_ids, baskets)
            for p in basket
        ],
    )


def test_best_seller_in_large_orders_does_not_cause_join_explosion(spark, tmp_path):
    baskets = [["hit", f"p{n}"] for n in range(600)]
    baskets += [["hit", *(f"w{n}-{k}" for k in range(101))] for n in range(30)]
    join_row_counts = []

    def measure_and_materialize(df):
        join_row_counts.extend(measure_join_rows(df))
        return materialize(df)

    with mock.patch.object(recommendations, "materialize", measure_and_materialize):
        recommendations_df = product_recommendations(
            spark, _make_basket_source(tmp_path, baskets, {})
        )
    assert max(join_row_counts + measure_join_rows(recommendations_df)) <= 3 * sum(
        map(len, baskets)
    )


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = random.Random(4)
    products = [f"p{n}" for n in range(130)]
    categories = {product: rng.choice("abc") for product in products[5:]}
    small_baskets = [
        rng.sample(products[: rng.choice([12, 130])], 1 + n % 4) for n in range(150)
    ]
    baskets = small_baskets + [rng.sample(products, size) for size in (102, 110, 125)]
    buyer_counts = Counter(itertools.chain(*baskets))
    category_counts = Counter()
    pair_weights = defaultdict(list)
    for basket in baskets:
        category_counts.update(map(categories.get, basket))
        for pair in itertools.permutations(basket, 2):
            pair_weights[pair].append(int(1 / (len(basket) - 1) * 1e9))
    pair_scores = Counter()
    for pair in {
        pair for basket in small_baskets for pair in itertools.permutations(basket, 2)
    }:
        confidence = (
            (sum(pair_weights[pair]) - max(pair_weights[pair]))
            / 1e9
            / (buyer_counts[pair[0]] + 10)
        )
        pair_scores[pair] = int(0.3 * confidence * 1e9) * (confidence >= 0.01)

    def compute_sort_key(purchased: list[str], product: str) -> tuple:
        category = categories.get(product)
        count = buyer_counts[product]
        affinity = sum(categories.get(other, "") == category for other in purchased)
        base_score = int(
            (
                10 * (count / buyer_counts.total())
                + affinity * (count / category_counts[category])
            )
            * 1e9
        )
        return (
            -base_score - sum(pair_scores[other, product] for other in purchased),
            -count,
            product,
        )

    expected = []
    for customer, purchased in enumerate(baskets):
        top_candidates = sorted(
            compute_sort_key(purchased, product)
            for product in buyer_counts
            if product not in purchased
        )[:10]
        expected += [
            (str(customer), rank, candidate[2])
            for rank, candidate in enumerate(top_candidates, start=1)
        ]
    assert_rows(
        product_recommendations(
            spark, _make_basket_source(tmp_path, baskets, categories)
        ),
        expected,
    )


def _assert_well_placed_hubs(source, rows):
    sql = """SELECT zip_code, count(*), latitude, longitude
             FROM each_zip JOIN each_account USING (zip_code) GROUP BY ALL"""
    zip_rows = query_reference_rows(source, sql)
    assert [row[:2] for row in rows] == [row[:2] for row in zip_rows]
    hubs = {row[2]: row[3:] for row in rows}
    assert (
        len(hubs)
        == len({row[2:] for row in rows})
        == min(12, len({row[2:] for row in zip_rows}))
    )
    if not rows:
        return
    weights = np.array([row[1] for row in zip_rows])
    coords = np.array([row[2:] for row in zip_rows])
    squared_distances = ((coords - [row[3:] for row in rows]) ** 2).sum(axis=1)
    for hub, centroid in hubs.items():
        assert (
            squared_distances <= ((coords - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
        in_cluster = np.array([row[2] == hub for row in rows])
        assert (
            math.dist(centroid, np.average(coords[in_cluster], 0, weights[in_cluster]))
            <= 0.05
        )
    single_hub_squared_distances = ((coords - np.average(coords, 0, weights)) ** 2).sum(
        axis=1
    )
    assert squared_distances @ weights <= single_hub_squared_distances @ weights / 5


def test_hub_clustering_quality(any_source, output_of):
    _assert_well_placed_hubs(any_source, output_of(delivery_hub_clusters))


@pytest.mark.parametrize("centres", [1, 5, 12, 14])
def test_hub_clustering_handles_few_unevenly_spaced_centres(spark, tmp_path, centres):
    locations = [
        (f"z{n}", str(80 / 3 ** (n % centres)), "0.1") for n in range(3 * centres)
    ]
    accounts = [(f"c{n}", None, f"z{n}") for n in range(3 * centres)]
    source = make_source(tmp_path, raw_geolocation=locations, raw_customers=accounts)
    _assert_well_placed_hubs(
        source, collect_sorted_rows(delivery_hub_clusters(spark, source))
    )


def test_complaint_topics_are_extracted_and_mapped_to_categories(spark, tmp_path):
    texts = {
        ("lamps", "1"): "El paquete llegó ROTO.",
        ("books", "2"): "El paquete tardó demasiado",
        ("lamps", "5"): "El paquete llegó bien",
        ("books", "4"): "El paquete llegó antes",
    }
    reviews = [
        (f"{category}{score}{i}", category, score, None, text)
        for (category, score), text in texts.items()
        for i in range(5)
    ]
    source = make_source(
        tmp_path,
        raw_reviews=reviews + reviews[:2] + [("blank", "lamps", "1", None, None)],
        raw_items=[
            make_item_row(category, category)
            for category in ("lamps", "lamps", "books")
        ],
        raw_products=[(category, category) for category in ("lamps", "books")],
    )
    assert_rows(
        review_complaint_topics(spark, source),
        [
            ("llego roto", "lamps", 5, 1.0, 2.0),
            ("tardo demasiado", "books", 5, 1.0, 2.0),
        ],
    )


def test_complaint_topics_have_unique_keys_and_valid_metrics(output_of):
    rows = output_of(review_complaint_topics)
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(0 < share <= 1 and lift > 0 for *_, share, lift in rows)


def _replace_from_day_sql(cutoff_date: str, replacement: str, column: str) -> str:
    """Build a SQL expression that replaces a column for orders placed on or after the cutoff."""
    held_out_orders_sql = f"""SELECT order_id FROM raw_orders GROUP BY 1
                HAVING min(TRY_CAST(order_purchase_timestamp AS TIMESTAMP)) >= '{cutoff_date}'"""
    return (
        f"if(order_id IN ({held_out_orders_sql}), {replacement}, {column}) AS {column}"
    )


def _replace_held_out_sql(key_column: str, replacement: str, column: str) -> str:
    """Build a SQL expression that replaces a column for held-out rows."""
    return f"if({HELD_OUT_CONDITION.format(key_column)}, {replacement}, {column}) AS {column}"


_ALL_LOW_SCORES_SQL = "translate(review_score, '345', '111')"
# Maps each job to the table containing its labels and the SQL that mutates the held-out labels.
_HELD_OUT_MUTATIONS = {
    category_demand_forecast: (
        "raw_items",
        _replace_from_day_sql("2025-12-04", "NULL", "price"),
    ),
    delivery_promise_model: (
        "shipments",
        _replace_from_day_sql("2025-07-01", "shipped_at", "delivered_at"),
    ),
    product_recommendations: (
        "raw_items",
        _replace_from_day_sql("2025-10-01", "'x'", "product_id"),
    ),
    low_review_risk_model: (
        "raw_reviews",
        _replace_from_day_sql("2025-07-01", _ALL_LOW_SCORES_SQL, "review_score"),
    ),
    review_text_score_model: (
        "raw_reviews",
        _replace_held_out_sql("review_id", "'1'", "review_score"),
    ),
    product_weight_imputation: (
        "raw_products",
        _replace_held_out_sql("product_id", "'9'", "product_weight_g"),
    ),
}
_GROUND_TRUTH_COLUMNS = ("actual_days", "actual_sales", "is_low", "score", "weight_g")


@pytest.mark.parametrize("job", _HELD_OUT_MUTATIONS)
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path, job):
    source, (table, replacement) = data_dir / "sf0.001", _HELD_OUT_MUTATIONS[job]
    tables = {name: run_sql(source, f"FROM {name}") for name in schemas.TABLES}
    mutated_table = run_sql(source, f"SELECT * REPLACE ({replacement}) FROM {table}")
    assert collect_sorted_rows(mutated_table) != collect_sorted_rows(tables[table])
    predictions_df = job(
        spark, make_source(tmp_path, **{**tables, table: mutated_table})
    )
    assert_rows(
        predictions_df.drop(*_GROUND_TRUTH_COLUMNS),
        collect_sorted_rows(job(spark, source).drop(*_GROUND_TRUTH_COLUMNS)),
    )
