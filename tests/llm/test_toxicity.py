"""Ordinal regression of toxicity severity. The insults are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from marketlake.llm.queries import read_table
from marketlake.llm.toxicity import drop_toxic, rate_toxicity, train_severity_model
from tests.llm.corpus import (
    make_documents,
    labels,
    edge_case_rows,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, collect_sorted_rows

INSULTS = [
    [],
    ["grumpfish", "doltwig"],
    ["snarlbag", "vilemop"],
    ["wretchgoo", "blightnöz"],
]


def test_shared_weight_model_predicts_four_grades_on_held_out_texts(spark, chance):
    vocabulary = words(chance, 300)

    def make_text(grade: int) -> str:
        tokens = chance.choices(vocabulary, k=60) + chance.choices(
            INSULTS[grade] or [""], k=2
        )
        return " ".join(chance.sample(tokens, len(tokens)))

    long_clean_text = " ".join(chance.choices(vocabulary, k=20_000))
    rows = [(n, make_text(n % 4)) for n in range(600)]
    rows += [
        (700, long_clean_text),
        (701, long_clean_text + " «BLIGHTNÖZ»!" * 40),
        *edge_case_rows(),
    ]
    train_labels = [(n, n % 4) for n in range(400)] + [
        (None, 2),
        (3, None),
        (5, -1),
        (6, 2),
        (9_000, 0),
    ]
    docs = make_documents(spark, rows)
    model = train_severity_model(docs, labels(spark, train_labels), grades=4)
    assert (np.diff(model.thresholds) > 0).all()

    predictions = collect_sorted_rows(rate_toxicity(docs, model))
    by_id = {doc_id: prediction for doc_id, *prediction in predictions}
    assert len(predictions) == len(rows)
    assert np.mean([by_id[n][1] == n % 4 for n in range(400, 600)]) >= 0.95
    assert np.mean([abs(by_id[n][0] - n % 4) for n in range(400, 600)]) <= 0.2
    assert by_id[9_000] == by_id[9_001] == min(by_id.values())
    assert (by_id[700][2], by_id[701][2]) == (False, True)
    assert_rows(
        drop_toxic(docs, model),
        with_extra_columns(r for r in rows if not by_id[r[0]][2]),
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, data_dir):
    docs, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic AS label")
    model = train_severity_model(docs, labels_df.where("doc_id % 4 > 0"), grades=2)
    predictions_df = rate_toxicity(docs, model).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_rows(
            predictions_df.groupBy("label").agg(avg(col("toxic").cast("int")))
        )
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_flags_nothing_when_trained_on_fewer_than_two_grades(spark, known):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = train_severity_model(docs, labels(spark, known), grades=3)
    assert_rows(rate_toxicity(docs, model), [(1, 0.0, 0, False), (2, 0.0, 0, False)])
    assert drop_toxic(make_documents(spark, []), model).isEmpty()


def test_predicts_mean_grade_with_no_tokens_and_an_unused_grade(spark):
    docs = make_documents(spark, [(1, ""), (2, None), (3, "!"), (4, " ")])
    model = train_severity_model(
        docs, labels(spark, [(1, 0), (2, 0), (3, 0), (4, 2)]), grades=3
    )
    severities = [row[1] for row in collect_sorted_rows(rate_toxicity(docs, model))]
    assert severities == pytest.approx([0.5] * 4, abs=0.05)
