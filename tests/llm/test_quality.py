"""Test the byte-level network's numerical correctness, input coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from marketlake.llm import quality
from marketlake.llm.quality import (
    QualityModel,
    split_into_chunks,
    score_quality,
    train_quality_model,
)
from marketlake.llm.queries import quality_scores, read_table
from tests.llm.corpus import make_documents, labels, edge_case_rows, random_text
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def model() -> QualityModel:
    rng = np.random.default_rng(1)
    model = QualityModel.untrained(rng)
    model.output[:] = rng.normal(0, 0.5, model.output.shape)
    return model


def _reference_logit(model: QualityModel, chunks: np.ndarray) -> float:
    """Return the mean logit over the chunks using an unbatched, window-by-window forward pass."""
    logits = []
    for chunk in chunks:
        starts = range(len(chunk) - quality.FILTER_WIDTH + 1)
        windows = [
            model.embedding[chunk[pos : pos + quality.FILTER_WIDTH]].ravel()
            for pos in starts
        ]
        pooled = (np.array(windows, float) @ model.filters).max(axis=0)
        activations = np.maximum((pooled - 2) @ model.hidden + model.hidden_bias, 0)
        logits.append(activations @ model.output + model.output_bias[0])
    return np.mean(logits)


@pytest.mark.parametrize("length", [1, 255, 256, 257, 480, 481, 2_000])
def test_chunks_cover_every_window(chance, length):
    text = "".join(chance.choices("abcdefghijklmnop", k=length))
    chunks, offsets = split_into_chunks(pa.array(["before", text, "after"]))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff").decode()
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[pos : pos + 8] in chunk for chunk in text_chunks)
        for pos in range(length)
    )


def test_batched_scores_match_reference(model, chance):
    texts = ["", "a", random_text(chance, 45), random_text(chance, 3_000)]
    expected = [
        _reference_logit(model, split_into_chunks(pa.array([text]))[0])
        for text in texts
    ]
    scores = model.probabilities(pa.array(texts))
    assert np.log(scores / (1 - scores)) == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences(model, chance):
    model = QualityModel(*(weights.astype(float) for weights in model))
    examples = split_into_chunks(pa.array([random_text(chance, 300)]))[0][:4].reshape(
        2, 2, -1
    )

    def compute_loss() -> float:
        negative_logit, positive_logit = (
            _reference_logit(model, chunks) for chunks in examples
        )
        return (np.logaddexp(0, negative_logit) + np.logaddexp(0, -positive_logit)) / 2

    for weights, gradient in zip(model, model.gradients(examples, np.array([0, 1]))):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    dataset_dir = data_dir / "sf0.01"
    scores = quality_scores(spark, dataset_dir).cache()
    true_labels = read_table(spark, dataset_dir, "labels")
    for doc_id, held_out, score, predicted in collect_sorted_rows(scores):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = (
        scores.where("held_out")
        .join(true_labels, "doc_id")
        .groupBy("quality")
        .agg(avg(is_correct))
    )
    assert [recall >= 0.9 for _, recall in collect_sorted_rows(recalls)] == [True, True]

    flipped_labels = true_labels.join(scores, "doc_id").withColumn(
        "quality", expr("quality ^ INT(held_out)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(dataset_dir / "documents.parquet")
    assert_rows(quality_scores(spark, tmp_path), collect_sorted_rows(scores))


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, chance):
    def make_low_quality_text(num_words: int) -> str:
        return random_text(chance, num_words).replace(" ", "$$$ ")

    examples = [
        (n, random_text(chance, 99) if n % 2 else make_low_quality_text(99))
        for n in range(40)
    ]
    prefix = random_text(chance, 500)
    rows = [
        *examples,
        (50, prefix),
        (51, prefix + make_low_quality_text(5_000)),
        *edge_case_rows(),
    ]
    label_rows = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (777, 0),
        (1, 1),
    ]
    model = train_quality_model(
        make_documents(spark, rows), labels(spark, label_rows), steps=60
    )
    scored_rows = collect_sorted_rows(score_quality(make_documents(spark, rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[9_000] == pytest.approx(scores[9_001])
    assert scores[51] < 0.5 < scores[50]


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_score_is_constant_when_a_training_class_is_missing(spark, known, score):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, labels(spark, known))
    assert [
        value for _, value in collect_sorted_rows(score_quality(docs, model))
    ] == pytest.approx([score] * 2)
    assert score_quality(make_documents(spark, []), model).isEmpty()
