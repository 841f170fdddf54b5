"""Toxicity severity scoring using cumulative-link (proportional odds) ordinal regression.

A text's score is the weighted sum of its hashed words and word stems. All grades share those
weights and differ only in their ordered thresholds: P(grade > k) = sigmoid(score - threshold k).
Weights are non-negative, so non-toxic words cannot offset toxic ones.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sqrt,
    try_divide,
)

from marketlake.llm.batches import map_text_batches, offsets_to_group_ids
from marketlake.llm.training import Adam, labelled_sample, sigmoid
from marketlake.llm.words import Words, leading_bytes, mix64
from marketlake.workspace import cached

_TERM_BITS = 22
_STEM_BYTES = (4, 5, 6, 7)
_MIN_Z_SCORE = 2.0
_STEPS = 250
_FEATURES_SCHEMA = "array<struct<term: int, value: float>>"


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and term id of every occurrence, and a scaling factor per text.

    Normalising by the square root of the length keeps short and long texts roughly comparable.
    """
    words = Words.of(pc.utf8_lower(texts))
    text_ids = offsets_to_group_ids(words.bounds)
    lengths = words.ends - words.starts
    prefixes = leading_bytes(words.data, words.starts, lengths)
    rows, hashes = [text_ids], [words.hashes()]
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= size)
        rows.append(text_ids[word_indices])
        hashes.append(
            mix64(prefixes[word_indices] & np.uint64(256**size - 1), seed=size)
        )
    terms = (np.concatenate(hashes) >> (64 - _TERM_BITS)).view(np.int64)
    return np.concatenate(rows), terms, (0.5 + np.diff(words.bounds) / 100) ** -0.5


def _sparse_features(texts: pa.Array, only: np.ndarray | None = None) -> pa.Array:
    rows, terms, scales = _extract_terms(texts)
    term_filter = slice(None) if only is None else np.isin(terms, only, kind="table")
    packed_keys, counts = np.unique(
        (rows << _TERM_BITS | terms)[term_filter], return_counts=True
    )
    rows, terms = np.divmod(packed_keys, 1 << _TERM_BITS)
    columns = [terms.astype(np.int32), (counts * scales[rows]).astype(np.float32)]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["term", "value"])
    )


@dataclass(frozen=True)
class SeverityModel:
    """Model parameters: term ids, their weights, and the ascending thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def _weight_by_term(self) -> np.ndarray:
        weights = np.zeros(1 << _TERM_BITS, np.float32)
        weights[self.terms] = self.weights
        return weights

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k), with one row per text and one column per threshold k."""
        rows, terms, scales = _extract_terms(texts)
        scores = (
            np.bincount(rows, self._weight_by_term.take(terms), len(texts)) * scales
        )
        return sigmoid(scores[:, None] - self.thresholds)


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    grades: int,
    examples_per_grade: int = 3000,
    max_terms: int = 20_000,
    l1_penalty: float = 0.05,
) -> SeverityModel:
    """Fit the model to ``labels`` (``doc_id``, and ``label`` from 0, non-toxic, to ``grades - 1``).

    Trains on a stratified sample of at most ``examples_per_grade`` full documents per grade,
    reweighted to the true class distribution. The ``max_terms`` most predictive terms are the
    features, and ``l1_penalty`` regularises their weights. If fewer than two grades have examples,
    the returned model predicts non-toxic with probability 1 for every text.
    """
    if grades < 2:
        raise ValueError(f"there must be at least two grades, not {grades}")
    sample, class_counts = labelled_sample(
        documents, labels, grades, examples_per_grade
    )
    if np.count_nonzero(class_counts) < 2:
        return SeverityModel(np.zeros(0, int), np.zeros(0), np.full(grades - 1, np.inf))
    with cached(sample):
        top_terms = _select_predictive_terms(
            sample, np.minimum(class_counts, examples_per_grade), max_terms
        )
        features = map_text_batches(
            partial(_sparse_features, only=top_terms), _FEATURES_SCHEMA
        ).alias("features")
        examples = (
            sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
        )
    return _fit(
        examples["features"].combine_chunks(),
        examples["label"].to_numpy(),
        class_counts,
        l1_penalty,
    )


def _select_predictive_terms(
    sample: DataFrame, class_counts: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select the terms most strongly associated with exceeding any grade, ranked by z-score."""
    featurised = sample.select(
        "label", map_text_batches(_sparse_features, _FEATURES_SCHEMA).alias("features")
    )
    doc_freq = count("*")

    def z_score(grade: int) -> Column:
        base_rate = float(class_counts[grade + 1 :].sum() / class_counts.sum())
        variance = (
            doc_freq
            * (1 - doc_freq / int(class_counts.sum()))
            * base_rate
            * (1 - base_rate)
        )
        return try_divide(
            count_if(col("label") > grade) - doc_freq * base_rate, sqrt(variance)
        )

    terms = featurised.select("label", explode("features.term").alias("term")).groupBy(
        "term"
    )
    scored = terms.agg(
        array_max(array(*map(z_score, range(len(class_counts) - 1)))).alias("z")
    )
    top_terms = (
        scored.where(col("z") > _MIN_Z_SCORE)
        .orderBy(desc("z"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy()


def _fit(
    features: pa.Array, labels: np.ndarray, class_counts: np.ndarray, l1_penalty: float
) -> SeverityModel:
    """Minimise the penalised negative log-likelihood using projected gradient descent."""
    rows = pc.list_parent_indices(features).to_numpy()
    entries = features.flatten()
    terms, columns = np.unique(entries.field("term").to_numpy(), return_inverse=True)
    values = entries.field("value").to_numpy()
    sample_weights = (class_counts[labels] / class_counts.sum()) / (
        np.bincount(labels)[labels] / len(labels)
    )
    # Penalise terms more heavily the more often they appear in non-toxic texts.
    non_toxic_freq = np.bincount(columns, values * (labels == 0)[rows], len(terms))
    penalty = l1_penalty * (1 + np.sqrt(non_toxic_freq))

    weights = np.zeros(len(terms))
    prior_cdf = np.cumsum(class_counts + 0.5)[:-1] / np.sum(class_counts + 0.5)
    # Parameterise the thresholds as the first one plus positive gaps, which keeps them ordered.
    gaps = np.diff(np.log(prior_cdf / (1 - prior_cdf)), prepend=0)
    optimiser = Adam([weights, gaps], rate=0.25, steps=_STEPS)
    for _ in range(_STEPS):
        scores = np.bincount(rows, values * weights[columns], len(labels))
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        cdf_lower = sigmoid(cutpoints[labels] - scores)
        cdf_upper = sigmoid(cutpoints[labels + 1] - scores)
        gap_term = 1 / np.expm1(np.diff(cutpoints))[labels]
        grad_lower = sample_weights * (cdf_lower + gap_term)
        grad_upper = sample_weights * (cdf_upper - 1 - gap_term)
        grad_cutpoints = np.bincount(labels, grad_lower, len(cutpoints))
        grad_cutpoints += np.bincount(labels + 1, grad_upper, len(cutpoints))
        grad_weights = np.bincount(
            columns, -(grad_lower + grad_upper)[rows] * values, len(terms)
        )
        optimiser.descend(
            [grad_weights + penalty, np.cumsum(grad_cutpoints[-2:0:-1])[::-1]]
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 0.01, out=gaps[1:])
    return SeverityModel(terms[weights > 0], weights[weights > 0], np.cumsum(gaps))


def _exceedance_probabilities(model: SeverityModel) -> Column:
    return map_text_batches(
        lambda texts: model.exceedance(texts).tolist(), "array<double>"
    )


def _expected_grade(exceedance: Column) -> Column:
    return aggregate(exceedance, lit(0.0), lambda acc, prob: acc + prob)


def rate_toxicity(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Score the full text of every row, without a shuffle.

    Returns ``doc_id``, ``severity`` (the expected grade), ``grade`` (the median grade) and
    ``toxic`` (severity of at least ``threshold``). Null or empty texts get the minimum severity.
    Null ids and duplicate rows are scored normally. Empty input returns no rows.
    """
    probabilities = col("exceedance")
    return documents.select(
        "doc_id", _exceedance_probabilities(model).alias("exceedance")
    ).select(
        "doc_id",
        _expected_grade(probabilities).alias("severity"),
        F.size(F.filter(probabilities, lambda prob: prob >= 0.5)).alias("grade"),
        (_expected_grade(probabilities) >= threshold).alias("toxic"),
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``rate_toxicity`` flags as toxic, preserving all columns."""
    return documents.where(
        _expected_grade(_exceedance_probabilities(model)) < threshold
    )
