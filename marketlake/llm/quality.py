"""Document quality scoring with a byte-level convolutional network.

Each text is split into overlapping chunks that cover it in full. Each chunk's byte embeddings pass
through a convolution, max pooling and a small hidden layer to produce a logit. The sigmoid of the
mean chunk logit is the document's probability. The text is the only input feature.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marketlake.llm.batches import (
    map_text_batches,
    offsets_to_group_ids,
    concat_ranges,
    utf8_bytes,
)
from marketlake.llm.training import Adam, labelled_sample, sigmoid

CHUNK_BYTES = 256
CHUNK_STRIDE = 224
FILTER_WIDTH = 8

_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_PRODUCT = 64
_DOCUMENTS_PER_STEP = 24
_CHUNKS_PER_STEP = 2


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the row boundaries of each text.

    The last chunk is aligned to the end of the text. Short or empty text yields one padded chunk.
    """
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-last_start // CHUNK_STRIDE)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text_ids = offsets_to_group_ids(bounds)
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_start[text_ids]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = _PADDING
    return chunks, bounds


class QualityModel(NamedTuple):
    """Weights of the quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        window_dim = FILTER_WIDTH * _EMBEDDING_SIZE
        return cls(
            init_weights(1, 256, _EMBEDDING_SIZE),
            init_weights(window_dim, window_dim, _FILTERS),
            init_weights(_FILTERS, _FILTERS, _HIDDEN_UNITS),
            *(np.zeros(size, np.float32) for size in (_HIDDEN_UNITS, _HIDDEN_UNITS, 1)),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        chunks, bounds = split_into_chunks(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_PRODUCT, len(chunks), _CHUNKS_PER_PRODUCT)
        )
        pooled = np.concatenate([self._pooled(batch) for batch in batches])
        logits = self._units(pooled.astype(np.float64)) @ self.output + self.output_bias
        return sigmoid(np.add.reduceat(logits, bounds[:-1]) / np.diff(bounds))

    def _units(self, pooled: np.ndarray) -> np.ndarray:
        # Pooled activations start at about 2; centring them avoids dead ReLUs at initialisation.
        return np.maximum((pooled - 2) @ self.hidden + self.hidden_bias, 0)

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Return the max-pooled activation of each filter for each chunk.

        Windows that start a multiple of the filter width apart do not overlap, so each such phase
        is a single matrix multiplication over a zero-copy view of the byte embeddings.
        """
        embedded = self.embedding.take(
            np.pad(chunks.ravel(), (0, FILTER_WIDTH)), axis=0
        )
        shape = (len(chunks), CHUNK_BYTES // FILTER_WIDTH, _FILTERS)
        max_activations = np.full(shape, -np.inf, np.float32)
        for phase in range(FILTER_WIDTH):
            windows = embedded[phase : phase + chunks.size].reshape(
                -1, len(self.filters)
            )
            activations = (windows @ self.filters).reshape(shape)
            if phase:
                activations[:, -1] = -np.inf
            np.maximum(max_activations, activations, out=max_activations)
        return max_activations.max(axis=1)

    def gradients(self, examples: np.ndarray, labels: np.ndarray) -> "QualityModel":
        """Compute mean log loss gradients for a batch of shape (documents, chunks, chunk bytes)."""
        chunks = examples.reshape(-1, CHUNK_BYTES)
        windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
        embedded = self.embedding.take(windows, axis=0).reshape(
            len(chunks), -1, len(self.filters)
        )
        activations = self.filters.T @ embedded.transpose(0, 2, 1)
        chunk_idx = np.arange(len(chunks))[:, None]
        max_idx = activations.argmax(axis=2)
        pooled = activations[chunk_idx, np.arange(_FILTERS), max_idx]
        hidden_out = self._units(pooled)
        logits = (hidden_out @ self.output + self.output_bias).reshape(len(labels), -1)

        errors = (sigmoid(logits.mean(axis=1)) - labels).astype(np.float32)
        grad_logits = np.repeat(errors, logits.shape[1]) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden_out > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embed = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        argmax_bytes = windows[chunk_idx, max_idx].ravel()
        return self._replace(
            embedding=np.stack(
                [np.bincount(argmax_bytes, grad, 256) for grad in grad_embed.T], 1
            ),
            filters=np.einsum("cfw,cf->wf", embedded[chunk_idx, max_idx], grad_pooled),
            hidden=(pooled - 2).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ hidden_out,
            output_bias=grad_logits.sum(keepdims=True),
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 2000,
    chunks_per_example: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the network on ``labels`` (``doc_id``, and ``label`` 1 for high quality or 0 for low).

    Samples at most ``examples_per_class`` documents per class and at most ``chunks_per_example``
    evenly spaced chunks per document. Both classes are weighted equally. If either class has no
    examples, the model predicts the smoothed positive rate for every text, which is 0.5 when there
    are no labels.
    """

    def sample_chunks(texts: pa.Array) -> list[bytes]:
        chunks, bounds = split_into_chunks(texts)
        counts = np.minimum(np.diff(bounds), chunks_per_example)
        return [
            chunks[np.linspace(start, end - 1, count).round().astype(int)].tobytes()
            for start, end, count in zip(bounds, bounds[1:], counts)
        ]

    sample, class_counts = labelled_sample(documents, labels, 2, examples_per_class)
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if class_counts.all():
        chunks = map_text_batches(sample_chunks, "binary").alias("chunks")
        table = sample.select("doc_id", "label", chunks).toArrow().sort_by("doc_id")
        _fit(
            model,
            table["chunks"].combine_chunks(),
            table["label"].to_numpy(),
            steps,
            rng,
        )
    else:
        model.output_bias[:] = np.log((class_counts[1] + 1) / (class_counts[0] + 1))
    return model


def _fit(
    model: QualityModel,
    examples: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    data, offsets = utf8_bytes(examples)
    chunks = data.reshape(-1, CHUNK_BYTES)
    bounds = offsets // CHUNK_BYTES
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    optimiser = Adam(model, rate=0.015, steps=steps)
    for _ in range(steps):
        batch = np.concatenate(
            [rng.choice(rows, _DOCUMENTS_PER_STEP // 2) for rows in class_rows]
        )
        shape = (len(batch), _CHUNKS_PER_STEP)
        chunk_idx = rng.integers(bounds[batch, None], bounds[batch + 1, None], shape)
        optimiser.descend(model.gradients(chunks[chunk_idx], labels[batch]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of high quality) per row, without a shuffle.

    Null text is scored as an empty string, and long text is never truncated. Rows with null ids
    and duplicate rows are scored as usual; empty input returns no rows.
    """
    return documents.select(
        "doc_id", map_text_batches(model.probabilities, "double").alias("score")
    )
