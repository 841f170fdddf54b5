"""Linear-chain conditional random field (CRF) for batched sequence tagging.

Sequences are concatenated and delimited by ``offsets``. Each token has one feature ID per template,
stored in an array of shape (templates, tokens). To vectorise each time step across sequences,
tokens are arranged in time-major order, longest sequence first.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from marketlake.llm.batches import concat_ranges
from marketlake.llm.training import Adam

_SEQUENCES_PER_STEP = 64
_TOKENS_PER_LOOKUP = 8192
_TOKENS_PER_PIECE = 1024


def _order_by_position(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return token indices in time-major order and the (previous, current) slices of each step."""
    starts = starts[np.argsort(-lengths, kind="stable")]
    num_active = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    order = starts[concat_ranges(0, num_active)] + np.repeat(
        np.arange(len(num_active)), num_active
    )
    step_offsets = (np.cumsum(num_active) - num_active).tolist()
    steps = zip(step_offsets, step_offsets[1:], num_active[1:].tolist())
    return order, [
        (slice(prev, prev + n), slice(curr, curr + n)) for prev, curr, n in steps
    ]


class LinearChainCRF(NamedTuple):
    """CRF weights: emission scores by (feature, tag) and transition scores by (tag, next tag)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def _token_scores(
        self, features: Iterable[np.ndarray], num_tokens: int
    ) -> np.ndarray:
        scores = np.zeros((num_tokens, len(self.transitions)), self.emissions.dtype)
        for feature_ids in features:
            for start in range(0, num_tokens, _TOKENS_PER_LOOKUP):
                batch = slice(start, start + _TOKENS_PER_LOOKUP)
                scores[batch] += self.emissions.take(feature_ids[batch], axis=0)
        return scores

    def decode(
        self,
        features: Iterable[np.ndarray],
        offsets: np.ndarray,
        piece_tokens: int = _TOKENS_PER_PIECE,
    ) -> np.ndarray:
        """Return each token's tag on its sequence's best path, using Viterbi decoding.

        Long sequences are split into chunks of ``piece_tokens`` and decoded in parallel to bound
        the number of steps. The path stays optimal because boundary tags are resolved first.
        """
        scores = self._token_scores(features, offsets[-1])
        positions = np.append(concat_ranges(0, np.diff(offsets)), 0)
        splits = np.flatnonzero(positions % piece_tokens == 0)
        self._settle_cuts(scores, splits, is_inner=positions[splits] > 0)
        return self._best_paths(scores, splits)

    def _piece_scores(
        self,
        scores: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        has_prev: np.ndarray,
    ) -> np.ndarray:
        """Return the best path scores, indexed by (chunk, preceding tag if any, final tag)."""
        transitions = self.transitions[:, :, None]
        path_scores = transitions * has_prev + scores[starts].T
        for step in range(1, lengths.max(initial=0)):
            next_scores = (path_scores[:, :, None] + transitions).max(axis=1)
            next_scores += scores.take(starts + step, axis=0, mode="clip").T
            np.copyto(path_scores, next_scores, where=step < lengths)
        return path_scores.transpose(2, 0, 1)

    def _settle_cuts(
        self, scores: np.ndarray, splits: np.ndarray, is_inner: np.ndarray
    ) -> None:
        """Update ``scores`` in place so each chunk's best path lies on its sequence's best path.

        A chunk-level Viterbi pass finds the tag before each internal split. That token is
        constrained to its tag, and the transition score is added to the next token's scores.
        """
        chunks = np.flatnonzero(is_inner[:-1] | is_inner[1:])
        best = self._piece_scores(
            scores, splits[chunks], np.diff(splits)[chunks], is_inner[chunks]
        )
        continuations = np.flatnonzero(is_inner[chunks])
        for i in continuations:
            prev_scores = best[i - 1].max(axis=0)
            best[i] += (prev_scores - prev_scores.max())[:, None]
        for chunk, chunk_scores in zip(
            chunks[continuations[::-1]], best[continuations[::-1]]
        ):
            if not is_inner[chunk + 1]:
                tag = chunk_scores.max(axis=0).argmax()
            tag = chunk_scores[:, tag].argmax()
            scores[splits[chunk] - 1, np.arange(len(chunk_scores)) != tag] = -np.inf
            scores[splits[chunk]] += self.transitions[tag]

    def _best_paths(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        order, step_slices = _order_by_position(offsets[:-1], np.diff(offsets))
        best = scores.take(order, axis=0).T.copy()
        transitions = self.transitions[:, :, None]
        for prev, curr in step_slices:
            best[:, curr] += (best[:, None, prev] + transitions).max(axis=0)
        is_last = np.zeros(len(order) + 1, bool)
        is_last[offsets[1:] - 1] = True
        path = np.zeros(len(order), np.int64)
        last_idx = np.flatnonzero(is_last[order])
        path[last_idx] = best[:, last_idx].argmax(axis=0)
        for prev, curr in reversed(step_slices):
            path[prev] = (best[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        tags = np.empty_like(path)
        tags[order] = path
        return tags

    def gradients(
        self,
        features: np.ndarray,
        tags: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute a batch's negative log-likelihood gradients by the forward-backward algorithm."""
        order, step_slices = _order_by_position(starts, lengths)
        features, targets = (
            features[:, order],
            np.eye(len(self.transitions))[tags[order]],
        )
        scores = self._token_scores(features, len(order))
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        trans = np.exp(self.transitions)

        def normalize_rows(matrix: np.ndarray) -> np.ndarray:
            return matrix / matrix.sum(axis=1, keepdims=True)

        forward = normalize_rows(emit)
        backward = np.ones_like(emit)
        for prev, curr in step_slices:
            forward[curr] = normalize_rows(forward[prev] @ trans * emit[curr])
        trans_grad = np.zeros_like(trans)
        for prev, curr in reversed(step_slices):
            weighted_backward = emit[curr] * backward[curr]
            message = weighted_backward @ trans.T
            normalizer = (forward[prev] * message).sum(axis=1, keepdims=True)
            trans_grad += trans * ((forward[prev] / normalizer).T @ weighted_backward)
            trans_grad -= targets[prev].T @ targets[curr]
            backward[prev] = normalize_rows(message)
        errors = np.tile(
            normalize_rows(forward * backward) - targets, (len(features), 1)
        )
        emit_grad = [
            np.bincount(features.ravel(), err, len(self.emissions)) for err in errors.T
        ]
        return [np.stack(emit_grad, axis=1), trans_grad]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    steps: int,
    l2_penalty: float = 0.003,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood; ``shape`` is (features, tags).

    With no training tokens, all weights are zero and the model predicts tag 0 for every token.
    """
    emissions = np.zeros(shape, np.float32)
    seen_ids, dense_ids = np.unique(features, return_inverse=True)
    model = LinearChainCRF(
        np.zeros((len(seen_ids), shape[1])), np.zeros((shape[1], shape[1]))
    )
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    sequence_ids = np.flatnonzero(lengths)
    optimizer = Adam(model, rate=0.2, steps=steps)
    for _ in range(steps if len(sequence_ids) else 0):
        batch = rng.choice(sequence_ids, _SEQUENCES_PER_STEP)
        gradients = model.gradients(dense_ids, tags, offsets[batch], lengths[batch])
        optimizer.descend(
            [grad + l2_penalty * weights for grad, weights in zip(gradients, model)]
        )
    emissions[seen_ids] = model.emissions
    return LinearChainCRF(emissions, model.transitions.astype(np.float32))
