"""MinHash signatures for all subsequences of a text, without enumerating the subsequences.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree's range, and
therefore the MinHash of every subsequence within that range that contains it. This is a compact
window (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation", 2023). For ``n`` tokens, only about ``2 * n / width`` nodes span ``width``
or more. An interval join over the windows of several hash functions yields groups of subsequences
that share all of those MinHash values.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from marketlake.llm.words import mix64


class Windows(NamedTuple):
    """Groups of subsequences that share a signature, ordered by token position.

    A group contains the minimum-width subsequences that start from its ``first`` up to the next
    group's, plus their extensions within ``left`` to ``right`` (inclusive). Signature 0 is a
    sentinel for ranges where no subsequence starts.
    """

    signature: np.ndarray
    first: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find each Cartesian tree node's nearest left ancestor (-1 if none) by pointer jumping."""
    ancestor = np.arange(len(values)) - 1
    pending = np.flatnonzero(values)
    while len(pending):
        candidates = ancestor[pending]
        pending = pending[(candidates >= 0) & (values[candidates] >= values[pending])]
        ancestor[pending] = ancestor[ancestor[pending]]
    return ancestor


def compact_windows(
    hashes: np.ndarray, is_valid_start: np.ndarray, width: int
) -> Windows:
    """Find the nodes spanning ``width`` or more tokens in Cartesian trees of non-zero ``hashes``.

    Texts are concatenated, and ``is_valid_start`` marks the positions where a window of ``width``
    tokens fits within one text. The qualifying nodes are the minima of those windows and form the
    top of the tree, so only that part is built. Consecutive equal minima are merged into one node.
    """
    minima = _sliding_minima(np.pad(hashes, (0, width - 1)), width) * is_valid_start
    first = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    values = minima[first]
    offsets = np.append(first, len(minima))
    next_smaller = len(values) - 1 - _previous_smaller(values[::-1])[::-1]
    left = offsets[_previous_smaller(values) + 1]
    right = offsets[next_smaller] + width - 2
    return Windows(values, first, left, right)


def join_windows(windows_by_hash: Sequence[Windows]) -> Windows:
    """Interval-join the windows, grouping subsequences that share a window for every hash."""
    first = np.sort(np.concatenate([windows.first for windows in windows_by_hash]))
    first = first[np.diff(first, prepend=-1) > 0]
    signature, left, right = np.zeros(len(first), np.uint64), 0, np.iinfo(np.int64).max
    for windows in windows_by_hash:
        window_idx = np.searchsorted(windows.first, first, side="right") - 1
        min_hash = windows.signature[window_idx]
        signature = mix64(signature ^ min_hash) * (min_hash > 0)
        left = np.maximum(left, windows.left[window_idx])
        right = np.minimum(right, windows.right[window_idx])
    return Windows(*(field[signature > 0] for field in (signature, first, left, right)))
