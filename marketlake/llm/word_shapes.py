"""Word shape features, which let a tagger generalise to any vocabulary.

A token is a run of letters, of digits or of one punctuation mark. Its shape encodes its letter
case, digit count or mark, and whether it is directly adjacent to the previous token. A few cue
words that signal PII have dedicated shapes.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlake.llm.batches import utf8_bytes
from marketlake.llm.words import leading_bytes

# Words of up to eight letters that appear near PII, grouped by role.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme mlle sr sra",
    "greeting": "dear regards",
    "name": "name nom nombre author patient",
    "verb": "is ist est",
    "street": "street avenue road lane drive ave rd blvd",
    "telephone": "phone tel mobile fax call",
    "identity": "ssn passport",
    "birth": "born dob birth",
}
# Feature templates: each lists the relative token offsets whose shapes combine into one feature.
TEMPLATES = (
    (-2,),
    (-1,),
    (0,),
    (1,),
    (2,),
    (-2, -1),
    (-1, 0),
    (0, 1),
    (1, 2),
    (-4, -3),
    (3, 4),
)

_SPACE, _LETTER, _DIGIT, _FIRST_MARK = range(4)
_CLASSES = np.full(256, _LETTER, np.uint8)
_CLASSES[[*range(33), 127]] = _SPACE
_CLASSES[list(string.digits.encode())] = _DIGIT
_CLASSES[list(string.punctuation.encode())] = _FIRST_MARK + np.arange(
    len(string.punctuation)
)

# Shape 0 is padding at line boundaries, and a punctuation mark's shape is its character class.
_MAX_NUMBER_LENGTH = 21
_CASE_SHAPE_OFFSET = _FIRST_MARK + len(string.punctuation)
_NUMBER_SHAPE_OFFSET = _CASE_SHAPE_OFFSET + 8
_CUE_SHAPE_OFFSET = _NUMBER_SHAPE_OFFSET + _MAX_NUMBER_LENGTH + 1
_NUM_SHAPES = 2 * (_CUE_SHAPE_OFFSET + len(CUE_WORDS))
NUM_FEATURES = sum(_NUM_SHAPES ** len(template) for template in TEMPLATES)

_CUE_SHAPES = {
    int.from_bytes(word.encode(), "little"): _CUE_SHAPE_OFFSET + index
    for index, words in enumerate(CUE_WORDS.values())
    for word in words.split()
}
_CONTEXT_RADIUS = max(abs(offset) for template in TEMPLATES for offset in template)


@dataclass(frozen=True)
class Tokens:
    """Tokens of a text batch, as byte offsets into ``data``; ``line_bounds`` delimits the lines."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, text_starts = utf8_bytes(texts)
        classes = np.frombuffer(data.tobytes().translate(_CLASSES.tobytes()), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary[:-1] & (classes != _SPACE))
        ends = np.flatnonzero(is_boundary[1:] & (classes != _SPACE)) + 1
        line_breaks = np.concatenate([text_starts, np.flatnonzero(data == ord("\n"))])
        return cls(
            data,
            text_starts,
            starts,
            ends,
            np.unique(np.searchsorted(starts, line_breaks)),
        )

    def _shapes(self) -> np.ndarray:
        data = self.data
        starts = self.starts
        lengths = self.ends - self.starts
        is_upper = data - ord("A") < 26
        prefixes = leading_bytes(data | (is_upper.view(np.uint8) << 5), starts, lengths)
        # Accented Latin-1 uppercase letters are encoded in UTF-8 as C3 80 to C3 9E.
        is_upper[:-1] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F)
        case_codes = is_upper[starts] + 2 * is_upper[self.ends - 1] + 4 * (lengths == 1)
        classes = _CLASSES.take(data[starts])
        shapes = np.where(classes == _LETTER, _CASE_SHAPE_OFFSET + case_codes, classes)
        numeric = np.flatnonzero(classes == _DIGIT)
        shapes[numeric] = _NUMBER_SHAPE_OFFSET + np.minimum(
            lengths[numeric], _MAX_NUMBER_LENGTH
        )
        cues = np.flatnonzero(
            np.isin(prefixes, np.uint64(list(_CUE_SHAPES))) & (lengths <= 8)
        )
        shapes[cues] = [_CUE_SHAPES[prefix] for prefix in prefixes[cues].tolist()]
        is_adjacent = starts == np.roll(self.ends, 1)
        is_adjacent[self.line_bounds[:-1]] = False
        return 2 * shapes + is_adjacent

    def features(self) -> Iterator[np.ndarray]:
        """Yield every token's feature index, below ``NUM_FEATURES``, for each of ``TEMPLATES``."""
        lines = np.arange(1, len(self.line_bounds))
        positions = np.arange(len(self.starts)) + _CONTEXT_RADIUS * np.repeat(
            lines, np.diff(self.line_bounds)
        )
        padded_shapes = np.zeros(
            len(positions) + _CONTEXT_RADIUS * len(self.line_bounds), np.int32
        )
        padded_shapes[positions] = self._shapes()
        base_index = 0
        for template in TEMPLATES:
            feature_indices = 0
            for offset in template:
                feature_indices = feature_indices * _NUM_SHAPES + np.roll(
                    padded_shapes, -offset
                )
            yield (base_index + feature_indices).take(positions)
            base_index += _NUM_SHAPES ** len(template)
