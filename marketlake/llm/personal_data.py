"""PII detection using regex patterns for structured values and a CRF tagger for the rest.

The patterns match email addresses, IP addresses, valid card numbers and international phone
numbers. A conditional random field over word shapes, trained on a small table of labelled lines,
tags every line of every text to catch what they miss, such as names, streets and local numbers.
"""

import bisect
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from marketlake.llm.batches import code_point_offsets, map_text_batches, sanitize_text
from marketlake.llm.crf import LinearChainCRF, fit_crf
from marketlake.llm.spans import redact
from marketlake.llm.word_shapes import NUM_FEATURES, Tokens

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The domain is optional so each run is consumed once, which avoids quadratic backtracking.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int, str]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match[0])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation."""
    matches = (
        (match for match in _EMAIL.finditer(text) if match[1]) if "@" in text else (),
        filter(_is_ip, _IP.finditer(text)),
        filter(_is_card, _CARD.finditer(text)),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    by_kind = zip(PATTERN_KINDS, matches)
    return [
        (kind, *match.span(), "pattern") for kind, valid in by_kind for match in valid
    ]


@dataclass(frozen=True)
class PersonalDataModel:
    """CRF tagger for PII. Tag 0 is non-PII text and tag ``n`` maps to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    chain: LinearChainCRF

    def _tagged(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return (row index, kind, start, end) for each run of tokens with the same PII tag."""
        tokens = Tokens.of(texts)
        tags = self.chain.decode(tokens.features(), tokens.line_bounds)
        run_bounds = np.union1d(np.flatnonzero(np.diff(tags)) + 1, tokens.line_bounds)
        is_entity = tags[run_bounds[:-1]] > 0
        first = run_bounds[:-1][is_entity]
        last = run_bounds[1:][is_entity] - 1
        rows = (
            np.searchsorted(tokens.text_starts, tokens.starts[first], side="right") - 1
        )
        byte_offsets = np.stack(
            [tokens.text_starts[rows], tokens.starts[first], tokens.ends[last]]
        )
        text_start, start, end = code_point_offsets(tokens.data, byte_offsets)
        kinds = (self.kinds[tag - 1] for tag in tags[first])
        return zip(
            rows.tolist(),
            kinds,
            (start - text_start).tolist(),
            (end - text_start).tolist(),
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern matches, plus tagger spans not contained in a match."""
        could_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        pattern_spans = [
            (
                sorted(_find_pattern_spans(text.as_py()), key=lambda span: span[1])
                if eligible
                else []
            )
            for text, eligible in zip(texts, could_match)
        ]
        all_spans = [list(spans) for spans in pattern_spans]
        for row, kind, start, end in self._tagged(texts):
            index = bisect.bisect(pattern_spans[row], start, key=lambda span: span[1])
            preceding_matches = pattern_spans[row][
                max(0, index - len(PATTERN_KINDS)) : index
            ]
            if not any(end <= match[2] for match in preceding_matches):
                all_spans[row].append((kind, start, end, "tagger"))
        return [sorted(spans, key=lambda span: span[1]) for spans in all_spans]


def train_personal_data_model(
    examples: DataFrame, max_examples: int = 10_000, steps: int = 300
) -> PersonalDataModel:
    """Train the tagger on short ``text`` rows with ``spans`` of ``kind``, ``start`` and ``end``.

    Samples at most ``max_examples`` rows by hash. A null span list is treated as empty, and
    incomplete spans are ignored. With no examples, the tagger predicts no spans.
    """
    df = examples.select(sanitize_text().alias("text"), "spans")
    return _fit(
        df.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow(), steps
    )


def _fit(sample: pa.Table, steps: int) -> PersonalDataModel:
    annotations = [
        (row, *annotation)
        for row, spans in enumerate(sample["spans"].to_pylist())
        for span in filter(None, spans or ())
        if None not in (annotation := (span["kind"], span["start"], span["end"]))
    ]
    kinds = tuple(sorted({kind for _, kind, _, _ in annotations}))

    tokens = Tokens.of(sample["text"].combine_chunks())
    text_starts = code_point_offsets(tokens.data, tokens.text_starts)
    token_starts = code_point_offsets(tokens.data, tokens.starts)
    tags = np.zeros(len(token_starts), np.int64)
    for row, kind, start, end in annotations:
        bounds = np.clip(
            text_starts[row] + [start, end], text_starts[row], text_starts[row + 1]
        )
        tags[slice(*token_starts.searchsorted(bounds))] = kinds.index(kind) + 1
    features = np.stack(list(tokens.features()))
    crf = fit_crf(
        features, tags, tokens.line_bounds, (NUM_FEATURES, len(kinds) + 1), steps
    )
    return PersonalDataModel(kinds, crf)


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's full text, without a shuffle.

    Each span has ``kind``, ``start``, ``end`` and ``found_by`` (``pattern`` or ``tagger``). Spans
    are sorted by start offset, then in ``PATTERN_KINDS`` order, with tagger spans last. Null or
    empty text has no spans. Rows with null ids and duplicate rows are scanned as usual; empty
    input returns no rows.
    """
    schema = "array<struct<kind: string, start: int, end: int, found_by: string>>"
    return documents.select(
        "doc_id", map_text_batches(model.spans, schema).alias("spans")
    )


def redact_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each detected PII span with ``[KIND]``. Null text is preserved."""

    def mask_pii(texts: pa.Array) -> list[str | None]:
        scanned = zip(texts, model.spans(texts))
        return [
            redact(text.as_py(), spans) if spans else None for text, spans in scanned
        ]

    return documents.withColumn(
        "text", coalesce(map_text_batches(mask_pii, "string"), "text")
    )
