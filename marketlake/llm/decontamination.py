"""Benchmark decontamination using approximate string matching with a q-gram filter.

By the q-gram lemma, a substring within ``k`` edits of a passage of ``m`` characters shares at least
``m - q + 1 - k * q`` q-grams with it, all within ``k + 1`` adjacent diagonals (text position minus
passage position). Shared q-grams are counted in a band that slides over the diagonals, and only
bands that reach this threshold are verified by banded alignment. The filter has no false negatives.
For partial quotes, a sliding window along each band finds matches at any offset of an item. The
corpus is never shuffled: the benchmark is broadcast in blocks of bounded size.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from marketlake.llm.batches import bounded_slices, map_text_batches, concat_ranges
from marketlake.llm.steps import ROW_KEY, broadcast_object, finish_step, join_rows
from marketlake.operators.frames import union_all
from marketlake.workspace import materialize

# Padding between concatenated texts. It is outside the Unicode range, so it matches no character.
_PAD_CODE_POINT = 0x110000
_HITS_PER_SORT = 1 << 21
_BANDS_PER_ALIGNMENT = 4096
_SHORT_GRAM_CHARS = 3
_LEAK_SCHEMA = "struct<item_id: long, item_start: int, item_end: int, start: int, end: int, edits: int>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Matching ignores case and collapses whitespace.

    A leak is a match of either a quote or a whole passage. A quote is any ``quote_chars``
    consecutive characters of an item, at any offset. Passages are equal splits of an item, from
    ``passage_chars`` to twice that in length; a shorter item is a single passage. If a whole item
    matches within the error rate, so does at least one of its passages. Lines of ``line_chars`` or
    more are split the same way, since a line often appears on its own.

    A quote or passage may differ by ``error_rate`` of its length, capped so that at least one
    q-gram stays intact. Items under ``min_chars`` are ignored because they could match by chance.
    """

    error_rate: float = 0.1
    gram_chars: int = 8
    passage_chars: int = 100
    line_chars: int = 50
    min_chars: int = 30
    quote_chars: int = 64

    def __post_init__(self) -> None:
        min_length = min(
            self.min_chars, self.line_chars, self.passage_chars, self.quote_chars
        )
        if not 0 < self.gram_chars <= min_length:
            raise ValueError(
                "gram_chars must be positive and fit into the shortest passage"
            )
        if not 0 <= self.error_rate * self.gram_chars < 1:
            raise ValueError("error_rate must be below 1 / gram_chars")

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        max_edits = (lengths * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, lengths // self.gram_chars - 1)


def _normalize_texts(
    texts: pa.Array, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize and concatenate texts, with ``gap`` padding code points around each one.

    Return the code points, a mask of the characters and padding that were retained, and each text's
    start offset before whitespace was collapsed.
    """
    joined = ("\0" * gap).join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    codes = np.maximum(np.frombuffer(joined.encode("utf-32-le"), "<u4"), 32)
    gap_starts = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(texts).to_numpy() + gap)]
    )
    codes[gap_starts[:, None] + np.arange(gap)] = _PAD_CODE_POINT
    codes[codes == 0xA0] = 32
    is_space = codes == 32
    keep_mask = ~(is_space & np.roll(is_space, 1))
    return codes[keep_mask], keep_mask, gap_starts[:-1] + gap


def _extract_passages(
    item: str, rule: LeakRule
) -> Iterator[tuple[int, int, bytes, list[int] | None]]:
    """Yield the start, end and normalized code points of each passage; duplicates are possible.

    Passages are followed by sections, which overlap so that each quote is fully contained in
    exactly one. The last field, set only for sections, holds each character's offset in the item.
    """
    codes, keep_mask, (text_start,) = _normalize_texts(pa.array([item]), gap=1)
    source_offsets = np.flatnonzero(keep_mask) - text_start
    non_space = np.flatnonzero((codes != 32) & (codes != _PAD_CODE_POINT))
    spans = [(0, len(item)), *(line.span() for line in re.finditer(".+", item))]
    for span_idx, (low, high) in enumerate(
        np.searchsorted(source_offsets[non_space], spans)
    ):
        length = non_space[high - 1] + 1 - non_space[low] if high > low else 0
        if length >= (rule.line_chars if span_idx else rule.min_chars):
            num_passages = max(1, length // rule.passage_chars)
            bounds = (
                non_space[low] + np.arange(num_passages + 1) * length // num_passages
            )
            for start, end in zip(bounds, bounds[1:]):
                # A passage of exactly quote_chars would also match as a quote, giving a duplicate.
                if end - start != rule.quote_chars or length < rule.min_chars:
                    yield source_offsets[start], source_offsets[end - 1] + 1, codes[
                        start:end
                    ].tobytes(), None
    if len(non_space) and (stop := non_space[-1] + 1) - non_space[0] >= rule.min_chars:
        for start in range(
            non_space[0], stop - rule.quote_chars + 1, rule.passage_chars
        ):
            section = slice(
                start, min(stop, start + rule.passage_chars + rule.quote_chars - 1)
            )
            char_offsets = source_offsets[section].tolist()
            yield char_offsets[0], char_offsets[-1] + 1, codes[
                section
            ].tobytes(), char_offsets


class _PassageIndex:
    """Hash index of the q-grams in a block of passages.

    Hash collisions only increase hit counts, so they cannot cause false negatives.
    """

    def __init__(self, passages: pa.Table, rule: LeakRule):
        self._gram_chars = rule.gram_chars
        self._places = list(zip(*passages.drop_columns("codes").to_pydict().values()))
        codes = np.frombuffer(b"".join(passages["codes"].to_pylist()), "<u4")
        self._lengths = (
            pc.binary_length(passages["codes"]).to_numpy().astype(np.int64) // 4
        )
        self._longest = int(self._lengths.max())
        self._codes = np.zeros((len(passages), self._longest), np.uint32)
        self._codes[np.arange(self._longest) < self._lengths[:, None]] = codes

        gram_counts = self._lengths - rule.gram_chars + 1
        self._matched = self._match_lengths(rule)
        self._budgets = rule.budgets(self._matched)
        self._needed = self._matched + 1 - (self._budgets + 1) * rule.gram_chars
        self._most_edits = int(self._budgets.max())
        self._band_width = 3 * self._most_edits + 1

        self._slot_bits = min(22, len(codes).bit_length() + 3)
        slots = self._slots(codes)[
            concat_ranges(np.cumsum(self._lengths) - self._lengths, gram_counts)
        ]
        self._slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._slot_starts = (
            np.cumsum(self._slot_sizes, dtype=np.int32) - self._slot_sizes
        )
        # Adding a text position to an entry gives a key that sorts by passage, then by diagonal.
        passage_idx = np.repeat(np.arange(len(passages)), gram_counts)
        self._entries = (
            (passage_idx << 40) + self._longest - concat_ranges(0, gram_counts)
        )[np.argsort(slots)]

    def _match_lengths(self, rule: LeakRule) -> np.ndarray:
        """Return the number of characters to match for each passage."""
        return self._lengths

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield alignment candidates: passage index, passage offset and band start in the text."""
        for passage_idx, band_starts in self._bands(codes):
            yield passage_idx, np.zeros_like(passage_idx), band_starts

    def _place(self, passage_idx: int, offset: int) -> tuple:
        """Return the benchmark item id, start and end of a match."""
        return self._places[passage_idx]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(codes) - self._gram_chars + 1), np.uint32)
        for position in range(self._gram_chars):
            hashes += codes[position : position + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._slot_bits)

    def _bands(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage index and lowest diagonal of each band that passes the filter."""
        slots = self._slots(codes)
        sizes = self._slot_sizes.take(slots)
        positions = np.flatnonzero(sizes > 0)
        sizes = sizes[positions]
        starts = self._slot_starts.take(slots[positions])
        for chunk in bounded_slices(sizes, _HITS_PER_SORT):
            # Overlap chunks by the maximum match length so all hits of a match fall in one chunk.
            overlap_end = positions[chunk.stop - 1] + self._longest + self._most_edits
            chunk = slice(chunk.start, np.searchsorted(positions, overlap_end))
            keys = self._entries.take(concat_ranges(starts[chunk], sizes[chunk]))
            keys += np.repeat(positions[chunk], sizes[chunk])
            keys.sort()
            # Prefilter with the lowest threshold of any passage: it is cheap and removes most hits.
            lead_keys = keys[self._needed.min() - 1 :]
            first_hit = np.flatnonzero(
                lead_keys - keys[: len(lead_keys)] <= self._most_edits
            )
            passage_idx = keys[first_hit] >> 40
            last_hit = first_hit + self._needed[passage_idx] - 1
            diagonal_span = keys.take(last_hit, mode="clip") - keys[first_hit]
            keys = keys[
                first_hit[
                    (last_hit < len(keys))
                    & (diagonal_span <= self._budgets[passage_idx])
                ]
            ]
            keys = np.unique(keys - keys % (1 << 40) % (self._most_edits + 1))
            for start in range(0, len(keys), _BANDS_PER_ALIGNMENT):
                passage_idx, shifted_diagonals = np.divmod(
                    keys[start : start + _BANDS_PER_ALIGNMENT], 1 << 40
                )
                yield passage_idx, shifted_diagonals - self._longest - self._most_edits

    def _align(
        self,
        codes: np.ndarray,
        passage_idx: np.ndarray,
        offsets: np.ndarray,
        band_starts: np.ndarray,
    ) -> np.ndarray:
        """Return (passage index, edits, start, end, offset) for bands within the edit budget.

        The alignment is vectorized across bands and advances one passage character at a time. Each
        dynamic programming cell stores ``edits * band width + starting diagonal``.
        """
        width = self._band_width
        lengths = self._matched[passage_idx]
        text = codes.take(
            band_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(diagonals, len(passage_idx), axis=1)
        final_costs = costs.copy()
        gap_costs = diagonals * width
        patterns = self._codes[passage_idx, offsets + np.arange(lengths.max())[:, None]]
        for row, characters in enumerate(patterns):
            next_costs = costs + np.int32(width) * (
                text[row : row + width] != characters
            )
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            np.copyto(final_costs, costs, where=lengths == row + 1)
        edits, start_diagonals = np.divmod(final_costs.min(axis=0), width)
        columns = [
            passage_idx,
            edits,
            band_starts + start_diagonals,
            band_starts + final_costs.argmin(axis=0) + lengths,
            offsets,
        ]
        return np.stack(columns, axis=1)[edits <= self._budgets[passage_idx]]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each passage's best match in each text: fewest edits, then earliest position."""
        codes, keep_mask, text_starts = _normalize_texts(texts, gap=self._band_width)
        leaks = [{} for _ in range(len(texts))]
        alignments = [self._align(codes, *bands) for bands in self._candidates(codes)]
        if alignments:
            passage_idx, edits, starts, ends, offsets = np.unique(
                np.concatenate(alignments), axis=0
            ).T
            source_offsets = np.flatnonzero(keep_mask)
            text_lengths = pc.utf8_length(texts).to_numpy()
            text_idx = (
                np.searchsorted(
                    text_starts, source_offsets[(starts + ends) // 2], side="right"
                )
                - 1
            )
            spans = np.clip(
                source_offsets.take([starts, ends], mode="clip")
                - text_starts[text_idx],
                0,
                text_lengths[text_idx],
            )
            matches = np.stack([text_idx, passage_idx, offsets, *spans, edits], axis=1)
            for row, passage, offset, *match in matches.tolist():
                if passage not in leaks[row]:
                    leaks[row][passage] = (*self._place(passage, offset), *match)
        return [list(text_leaks.values()) for text_leaks in leaks]


class _QuoteIndex(_PassageIndex):
    """Section index that matches any ``quote_chars`` consecutive characters of a section."""

    def __init__(self, sections: pa.Table, rule: LeakRule):
        super().__init__(sections.drop_columns("origins"), rule)
        self._quote_chars = rule.quote_chars
        self._origins = pc.list_flatten(sections["origins"]).to_numpy()
        self._firsts = np.cumsum(self._lengths) - self._lengths

    def _match_lengths(self, rule: LeakRule) -> np.ndarray:
        return np.full_like(self._lengths, rule.quote_chars)

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates where a sliding window along the band reaches the q-gram threshold.

        Uses short q-grams, so a few words shared by chance do not reach the threshold.
        """
        gram_size = min(_SHORT_GRAM_CHARS, self._gram_chars)
        quote_grams = self._quote_chars - gram_size + 1
        num_positions = self._longest - gram_size + 1
        text_offsets = np.arange(self._longest + self._band_width)[:, None]
        for section_idx, band_starts in self._bands(codes):
            text = codes.take(band_starts + text_offsets, mode="clip")
            patterns = self._codes[section_idx].T.copy()
            is_shared = np.zeros((num_positions, len(section_idx)), bool)
            for diagonal in range(self._band_width):
                is_match = text[diagonal : diagonal + self._longest] == patterns
                for _ in range(gram_size - 1):
                    is_match = is_match[:-1] & is_match[1:]
                is_shared |= is_match
            prefix_sums = np.cumulative_sum(
                is_shared, axis=0, dtype=np.int32, include_initial=True
            )
            window_counts = prefix_sums[quote_grams:] - prefix_sums[:-quote_grams]
            offsets, band_idx = np.nonzero(
                window_counts >= quote_grams - self._most_edits * gram_size
            )
            candidates = np.stack(
                [section_idx[band_idx], offsets, band_starts[band_idx] + offsets]
            )
            candidates = candidates[
                :, offsets + self._quote_chars <= self._lengths[section_idx[band_idx]]
            ]
            for start in range(0, candidates.shape[1], _BANDS_PER_ALIGNMENT):
                yield tuple(candidates[:, start : start + _BANDS_PER_ALIGNMENT])

    def _place(self, passage_idx: int, offset: int) -> tuple:
        source_offsets = self._origins[self._firsts[passage_idx] + offset :]
        return (
            self._places[passage_idx][0],
            int(source_offsets[0]),
            int(source_offsets[self._quote_chars - 1]) + 1,
        )


class _Block:
    """Passage and quote indexes for one block of the benchmark."""

    def __init__(self, rows: pa.Table, rule: LeakRule):
        index_inputs = {
            _PassageIndex: rows.filter(rows["origins"].is_null()).drop_columns(
                "origins"
            ),
            _QuoteIndex: rows.filter(rows["origins"].is_valid()),
        }
        self._indexes = [
            index_cls(table, rule)
            for index_cls, table in index_inputs.items()
            if len(table)
        ]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        leaks_by_index = (index.leaks(texts) for index in self._indexes)
        return [
            [leak for leaks in results for leak in leaks]
            for results in zip(*leaks_by_index)
        ]


def _build_leak_columns(
    benchmark: DataFrame, rule: LeakRule, block_passages: int
) -> Iterator[Column]:
    """Yield a column of the leaks in ``text`` for each benchmark block; always at least one."""
    passage_type = "array<struct<item_start: int, item_end: int, codes: binary, origins: array<int>>>"
    passages_col = map_text_batches(
        lambda items: [[*_extract_passages(item, rule)] for item in items.to_pylist()],
        passage_type,
    )
    passages = benchmark.select(
        col("item_id").cast("long"), passages_col.alias("passages")
    )
    passages = materialize(passages.select("item_id", inline("passages")).distinct())
    num_blocks = math.ceil(passages.count() / block_passages)
    if not num_blocks:
        yield array().cast(f"array<{_LEAK_SCHEMA}>")
    for block_idx in range(num_blocks):
        in_block = pmod(xxhash64(*passages.columns), lit(num_blocks)) == block_idx
        if len(rows := passages.where(in_block).toArrow()):
            index = broadcast_object(benchmark.sparkSession, _Block(rows, rule))
            yield map_text_batches(
                lambda texts, index=index: index.value.leaks(texts),
                f"array<{_LEAK_SCHEMA}>",
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 10_000,
) -> DataFrame:
    """Return one row per document and matching passage of ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, the passage's ``item_id``, ``item_start`` and ``item_end``, and the
    ``start``, ``end`` and ``edits`` of its best match in the whole text, in code points. Among
    quotes that start within the same ``passage_chars`` of an item, the best match also gets a row.
    Executors hold about ``block_passages`` passages at a time; each block scans the corpus once.

    Null and empty texts never match, and the result is empty if either input is. Null ids are
    preserved. Duplicate documents are each reported; duplicate items are deduplicated.
    """
    return union_all(
        documents.select("doc_id", leaks.alias("leaks")).select(
            "doc_id", inline("leaks")
        )
        for leaks in _build_leak_columns(benchmark, rule, block_passages)
    )


def leaks_per_document(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 10_000,
) -> DataFrame:
    """Return ``doc_id`` and a sorted array of ``leaks`` (see ``find_leaks``) for every input row.

    Each row reports only the leaks in its own text, even if its id is null or duplicated. Clean,
    null and empty texts get an empty array. A benchmark that fits in one block needs no shuffle.
    """
    text_hash = xxhash64("text").alias("text_hash")
    result, *remaining_blocks = (
        documents.select("doc_id", text_hash, leaks.alias("leaks"))
        for leaks in _build_leak_columns(benchmark, rule, block_passages)
    )
    if remaining_blocks:
        exploded = union_all(remaining_blocks).select(
            *ROW_KEY, explode("leaks").alias("leak")
        )
        remaining_leaks = exploded.groupBy(*ROW_KEY).agg(
            collect_set("leak").alias("later")
        )
        all_leaks = concat("leaks", coalesce("later", array()))
        result = join_rows(result, remaining_leaks, "left").withColumn(
            "leaks", all_leaks
        )
    return result.select("doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 10_000,
) -> DataFrame:
    """Return the documents that have no leaks (see ``find_leaks``), preserving all columns."""
    intermediates = []
    for block_idx, leaks in enumerate(
        _build_leak_columns(benchmark, rule, block_passages)
    ):
        # Materialize between blocks; otherwise one task would hold every block in memory.
        if block_idx:
            documents = finish_step(documents, *intermediates)
            intermediates = [documents]
        documents = documents.where(size(leaks) == 0)
    return documents
