"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Texts are tokenized into word shingles. Compact windows assign every subsequence of a text a MinHash
signature, and windows with the same signature are candidates. To avoid generating all pairs, each
window links to one earlier window: the first with identical content if there is one, otherwise the
first overall. A passage shared by a third of the corpus therefore costs one link per window.
If a signature has more than two content variants, linking to the first window can miss duplicates
among the others. Those windows go through an inverted index search: each span is compared with
growing batches of earlier postings of its rarest shingles, until it matches or none are left.
The first postings resolve most spans. The rest mostly fall just below the similarity threshold for
a frequently copied passage, so stricter filters are used to prune those copies without comparison.
Overlapping links are merged into regions, which are then verified against both texts.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from marketlake.llm.batches import (
    bounded_slices,
    code_point_offsets,
    offsets_to_group_ids,
    concat_ranges,
    text_slices,
    sanitize_text,
)
from marketlake.llm.buckets import (
    BUCKET_RECORDS,
    PACK_SCHEMA,
    is_after_first_n,
    hash_isin,
    as_records,
    bucket_count,
    coalesce_chunks,
    occurs_more_than,
    pack_records,
    run_starts,
    unpack_records,
)
from marketlake.llm.compact_windows import compact_windows, join_windows
from marketlake.llm.steps import finish_step
from marketlake.llm.words import Words, mix64
from marketlake.operators.frames import union_all
from marketlake.operators.joins import skew_join

_PASSAGES_SCHEMA = "array<struct<start: int, end: int, source_doc_id: long>>"
_TRAILING_PUNCTUATION = ".,;:!? "
_SLICE_BYTES = 1 << 18
_LOCATION_SCHEMA = "struct<doc_id: long, start: int, end: int>"
_PROGRESS_SCHEMA = f"piece long, place {_LOCATION_SCHEMA}, covered binary, probes array<long>, sources array<{_LOCATION_SCHEMA}>"
_PIECE_WORDS = 512
# Factor by which the search depth in each posting list grows from one pass to the next.
_DEPTH_GROWTH = 8
_INITIAL_DEPTHS = (2, 2 * _DEPTH_GROWTH)
_COMPARISON_BATCH_SIZE = 256
# A chunk sends at most this many windows to a signature's bucket; above that, the signature is hot.
_HOT_SIGNATURE_THRESHOLD = 16
_WINDOW_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("wording", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("is_crowded", "?"),
    ]
)
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("shingle", "<i8"), ("first", "<i8"), ("count", "<i8"), ("sender", "<i4")]
)
_POSTING_DTYPE = np.dtype(
    [("probe", "<i8"), ("source_doc_id", "<i8"), ("source_piece", "<i8")]
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and MinHash LSH settings for detecting duplicate passages.

    A span of ``min_words`` words duplicates a span of an earlier text if the Jaccard similarity of
    their sets of ``shingle_words``-word shingles is at least ``similarity``. Words are runs of
    letters and digits, with A to Z lowercased. Two spans become candidates if all
    ``hashes_per_band`` min-hashes match in one of the ``bands``. Identical spans always do. With
    the defaults, recall is 95% for one pair at the threshold, and longer passages have many pairs.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words < self.min_words:
            raise ValueError(
                "min_words must exceed shingle_words, which must be positive"
            )

    @property
    def width(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    values.cumsum(dtype=np.uint64, out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def _sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` values."""
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        values = mix64(values[:-step], hashed_width) + values[step:]
        hashed_width = hashed_width + step
    return values


def _place() -> Column:
    return struct("doc_id", "start", "end").alias("place")


def _location_if_earlier(location_col: str) -> Column:
    return when(col(location_col)["doc_id"] < col("place.doc_id"), col(location_col))


def _find_first_indices(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``reference``, or -1 if absent."""
    if not len(reference):
        return np.full(len(values), -1)
    order = reference.argsort(kind="stable")
    indices = order.take(reference[order].searchsorted(values), mode="clip")
    return np.where(reference[indices] == values, indices, -1)


def _word_ranges(words: Words, regions: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's regions (``start``, ``end`` in bytes) to half-open word index ranges."""
    row_indices = pc.list_parent_indices(regions).to_numpy()
    byte_offsets = [
        regions.flatten().field(name).to_numpy() for name in ("start", "end")
    ]
    word_indices = np.searchsorted(
        words.starts, words.text_starts[row_indices] + byte_offsets
    )
    return tuple(np.minimum(word_indices, words.bounds[row_indices + 1]))


def _signed_windows(rows: pa.RecordBatch, rule: PassageRule) -> Iterator[np.ndarray]:
    """Yield the signature, content hash and byte location of each window, one array per band."""
    words = Words.of(rows["text"])
    text_indices = offsets_to_group_ids(words.bounds)
    can_start = (
        np.arange(len(text_indices)) + rule.min_words <= words.bounds[1:][text_indices]
    )
    if not can_start.any():
        return
    shingles = words.shingles(rule.shingle_words)
    span_hashes = _sliding_sums(mix64(shingles), rule.width)
    prefix_sums = np.cumulative_sum(span_hashes, include_initial=True)
    for band in range(rule.bands):
        seeds = range(band * rule.hashes_per_band, (band + 1) * rule.hashes_per_band)
        windows = join_windows(
            [
                compact_windows(mix64(shingles, seed) | 1, can_start, rule.width)
                for seed in seeds
            ]
        )
        row_indices = text_indices[windows.first]
        text_starts = words.text_starts[row_indices]
        last_word = windows.right + rule.shingle_words - 1
        content_hash = (
            prefix_sums[windows.right - rule.width + 2] - prefix_sums[windows.left]
        )
        hashes = windows.signature.view(np.int64), content_hash.view(np.int64)
        start = words.starts[windows.left] - text_starts
        end = words.ends[last_word] - text_starts
        yield as_records(
            _WINDOW_DTYPE,
            *hashes,
            rows["doc_id"].to_numpy()[row_indices],
            start,
            end,
            False,
        )


def _sort_records(records: np.ndarray, *names: str) -> np.ndarray:
    return records.take(np.lexsort([records[name] for name in reversed(names)]))


def _link_bucket_windows(packs: pa.Table) -> pa.Table:
    """Compute ``_link_windows`` for one bucket, which has all windows of its non-hot signatures."""
    location_fields = ["doc_id", "start", "end"]
    windows = unpack_records(packs, _WINDOW_DTYPE)
    windows = windows.compress(
        windows["is_crowded"] | occurs_more_than(windows["signature"], 1)
    )
    windows = _sort_records(windows, "signature", *location_fields)
    signature, content_hash, doc_id = (
        windows[name] for name in ("signature", "wording", "doc_id")
    )

    first = run_starts(signature)
    first_exact = np.empty(len(windows), np.int64)
    by_content = np.lexsort([content_hash, first])
    first_exact[by_content] = by_content[run_starts(first, content_hash[by_content])]
    has_source = doc_id[first] < doc_id
    has_exact_match = doc_id[first_exact] < doc_id
    variant_count, linked_count, hot_count = (
        np.bincount(first[mask], minlength=len(first))[first]
        for mask in (
            first_exact == np.arange(len(first_exact)),
            has_source,
            windows["is_crowded"],
        )
    )
    needs_search = ~has_exact_match & (variant_count > 2) & (linked_count > 0)

    def to_struct_array(
        records: np.ndarray, names: list[str], is_null: np.ndarray
    ) -> pa.Array:
        fields = [records[name].copy() for name in names]
        return pa.StructArray.from_arrays(fields, names, mask=pa.array(is_null))

    links = {
        "place": to_struct_array(
            windows, location_fields, np.zeros(len(windows), bool)
        ),
        "source": to_struct_array(
            windows.take(np.where(has_exact_match, first_exact, first)),
            location_fields,
            ~has_source,
        ),
        "may_hide": needs_search,
        "crowd": to_struct_array(windows, ["signature", "wording"], hot_count == 0),
    }
    return pa.table(links).filter(has_source | needs_search | (hot_count > 0))


def _link_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Link each window's ``place`` to an earlier ``source``, if one exists.

    ``may_hide`` flags windows whose link could mask another match. A window with an earlier exact
    match is not flagged, since it can mask nothing that the earlier window would not.
    Windows with a hot signature are salted across all buckets to avoid task skew. They are returned
    with ``crowd`` set and must be linked by ``_link_hot_signatures``.
    """
    # Words average about six bytes, and each hash yields about two windows per `rule.width` words.
    windows_per_byte = rule.bands * rule.hashes_per_band / (3 * rule.width)
    num_buckets = bucket_count(texts, octet_length("text") * windows_per_byte)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                yield from _signed_windows(batch[row_slice], rule)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in coalesce_chunks(generate_windows(batches)):
            signature = windows["signature"].copy()
            needs_salt = is_after_first_n(signature, _HOT_SIGNATURE_THRESHOLD)
            windows["is_crowded"] = hash_isin(signature, signature[needs_salt])
            yield pack_records(
                windows, signature + needs_salt * needs_salt.cumsum(), num_buckets
            )

    valid_texts = texts.where(col("doc_id").isNotNull()).withColumn(
        "text", sanitize_text()
    )
    # Sort so that a retried task assigns each window to the same bucket.
    packs = valid_texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partition_windows, PACK_SCHEMA
    )
    hot_key_schema = "struct<signature: long, wording: long>"
    schema = f"place {_LOCATION_SCHEMA}, source {_LOCATION_SCHEMA}, may_hide boolean, crowd {hot_key_schema}"
    return finish_step(
        packs.groupBy("bucket").applyInArrow(_link_bucket_windows, schema)
    )


def _build_shingled_pieces(rows: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Merge each row's overlapping ``windows`` and return their byte locations and shingles.

    Long merged ranges are split into overlapping pieces so that each window fits entirely in one.
    """
    words = Words.of(rows["text"])
    spans = np.stack(_word_ranges(words, rows["windows"]))
    spans = spans[:, spans[1] - spans[0] >= rule.min_words]
    starts, ends = spans[:, spans[0].argsort()]
    is_new_range = starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    bins = (starts - np.maximum.accumulate(starts * is_new_range)) // _PIECE_WORDS
    first_indices = np.flatnonzero(is_new_range | (np.diff(bins, prepend=0) > 0))
    starts = starts[first_indices]
    ends = np.maximum.reduceat(ends, first_indices)
    counts = ends - starts - rule.shingle_words + 1
    shingles = mix64(words.shingles(rule.shingle_words)[concat_ranges(starts, counts)])
    offsets = np.cumulative_sum(counts, dtype=np.int32, include_initial=True)
    row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    text_starts = words.text_starts[row_indices]
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(row_indices),
            "start": (words.starts[starts] - text_starts).astype(np.int32),
            "end": (words.ends[ends - 1] - text_starts).astype(np.int32),
            "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        }
    )


def _extract_pieces(
    windows: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ``piece`` hash, ``place`` and ``shingles`` of the text covered by the windows."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                yield _build_shingled_pieces(batch[row_slice], rule)

    window_ranges = collect_list(struct("place.start", "place.end")).alias("windows")
    windows_by_doc = (
        windows.groupBy("place.doc_id").agg(window_ranges).hint("shuffle_hash")
    )
    matched_texts = texts.join(windows_by_doc, "doc_id").withColumn(
        "text", sanitize_text()
    )
    pieces = matched_texts.mapInArrow(
        shingle_batches, "doc_id long, start int, end int, shingles array<long>"
    )
    piece_id = xxhash64(*pieces.columns).alias("piece")
    return finish_step(pieces.select(piece_id, _place(), "shingles"))


def _find_unresolved_spans(
    is_shared: np.ndarray, covered: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the starts of spans not yet fully covered whose shared shingles allow a match."""
    width = rule.width
    (starts,) = (is_shared[: 1 - width] & is_shared[width - 1 :]).nonzero()
    if len(starts):
        starts = starts[
            _sliding_sums(is_shared, width)[starts] >= rule.similarity * width
        ]
    if len(starts) and np.count_nonzero(covered):
        starts = starts[_sliding_sums(covered, width)[starts] < width]
    return starts


def _select_probes(
    own: np.ndarray,
    holders: np.ndarray,
    covered: np.ndarray,
    tried: int,
    rule: PassageRule,
) -> np.ndarray:
    """Select the shingles to look up to find every untried source of an unresolved span.

    A matching source must contain both endpoints of the span (endpoint filter) and at least one of
    its rarest shingles (prefix filter). Each span uses the filter with fewer postings, according to
    the shingle frequencies in ``holders``.
    """
    starts = _find_unresolved_spans(holders > 0, covered, rule)
    if not len(starts):
        return own[:0]
    size = len(holders)
    max_missing = rule.width - math.ceil(rule.similarity * rule.width)
    frequency_keys = sliding_window_view(holders * size + np.arange(size), rule.width)[
        starts
    ]
    endpoint = np.minimum(frequency_keys[:, 0], frequency_keys[:, -1]) % size
    rarest = np.sort(frequency_keys)[:, : max_missing + 1] % size
    use_endpoint = holders[endpoint] <= holders[rarest].sum(axis=1)
    positions = np.union1d(endpoint[use_endpoint], rarest[~use_endpoint])
    return own[positions[holders[positions] > tried]]


def _select_strict_filters(
    own: np.ndarray, holders: np.ndarray, covered: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of probe shingles and the starts of spans to check for short matches.

    Every matching source contains one of the shingles or passes the check for one of the spans.
    A match with a full width of distinct shingles has an extra shingle for each missing one, so it
    can miss only about half as many. All other matches are in sources flagged by
    ``_may_have_short_match``. A span uses this two-part search if it at least halves the postings
    to compare.
    """
    width, size = rule.width, len(own)
    starts = _find_unresolved_spans(holders > 0, covered, rule)
    frequency_keys = np.sort(
        sliding_window_view(holders * size + _find_first_indices(own, own), width)[
            starts
        ]
    )
    counts, positions = np.divmod(frequency_keys, size)
    is_new = np.diff(frequency_keys, prepend=-1) > 0
    num_distinct = is_new.sum(axis=1, keepdims=True)
    num_missing = is_new.cumsum(axis=1) - 1
    prefix = is_new & (num_distinct - num_missing >= rule.similarity * num_distinct)
    strict_prefix = is_new & (
        num_distinct - num_missing >= rule.similarity * (width + num_missing)
    )
    prefix_cost, strict_cost = (
        counts.sum(axis=1, where=mask) for mask in (prefix, strict_prefix)
    )
    endpoint = np.where(
        holders[starts] <= holders[starts + width - 1], starts, starts + width - 1
    )
    use_strict = 2 * strict_cost < np.minimum(prefix_cost, holders[endpoint])
    use_strict &= holders[endpoint] <= _DEPTH_GROWTH * prefix_cost
    use_endpoint = ~use_strict & (holders[endpoint] <= prefix_cost)
    is_selected = (
        np.where(use_strict[:, None], strict_prefix, prefix) & ~use_endpoint[:, None]
    )
    return (
        np.union1d(endpoint[use_endpoint], positions[is_selected]),
        starts[use_strict],
    )


def _endpoint_probe(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash a span's endpoints into the probe key for sources that may have a short match."""
    return mix64(first.view(np.uint64)).view(np.int64) ^ last


def _select_strict_probes(
    own: np.ndarray,
    holders: np.ndarray,
    covered: np.ndarray,
    tried: int,
    rule: PassageRule,
) -> np.ndarray:
    """Select probes like ``_select_probes``, but using ``_select_strict_filters``."""
    positions, starts = _select_strict_filters(own, holders, covered, rule)
    starts = starts[
        np.minimum(holders[starts], holders[starts + rule.width - 1]) > tried
    ]
    endpoint_probes = _endpoint_probe(own[starts], own[starts + rule.width - 1])
    return np.concatenate([own[positions[holders[positions] > tried]], endpoint_probes])


def _may_have_short_match(
    source: np.ndarray, first: np.ndarray, last: np.ndarray, width: int
) -> np.ndarray:
    """Flag endpoint pairs whose match in the source may have under ``width`` distinct shingles."""
    novel_counts = _cumulative_novel_counts(source, width)
    positions = np.arange(len(source))
    short_forward = source[
        novel_counts.take(positions + width, mode="clip") - novel_counts[:-1] < width
    ]
    short_backward = source[
        novel_counts[1:] - novel_counts.take(positions + 1 - width, mode="clip") < width
    ]
    after_first = _find_first_indices(first, source[::-1])
    before_last = _find_first_indices(last, source)
    is_close = after_first + before_last + 2 - len(source) < width
    is_short = (_find_first_indices(first, short_forward) >= 0) | (
        _find_first_indices(last, short_backward) >= 0
    )
    return (after_first >= 0) & (before_last >= 0) & (is_close | is_short)


def _split_list_column(column: pa.Array) -> list[np.ndarray]:
    values = column.values.to_numpy()
    return [
        values[start:end]
        for start, end in itertools.pairwise(column.offsets.to_pylist())
    ]


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and the parent row index of each."""
    return pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()


def _aggregate_shingle_counts(
    shingles: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray | int, sender: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle's first document and total count, plus the inverse indices."""
    distinct, inverse = np.unique(shingles, return_inverse=True)
    first_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    totals = np.zeros(len(distinct), np.int64)
    np.minimum.at(first_doc_ids, inverse, doc_ids)
    np.add.at(totals, inverse, counts)
    return (
        as_records(_SHINGLE_COUNT_DTYPE, distinct, first_doc_ids, totals, sender),
        inverse,
    )


def _find_shared_shingles(pieces: GroupedData, num_buckets: int) -> DataFrame:
    """For each bucket of pieces, return packed global counts of its non-unique shingles.

    Counts are pre-aggregated, so a bucket sends each shingle once regardless of its frequency.
    """

    def compute_partial_counts(own: pa.Table) -> pa.Table:
        shingles, row_indices = _flatten_lists(own["shingles"])
        partials, _ = _aggregate_shingle_counts(
            shingles, own["doc_id"].to_numpy()[row_indices], 1, own["bucket"][0].as_py()
        )
        return pa.table(pack_records(partials, partials["shingle"], num_buckets))

    def merge_counts(packs: pa.Table) -> pa.Table:
        partials = unpack_records(packs, _SHINGLE_COUNT_DTYPE)
        totals, inverse = _aggregate_shingle_counts(
            *(partials[name].copy() for name in ("shingle", "first", "count"))
        )
        is_repeated = (totals["count"] > 1)[inverse]
        return pa.table(
            pack_records(
                totals.take(inverse[is_repeated]),
                partials["sender"][is_repeated],
                num_buckets,
            )
        )

    return (
        pieces.applyInArrow(compute_partial_counts, PACK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_counts, PACK_SCHEMA)
    )


def _find_candidate_pieces(
    pieces: DataFrame, num_buckets: int, rule: PassageRule
) -> DataFrame:
    """Return pieces that may duplicate an earlier one, with their ``probes`` and null ``covered``.

    ``holders`` is each shingle's global frequency, or 0 if no earlier document contains it.
    """
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("shingles", "holders", "probes")
    )
    result_type = DataType.fromDDL(
        f"piece long, place {_LOCATION_SCHEMA}, {array_fields}"
    )
    schema = to_arrow_schema(result_type)

    def select_candidates(own: pa.Table, packs: pa.Table) -> pa.Table:
        totals = unpack_records(packs, _SHINGLE_COUNT_DTYPE)
        if not len(totals):
            return schema.empty_table()
        own = own.take(np.unique(own["piece"].to_numpy(), return_index=True)[1])
        shingles, row_indices = _flatten_lists(own["shingles"])
        indices = (
            pc.index_in(shingles, pa.array(totals["shingle"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        is_shared = (indices >= 0) & (
            totals["first"][indices] < own["doc_id"].to_numpy()[row_indices]
        )
        frequencies = totals["count"][indices] * is_shared
        offsets = row_indices.searchsorted(np.arange(len(own) + 1))
        results = []
        for row in np.flatnonzero(
            np.bincount(row_indices[is_shared]) >= rule.similarity * rule.width
        ):
            piece_slice = slice(offsets[row], offsets[row + 1])
            covered = np.zeros(piece_slice.stop - piece_slice.start, bool)
            if len(
                probes := _select_probes(
                    shingles[piece_slice], frequencies[piece_slice], covered, 0, rule
                )
            ):
                results.append((row, frequencies[piece_slice], probes))
        if not results:
            return schema.empty_table()
        selected_rows, *state = map(list, zip(*results))
        selected = own.select(["piece", "place", "shingles"]).take(selected_rows)
        return pa.table([*selected.columns, *state], schema=schema)

    bucket = pmod("piece", lit(num_buckets)).alias("bucket")
    grouped = pieces.select(bucket, "place.doc_id", "*").groupBy("bucket")
    shingle_counts = _find_shared_shingles(grouped, num_buckets).groupBy("bucket")
    candidates = grouped.cogroup(shingle_counts).applyInArrow(
        select_candidates, result_type
    )
    return finish_step(candidates.withColumn("covered", lit(None).cast("binary")))


def _add_strict_probes(unresolved: DataFrame, rule: PassageRule) -> DataFrame:
    """Replace each piece's probes with strict probes and add the ``ends`` of its endpoint probes."""
    endpoints_schema = "array<struct<first: long, last: long, rarer: long>>"
    result_type = DataType.fromDDL(f"probes array<long>, ends {endpoints_schema}")
    arrow_type = to_arrow_type(result_type)

    def build_probes(own: np.ndarray, holders: np.ndarray, covered: bytes) -> tuple:
        positions, starts = _select_strict_filters(
            own, holders, np.frombuffer(covered, bool), rule
        )
        first = own[starts]
        last = own[starts + rule.width - 1]
        rarer = np.where(
            holders[starts] <= holders[starts + rule.width - 1], first, last
        )
        probes = np.concatenate(
            [own[positions[holders[positions] > 0]], _endpoint_probe(first, last)]
        )
        return probes, list(zip(first.tolist(), last.tolist(), rarer.tolist()))

    @arrow_udf(result_type)
    def build_probes_udf(
        shingles: pa.Array, holders: pa.Array, covered: pa.Array
    ) -> pa.Array:
        states = map(
            build_probes,
            _split_list_column(shingles),
            _split_list_column(holders),
            covered.to_pylist(),
        )
        return pa.array(list(states), arrow_type)

    pieces = unresolved.drop("probes")
    state = build_probes_udf.asNondeterministic()("shingles", "holders", "covered")
    with_probes = pieces.withColumn("state", state).select(*pieces.columns, "state.*")
    return finish_step(with_probes.where(F.size("probes") > 0))


def _get_earliest_postings(
    pieces: DataFrame, suspects: DataFrame, num_buckets: int, depth: int
) -> DataFrame:
    """Return the earliest ``depth`` postings for each candidate probe, with their ``rank``."""

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            sizes = pc.list_value_length(batch["shingles"]).to_numpy()
            for row_slice in bounded_slices(sizes, BUCKET_RECORDS):
                shingles, row_indices = _flatten_lists(batch["shingles"][row_slice])
                id_columns = (
                    batch[name][row_slice].to_numpy()[row_indices]
                    for name in ("doc_id", "piece")
                )
                yield as_records(_POSTING_DTYPE, shingles, *id_columns)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in coalesce_chunks(generate_postings(batches)):
            # A posting outside its chunk's earliest `depth` cannot be among the earliest globally.
            postings = postings.compress(~is_after_first_n(postings["probe"], depth))
            yield pack_records(postings, postings["probe"], num_buckets)

    def partition_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = batch["probes"].flatten().unique().to_numpy()
            yield pack_records(probes, probes, num_buckets)

    def select_earliest(bucket_postings: pa.Table, bucket_probes: pa.Table) -> pa.Table:
        postings = unpack_records(bucket_postings, _POSTING_DTYPE)
        postings = postings.compress(
            hash_isin(
                postings["probe"],
                unpack_records(bucket_probes, _POSTING_DTYPE["probe"]),
            )
        )
        postings = _sort_records(postings, *_POSTING_DTYPE.names)
        rank = np.arange(len(postings)) - run_starts(postings["probe"]) + 1
        ranked = pa.table(
            {name: postings[name].copy() for name in _POSTING_DTYPE.names}
            | {"rank": rank}
        )
        return ranked.filter(rank <= depth)

    sources = pieces.select(
        "place.doc_id", "piece", array_distinct("shingles").alias("shingles")
    )
    posting_packs = sources.sortWithinPartitions("doc_id", "piece").mapInArrow(
        partition_postings, PACK_SCHEMA
    )
    probe_packs = suspects.select("probes").mapInArrow(partition_probes, PACK_SCHEMA)
    cogrouped = posting_packs.groupBy("bucket").cogroup(probe_packs.groupBy("bucket"))
    schema = "probe long, source_doc_id long, source_piece long, rank long"
    return finish_step(cogrouped.applyInArrow(select_earliest, schema))


def _build_postings(
    sources: DataFrame, suspects: DataFrame, shingles: Column | str
) -> DataFrame:
    """Return the (``source_piece``, ``source_doc_id``, ``probe``) postings for ``shingles``."""
    postings = sources.select(
        "source_piece",
        col("source_place.doc_id").alias("source_doc_id"),
        explode(array_distinct("source_shingles")).alias("probe"),
    )
    # Materialize, or Spark would underestimate the exploded rows and broadcast them.
    probes = finish_step(suspects.select(explode(shingles).alias("probe")).distinct())
    return skew_join(postings, probes.hint("shuffle_hash"), "probe", "left_semi")


def _build_strict_postings(
    sources: DataFrame, suspects: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build postings for the strict probes. Spans with the same endpoints share one lookup."""

    @arrow_udf("array<long>")
    def find_short_match_probes_udf(
        shingles: pa.Array, first_shingles: pa.Array, last_shingles: pa.Array
    ) -> pa.Array:
        probes = [
            _endpoint_probe(first, last)[
                _may_have_short_match(source, first, last, rule.width)
            ]
            for source, first, last in zip(
                *map(_split_list_column, (shingles, first_shingles, last_shingles))
            )
        ]
        return pa.array(probes, pa.list_(pa.int64()))

    postings = finish_step(
        _build_postings(sources, suspects, concat("probes", "ends.rarer"))
    )
    endpoints = (
        suspects.select(inline("ends")).distinct().withColumnRenamed("rarer", "probe")
    )
    endpoints_by_source = skew_join(postings, endpoints.hint("merge"), "probe").groupBy(
        "source_piece", "source_doc_id"
    )
    endpoints_by_source = endpoints_by_source.agg(
        collect_list(struct("first", "last")).alias("ends")
    ).hint("merge")
    probes = find_short_match_probes_udf.asNondeterministic()(
        "source_shingles", "ends.first", "ends.last"
    )
    with_probes = sources.join(endpoints_by_source, "source_piece").withColumn(
        "probes", probes
    )
    endpoint_postings = with_probes.select(
        "source_piece", "source_doc_id", explode("probes").alias("probe")
    )
    return finish_step(postings.unionByName(endpoint_postings), postings)


def _get_next_postings(postings: DataFrame, tried: int, depth: int) -> DataFrame:
    """Return each probe's postings ranked ``tried + 1`` to ``depth``, where 1 is the earliest."""
    window_spec = Window.partitionBy("probe").orderBy("source_doc_id", "source_piece")
    if "rank" not in postings.columns:
        postings = postings.withColumn("rank", row_number().over(window_spec))
    return postings.where(col("rank").between(tried + 1, depth)).drop("rank")


def _tried(
    pairs: DataFrame,
    suspects: DataFrame,
    depth: int,
    choose_probes: Callable,
    rule: PassageRule,
) -> DataFrame:
    """Return each paired piece's ``sources`` that add coverage and ``probes`` for unresolved spans.

    A piece's own row is sorted before its pairs to avoid copying its shingles into every pair.
    """
    schema = to_arrow_schema(DataType.fromDDL(_PROGRESS_SCHEMA))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            batch_rows = zip(
                batch["piece"].to_pylist(), _split_list_column(batch["source_shingles"])
            )
            yield from (
                (piece_id, source, batch, index)
                for index, (piece_id, source) in enumerate(batch_rows)
            )

    def verify_piece(piece_id: int, candidates: Iterator[tuple]) -> dict | None:
        _, _, batch, index = next(candidates)
        if (first := next(candidates, None)) is None:
            return None
        own, frequencies = (
            batch[name][index].values.to_numpy() for name in ("shingles", "holders")
        )
        covered = np.frombuffer(
            batch["covered"][index].as_py() or bytes(len(own)), bool
        )
        location = batch["place"][index].as_py()
        sources = []
        is_unresolved = True
        for _, source, batch, index in itertools.chain([first], candidates):
            repeated = (
                find_repeated_shingles(own, source, rule, covered)
                if is_unresolved
                else covered
            )
            if (repeated > covered).any():
                covered = repeated
                sources.append(batch["source_place"][index].as_py())
                is_unresolved = (
                    len(_find_unresolved_spans(frequencies > 0, covered, rule)) > 0
                )
        probes = (
            choose_probes(own, frequencies, covered, depth, rule)
            if is_unresolved
            else own[:0]
        )
        return dict(
            zip(schema.names, (piece_id, location, covered.tobytes(), probes, sources))
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_piece = itertools.groupby(iter_rows(batches), lambda row: row[0])
        results = filter(None, itertools.starmap(verify_piece, by_piece))
        while chunk := list(itertools.islice(results, 1_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    combined = suspects.unionByName(pairs, allowMissingColumns=True)
    sorted_rows = combined.repartition("piece").sortWithinPartitions(
        "piece", "source_place"
    )
    return sorted_rows.mapInArrow(verify_partition, _PROGRESS_SCHEMA)


def _get_unresolved_candidates(suspects: DataFrame, progress: DataFrame) -> DataFrame:
    """Return candidates still unresolved after a pass, with updated ``covered`` and ``probes``."""
    unresolved = progress.where(F.size("probes") > 0).select(
        "piece", "covered", "probes"
    )
    return suspects.drop("covered", "probes").join(unresolved.hint("merge"), "piece")


def _search_sources(
    suspects: DataFrame,
    sources: DataFrame,
    postings: DataFrame,
    depths: Iterable[int],
    choose_probes: Callable,
    rule: PassageRule,
) -> list[DataFrame]:
    """Run one search pass per depth while any piece is unresolved; return each pass's progress."""
    passes, previous_depth = [], 0
    for depth in depths:
        unresolved = (passes[-1] if passes else suspects).where(F.size("probes") > 0)
        if passes and unresolved.isEmpty():
            break
        probes = unresolved.select(
            "piece", "place.doc_id", explode("probes").alias("probe")
        )
        hits = skew_join(
            probes.hint("merge"),
            _get_next_postings(postings, previous_depth, depth),
            "probe",
        )
        hits = (
            hits.where("source_doc_id < doc_id")
            .select("piece", "source_piece")
            .distinct()
        )
        candidates = (
            _get_unresolved_candidates(suspects, passes[-1]) if passes else suspects
        ).drop("probes")
        pairs = skew_join(hits, sources, "source_piece")
        passes.append(
            finish_step(_tried(pairs, candidates, depth, choose_probes, rule))
        )
        previous_depth = depth
    return passes


def _find_missed_links(pieces: DataFrame, rule: PassageRule) -> DataFrame:
    """Return (``place``, ``source``) links that cover every span matching an earlier piece.

    Covered spans leave the search, so a hot passage is only compared with its earliest postings.
    """
    num_buckets = bucket_count(pieces, F.size("shingles"))
    candidates = _find_candidate_pieces(pieces, num_buckets, rule)
    sources = pieces.toDF(*(f"source_{name}" for name in pieces.columns))
    postings = _get_earliest_postings(
        pieces, candidates, num_buckets, _INITIAL_DEPTHS[-1]
    )
    passes = _search_sources(
        candidates, sources, postings, _INITIAL_DEPTHS, _select_probes, rule
    )
    intermediates = [pieces, candidates, postings]
    if not passes[-1].where(F.size("probes") > 0).isEmpty():
        candidates = _add_strict_probes(
            _get_unresolved_candidates(candidates, passes[-1]), rule
        )
        postings = _build_strict_postings(sources, candidates, rule)
        depths = (
            _INITIAL_DEPTHS[-1] * _DEPTH_GROWTH**step for step in itertools.count(1)
        )
        passes += _search_sources(
            candidates.drop("ends"),
            sources,
            postings,
            depths,
            _select_strict_probes,
            rule,
        )
        intermediates += [candidates, postings]
    links = union_all(passes).select("place", explode("sources").alias("source"))
    return finish_step(links, *intermediates, *passes)


def _link_hot_signatures(hot_windows: DataFrame) -> DataFrame:
    """Like ``_link_windows``, but use aggregations and joins that split a signature over tasks."""
    variant_keys = ["signature", "wording"]
    windows = hot_windows.select("crowd.*", "place")
    aggregations = F.min("place").alias("same"), F.max("place.doc_id").alias("last")
    variants = finish_step(windows.groupBy(*variant_keys).agg(*aggregations))
    is_ambiguous = (count("*") > 2) & (F.min("same.doc_id") < F.max("last"))
    first_windows = variants.groupBy("signature").agg(
        F.min("same").alias("first"), is_ambiguous.alias("is_contested")
    )
    linked = skew_join(
        windows, skew_join(variants, first_windows, "signature"), variant_keys
    )
    first_exact, first = (_location_if_earlier(name) for name in ("same", "first"))
    needs_search = (first_exact.isNull() & col("is_contested")).alias("may_hide")
    linked = linked.select(
        "place", coalesce(first_exact, first).alias("source"), needs_search
    )
    return finish_step(linked.where("may_hide OR source IS NOT NULL"), variants)


def _find_candidate_regions(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Link windows and pieces to a ``source`` in an earlier document, and merge the links."""
    linked = _link_windows(texts, rule)
    hot_links = _link_hot_signatures(linked.where("crowd IS NOT NULL"))
    windows = linked.where("crowd IS NULL").drop("crowd").unionByName(hot_links)
    missed_links = _find_missed_links(
        _extract_pieces(windows.where("may_hide"), texts, rule), rule
    )
    links = missed_links.unionByName(windows.drop("may_hide")).where(
        col("source").isNotNull()
    )
    return finish_step(
        _merge_overlapping_links(links, rule), linked, hot_links, missed_links
    )


def _merge_overlapping_links(links: DataFrame, rule: PassageRule) -> DataFrame:
    """For each document and source, merge links that overlap in the document into regions."""
    links = links.select(
        "place.*",
        *(col(f"source.{n}").alias(f"source_{n}") for n in ("doc_id", "start", "end")),
    )
    pair_keys = ["doc_id", "source_doc_id"]
    aggregations = [
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
    ]
    # The bin size is the minimum link length in bytes, so links starting in one bin must overlap.
    start_bin = expr(f"start div {2 * rule.min_words - 1}").alias("cell")
    binned = links.groupBy(*pair_keys, start_bin).agg(*aggregations)
    window_spec = Window.partitionBy(*pair_keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = binned.withColumn("opens", col("start") > max_previous_end)
    numbered = flagged.withColumn("region", count_if("opens").over(window_spec))
    return numbered.groupBy(*pair_keys, "region").agg(*aggregations)


def _cumulative_novel_counts(values: np.ndarray, lookback: int) -> np.ndarray:
    """Return a running count, starting at 0, of values not among the ``lookback`` before them."""
    order = values.argsort(kind="stable")
    is_novel = np.ones(len(values), bool)
    is_novel[order[1:]] = (np.diff(values[order]) != 0) | (np.diff(order) > lookback)
    return np.cumulative_sum(is_novel, include_initial=True)


def _coverage_mask(starts: np.ndarray, size: int, width: int) -> np.ndarray:
    """Flag which of ``size`` positions are covered by a span. ``starts`` must be ascending."""
    covered = np.zeros(size, bool)
    if len(starts):
        covered[starts[0] : starts[-1] + width] = True
        for gap in (starts[1:] - starts[:-1] > width).nonzero()[0].tolist():
            covered[starts[gap] + width : starts[gap + 1]] = False
    return covered


def _match_spans_in_order(
    positions: np.ndarray, starts: np.ndarray, size: int, rule: PassageRule
) -> np.ndarray:
    """Flag the spans that have a match in a source of ``size`` distinct shingles.

    The shared shingles' ``positions`` in the source must be increasing, so that intersection sizes
    can be computed from prefix sums.
    """
    width = rule.width
    prefix_sums = np.zeros(size + 1, np.int64)
    prefix_sums[positions + 1] = 1
    prefix_sums = prefix_sums.cumsum()
    low = positions[starts]
    high = positions[starts + width - 1] + 1
    intersection = prefix_sums[high] - prefix_sums[low]
    length = high - low
    is_end_to_end_match = (
        intersection >= rule.similarity * (width + length - intersection)
    ) & (length <= 2 * width)
    if is_end_to_end_match.all():
        return is_end_to_end_match
    lows = np.maximum([low, low, high - width], 0)
    highs = np.minimum([np.minimum(high, low + 2 * width), low + width, high], size)
    intersection = (
        prefix_sums[np.minimum(highs, high)] - prefix_sums[np.maximum(lows, low)]
    )
    return (
        intersection >= rule.similarity * (width + highs - lows - intersection)
    ).any(axis=0)


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = values.argsort(kind="stable")
    previous = np.full(len(values), -1)
    previous[order[1:]] = np.where(np.diff(values[order]) == 0, order[:-1], -1)
    return previous


def _sliding_distinct_sums(
    values: np.ndarray, previous: np.ndarray, width: int
) -> np.ndarray:
    """Like ``_sliding_sums``, but skip positions whose ``previous`` occurrence is in the span."""
    values, deltas = values.astype(np.uint64), np.zeros(len(values) + 1, np.uint64)
    np.add.at(deltas, np.maximum(previous, np.arange(len(values)) - width) + 1, values)
    deltas[1:] -= values
    return deltas[:-width].cumsum()


def _match_spans_forward(
    own: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    distinct_counts: np.ndarray,
    max_length: int,
    rule: PassageRule,
) -> np.ndarray:
    """Flag the spans that match a source span starting with the same shingle.

    Shingles must be encoded as small integers; ``distinct_counts`` is each span's shingle set size.
    Source spans are ``rule.width`` long. With a larger ``max_length``, they may also end at any
    occurrence of the span's last shingle within that length or, if there is none, at that length.
    """
    width = rule.width
    # Padding with the last shingle does not change the set of a span truncated by the source's end.
    padded = np.append(source, np.full(max_length - 1, source[-1]))
    previous, source_starts = _find_previous_occurrences(padded), np.arange(len(source))
    if np.bincount(source)[own[starts]].sum() > _COMPARISON_BATCH_SIZE:
        content_hashes = _sliding_hashes(mix64(padded.view(np.uint64)), max_length)
        _, source_starts = np.unique(content_hashes, return_index=True)
    source_starts = source_starts[source[source_starts].argsort()]
    low, high = (
        source[source_starts].searchsorted(own[starts], side)
        for side in ("left", "right")
    )
    position_keys = np.append(
        np.sort(own * len(own) + np.arange(len(own))), np.iinfo(np.int64).max
    )

    is_match = np.zeros(len(starts), bool)
    while len(
        pending := np.flatnonzero(~is_match & (low < high))[:_COMPARISON_BATCH_SIZE]
    ):
        counts = np.minimum(
            high[pending] - low[pending], _COMPARISON_BATCH_SIZE // len(pending)
        )
        span_indices = np.repeat(pending, counts)
        source_start = source_starts[concat_ranges(low[pending], counts), None]
        low[pending] += counts
        start = starts[span_indices, None]
        positions = source_start + np.arange(max_length)
        source_spans = padded[positions]
        is_new = previous[positions] < source_start
        lookup_keys = (source_spans * len(own) + start)[is_new]
        is_shared = np.zeros_like(is_new)
        is_shared[is_new] = (
            position_keys[position_keys.searchsorted(lookup_keys)] < lookup_keys + width
        )
        union = distinct_counts[span_indices, None] + (is_new ^ is_shared).cumsum(
            axis=1
        )
        is_end = (source_spans == own[start + width - 1]) & (max_length > width)
        is_end[:, -1] |= ~is_end.any(axis=1)
        is_end[:, width - 1] = True
        is_end &= is_shared.cumsum(axis=1) >= rule.similarity * union
        is_match[span_indices[is_end.any(axis=1)]] = True
    return is_match


def _match_spans_any_order(
    own: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    is_shared: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the ``starts`` of spans that match the source at any occurrence of either endpoint.

    Repetitive text has many spans and occurrences but few distinct ones, so spans are deduplicated
    by endpoints and shingle set, then compared once with each distinct source span.
    """
    width = rule.width
    previous = _find_previous_occurrences(own)
    distinct_counts, shared_counts, set_hashes = (
        _sliding_distinct_sums(values, previous, width).view(np.int64)
        for values in (np.ones(len(own), bool), is_shared, mix64(own, 1))
    )
    starts = starts[shared_counts[starts] >= rule.similarity * distinct_counts[starts]]
    if not len(starts):
        return starts
    span_keys = set_hashes[starts] + _endpoint_probe(
        own[starts], own[starts + width - 1].view(np.int64)
    )
    _, first_indices, span_keys = np.unique(
        span_keys, return_index=True, return_inverse=True
    )
    unique_starts = starts[first_indices]

    _, shingle_ids = np.unique(np.concatenate([own, source]), return_inverse=True)
    own, source = shingle_ids[: len(own)], shingle_ids[len(own) :]
    is_match = _match_spans_forward(
        own, source, unique_starts, distinct_counts[unique_starts], 2 * width, rule
    )
    if len(unmatched := unique_starts[~is_match]):
        reversed_starts = len(own) - width - unmatched
        is_match[~is_match] = _match_spans_forward(
            own[::-1],
            source[::-1],
            reversed_starts,
            distinct_counts[unmatched],
            width,
            rule,
        )
    return starts[is_match[span_keys]]


def find_repeated_shingles(
    own: np.ndarray,
    source: np.ndarray,
    rule: PassageRule,
    already_covered: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of the ``own`` shingles that lie in a span similar to a span of ``source``.

    A span must start and end with shingles from the source, so new text next to a copy is kept.
    Shingles flagged in ``already_covered`` count as repeated without being compared.
    """
    width = rule.width
    already_covered = (
        np.zeros(len(own), bool) if already_covered is None else already_covered
    )
    if len(own) < width or not len(source):
        return already_covered
    if np.array_equal(own, source):
        return np.ones(len(own), bool)
    own = own.view(np.uint64)
    source = source.view(np.uint64)
    order = source.argsort()
    sorted_source = source[order]
    positions = order.take(sorted_source.searchsorted(own), mode="clip")
    is_shared = source[positions] == own
    starts = _find_unresolved_spans(is_shared, already_covered, rule)
    if not len(starts):
        return already_covered
    shared_positions = positions[is_shared]
    if (shared_positions[1:] > shared_positions[:-1]).all() and (
        sorted_source[1:] > sorted_source[:-1]
    ).all():
        is_match = _match_spans_in_order(
            np.where(is_shared, positions, -1), starts, len(source), rule
        )
        return already_covered | _coverage_mask(starts[is_match], len(own), width)

    is_equal = (
        _find_first_indices(
            _sliding_sums(own, width)[starts], _sliding_sums(source, width)
        )
        >= 0
    )
    covered = already_covered | _coverage_mask(starts[is_equal], len(own), width)
    starts = starts[_sliding_sums(covered, width)[starts] < width]
    if len(starts):
        matched_starts = _match_spans_any_order(own, source, starts, is_shared, rule)
        covered |= _coverage_mask(matched_starts, len(own), width)
    return covered


def _verify_candidates(
    texts: pa.Array, candidates: pa.Array, rule: PassageRule
) -> list[list[tuple]]:
    """Verify each text's candidates and return the start, end and source of confirmed passages."""
    regions = candidates.flatten()
    row_indices = pc.list_parent_indices(candidates).to_numpy()
    own_words = Words.of(texts)
    source_words = Words.of(regions.field("excerpt"))
    own_shingles = mix64(own_words.shingles(rule.shingle_words))
    source_shingles = mix64(source_words.shingles(rule.shingle_words))
    last_word_offset = rule.shingle_words - 1
    text_starts = own_words.text_starts[row_indices]
    region_starts, region_ends = _word_ranges(own_words, candidates)
    region_ends = np.maximum(region_starts, region_ends - last_word_offset)
    source_ends = np.maximum(
        source_words.bounds[:-1], source_words.bounds[1:] - last_word_offset
    )

    source_ids = regions.field("source_doc_id").to_numpy()
    matches = []
    covered_until = np.zeros(len(own_shingles) + 1, np.int64)
    for region in np.argsort(source_ids):
        region_start = region_starts[region]
        region_end = region_ends[region]
        # Skip regions already contained in a passage from an earlier source.
        if covered_until[region_start] >= region_end:
            continue
        source = source_shingles[source_words.bounds[region] : source_ends[region]]
        is_repeated = find_repeated_shingles(
            own_shingles[region_start:region_end], source, rule
        )
        padded = np.concatenate([[False], is_repeated, [False]])
        for first, stop in region_start + np.flatnonzero(
            padded[1:] != padded[:-1]
        ).reshape(-1, 2):
            matches.append((region, first, stop - 1 + last_word_offset))
            covered_until[first:stop] = np.maximum(covered_until[first:stop], stop)

    region, first, last = np.array(matches, np.int64).reshape(-1, 3).T
    byte_offsets = np.stack(
        [text_starts[region], own_words.starts[first], own_words.ends[last]]
    )
    text_start, start, end = code_point_offsets(own_words.data, byte_offsets)
    passages = [set() for _ in range(len(texts))]
    for row, *passage in zip(
        row_indices[region], start - text_start, end - text_start, source_ids[region]
    ):
        passages[row].add(tuple(map(int, passage)))
    return [_drop_nested_passages(text_passages) for text_passages in passages]


def _drop_nested_passages(passages: set[tuple]) -> list[tuple]:
    """Drop passages contained in another and sort by start; ties keep the lowest source id."""
    outermost = []
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2])
    ):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _strip_passages(text: str, passages: list[tuple]) -> str:
    """Remove the passages from the text, along with their trailing punctuation and spaces."""
    starts = [*(start for start, _, _ in passages), len(text)]
    segments = (text[end:start] for (_, end, _), start in zip(passages, starts[1:]))
    return text[: starts[0]] + "".join(
        segment.lstrip(_TRAILING_PUNCTUATION) for segment in segments
    )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the removed ``passages`` for every row.

    Each passage has ``start`` and ``end`` code point offsets into the original text, and the
    ``source_doc_id`` it duplicates, which is always less than ``doc_id``. The first occurrence is
    therefore kept, as are repeats within one text or among rows with the same id.

    Null texts, short texts and rows with a null id are returned unchanged. Duplicate input rows
    each produce an output row; empty input produces empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    regions = _find_candidate_regions(texts, rule)

    start = col("source_start")
    excerpt = substring(
        sanitize_text().cast("binary"), start + 1, col("source_end") - start
    )
    candidate = struct("source_doc_id", "start", "end", excerpt.alias("excerpt"))
    with_source_text = regions.join(
        texts.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id"
    )
    candidates = with_source_text.groupBy("doc_id").agg(
        collect_set(candidate).alias("candidates")
    )

    result_type = DataType.fromDDL(f"text string, passages {_PASSAGES_SCHEMA}")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def remove_passages_udf(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        row_indices = pc.indices_nonzero(candidates.is_valid())
        for row_slice in text_slices(texts.take(row_indices), _SLICE_BYTES):
            chunk_indices = row_indices[row_slice]
            verified = _verify_candidates(
                texts.take(chunk_indices), candidates.take(chunk_indices), rule
            )
            for row, passages in zip(chunk_indices.to_pylist(), verified):
                if passages:
                    results[row] = (
                        _strip_passages(texts[row].as_py(), passages),
                        passages,
                    )
        return pa.array(results, arrow_type)

    candidate_text = when(col("candidates").isNotNull(), sanitize_text())
    return (
        texts.join(finish_step(candidates, regions), "doc_id", "left")
        .withColumn(
            "cut",
            remove_passages_udf.asNondeterministic()(candidate_text, "candidates"),
        )
        .select("doc_id", coalesce("cut.text", "text").alias("text"), "cut.passages")
    )
