"""Helpers for running NumPy code over size-bounded batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 64


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item is yielded alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes each, without splitting individual texts."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, limit
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array | np.ndarray | list], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column in size-bounded batches using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [func(texts[batch_slice]) for batch_slice in text_slices(texts)]
        arrays = [
            r if isinstance(r, pa.Array) else pa.array(r, arrow_type) for r in results
        ]
        return pa.concat_arrays(arrays).cast(arrow_type)

    # Mark the UDF nondeterministic, or Spark would inline and rerun it in each downstream filter.
    return arrow_udf(apply_in_batches, spark_type).asNondeterministic()(sanitize_text())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the ``offsets`` of contiguous groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
