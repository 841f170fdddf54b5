"""Hash bucketing for grouping large numbers of small records by key.

Spark's per-row overhead far exceeds the size of these records. Each task therefore serialises its
records for a bucket into a single binary row (a pack), and Spark groups the packs by bucket.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from marketlake.operators.frames import total

BUCKET_RECORDS = 1 << 19
PACK_SCHEMA = "bucket long, records binary"


def bucket_count(df: DataFrame, records_per_row: Column) -> int:
    """Return a bucket count sized by ``BUCKET_RECORDS``, at least one per shuffle partition."""
    min_buckets = math.ceil(df.agg(total(records_per_row)).first()[0] / BUCKET_RECORDS)
    return max(
        min_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def as_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from fields in dtype order. All but the first may be scalars."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks into batches of about ``BUCKET_RECORDS`` records."""
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk)
        if num_records >= BUCKET_RECORDS:
            yield np.concatenate(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield np.concatenate(buffer)


def pack_records(
    records: np.ndarray, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket records by ``keys`` and return one ``PACK_SCHEMA`` row per non-empty bucket."""
    bucket_ids = keys % num_buckets
    order = bucket_ids.astype(np.min_scalar_type(num_buckets)).argsort(kind="stable")
    counts = np.bincount(bucket_ids)
    used_buckets = np.flatnonzero(counts)
    offsets = np.cumulative_sum(
        counts[used_buckets] * records.itemsize, include_initial=True
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packs = pa.Array.from_buffers(pa.large_binary(), len(used_buckets), buffers)
    return pa.record_batch({"bucket": used_buckets, "records": packs.cast(pa.binary())})


def unpack_records(packs: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise packed rows into a single array of records."""
    return np.frombuffer(b"".join(packs["records"].to_pylist()), dtype)


def hash_isin(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but by hashing instead of sorting."""
    return pc.is_in(pa.array(keys), pa.array(lookup_keys)).to_numpy(
        zero_copy_only=False
    )


def occurs_more_than(keys: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the elements whose key occurs more than ``n`` times."""
    sorted_keys = np.sort(keys)
    return hash_isin(keys, sorted_keys[n:][sorted_keys[n:] == sorted_keys[:-n]])


def is_after_first_n(keys: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting all but the first ``n`` occurrences of each key."""
    indices = np.flatnonzero(occurs_more_than(keys, n))
    indices = indices[keys[indices].argsort(kind="stable")]
    mask = np.zeros(len(keys), bool)
    mask[indices[n:]] = keys[indices[n:]] == keys[indices[:-n]]
    return mask


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of consecutive equal values in all ``keys``."""
    starts = np.arange(len(keys[0]))
    starts[1:] *= np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.maximum.accumulate(starts)
