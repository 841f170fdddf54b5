"""Near-duplicate detection using SimHash and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance ``d`` have
a segment that differs by at most one bit. Each distinct segment value is indexed once per bit,
with that bit masked as a wildcard, and an equi-join on those variants finds values one bit apart.
Fingerprints with equal or neighbouring values form a candidate bucket, which is then verified.

Exact duplicates collapse to one fingerprint, and a variant maps to at most two distinct values, so
there are no hot join keys. Each bucket emits a spanning forest instead of all matching pairs.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from marketlake.llm.batches import map_text_batches
from marketlake.llm.steps import ROW_KEY, finish_step, join_rows, add_row_key
from marketlake.operators.components import connected_components
from marketlake.operators.frames import union_all
from marketlake.operators.joins import skew_join

HASH_SEED = 42
BUCKET_ROWS = 1024

_SHINGLES_PER_COUNT = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _split_bits(mask: Column, num_parts: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``num_parts`` masks."""
    all_bits = transform(sequence(lit(0), lit(63)), _bit)
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_part_mask(part: int) -> Column:
        part_bits = F.filter(set_bits, lambda _, index: index % num_parts == part)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_part_mask, range(num_parts)))


def _segment(low: int, high: int) -> Column:
    value = shiftrightunsigned(shiftleft("fingerprint", 64 - high), 64 - high + low)
    width = lit(high - low)
    return struct(lit(low).alias("segment"), width.alias("width"), value.alias("value"))


def _assign_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``bucket`` and ``fingerprint``; every pair within ``max_distance`` shares a bucket."""
    num_segments = max_distance // 2 + 1
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]
    segments = fingerprints.select(
        "fingerprint", inline(array(*map(_segment, bounds, bounds[1:])))
    )
    value_counts = finish_step(segments.groupBy("segment", "width", "value").count())

    wildcard = _bit(col("wildcard"))
    positions = explode(sequence(lit(0), col("width") - 1))
    variants = value_counts.withColumn("wildcard", positions).select(
        "segment",
        "wildcard",
        col("value").bitwiseAND(bitwise_not(wildcard)).alias("variant"),
        (col("value").bitwiseAND(wildcard) != 0).alias("is_set"),
    )
    join_keys = ["segment", "wildcard", "variant"]
    # Force a sort-merge join: Spark estimates size before the explode and would broadcast this.
    unset_variants = variants.where("NOT is_set").hint("merge")
    neighbours = variants.where("is_set").join(unset_variants, join_keys, "left_semi")
    value_pair = array("variant", col("variant").bitwiseOR(wildcard))
    neighbour_buckets = neighbours.select(
        xxhash64(*join_keys).alias("bucket"),
        "segment",
        explode(value_pair).alias("value"),
    )
    exact_buckets = value_counts.where(col("count") > 1).select(
        xxhash64("segment", "value").alias("bucket"), "segment", "value"
    )
    buckets = neighbour_buckets.unionByName(exact_buckets).hint("merge")
    members = skew_join(segments, buckets, ["segment", "value"])
    return members.select("bucket", "fingerprint")


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Split oversized buckets into smaller ones without losing any near-duplicate pair.

    The bits that vary within a bucket are divided into ``max_distance + 1`` parts. Near-duplicates
    must match exactly on at least one part, so the members are re-bucketed once per part.
    """
    completed = []
    # A bucket with fewer varying bits than parts cannot shrink.
    max_rows = max(bucket_rows, 2**max_distance)
    while True:
        members = finish_step(members)
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        sizes = members.groupBy("bucket").agg(
            count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = sizes.where(col("rows") > max_rows)
        if not oversized.count():
            return union_all([*completed, members])
        completed.append(skew_join(members, oversized, "bucket", "left_anti"))
        part_masks = explode(_split_bits(col("varying"), max_distance + 1)).alias(
            "part"
        )
        bucket = xxhash64("bucket", "part", col("fingerprint").bitwiseAND(col("part")))
        members = skew_join(members, oversized.select("bucket", part_masks), "bucket")
        members = members.select(bucket.alias("bucket"), "fingerprint")


def _find_spanning_edges(
    members: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges for the graph linking members within ``max_distance`` bits."""
    unvisited, frontier = members, []
    while len(unvisited):
        if not frontier:
            frontier = [int(unvisited[0])]
            unvisited = unvisited[1:]
        node = frontier.pop()
        is_neighbour = (
            np.bitwise_count((unvisited ^ node).view(np.uint64)) <= max_distance
        )
        neighbours, unvisited = (
            unvisited[is_neighbour].tolist(),
            unvisited[~is_neighbour],
        )
        frontier += neighbours
        yield from ((node, neighbour) for neighbour in neighbours)


def fingerprint_groups(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``fingerprint`` and ``group`` for each fingerprint that has a near-duplicate.

    The input fingerprints must be distinct. ``bucket_rows`` limits how many a task compares at
    once and does not affect the result.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError(f"max_distance must be from 0 to 12 bits, not {max_distance}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = (members.values.to_numpy() for members in batch["members"])
            edges = [
                edge
                for bucket in buckets
                for edge in _find_spanning_edges(bucket, max_distance)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    members = _split_oversized_buckets(
        _assign_buckets(fingerprints, max_distance), max_distance, bucket_rows
    )
    buckets = members.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    edges = finish_step(buckets.mapInArrow(verify_candidates, "a long, b long"))
    nodes = edges.select(explode(array("a", "b"))).distinct()
    components = connected_components(nodes, edges)
    return components.select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[int]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [fingerprint(text, shingle_words) for text in encoded]

    doc_fingerprints = finish_step(
        documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            map_text_batches(compute_fingerprints, "long").alias("fingerprint"),
        )
    )
    distinct = finish_step(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    groups = fingerprint_groups(distinct.select("fingerprint"), max_distance)
    # Force sort-merge joins, since these tables grow with the corpus. Their files are small enough
    # for Spark to auto-broadcast, but the in-memory hash tables would be many times larger.
    distinct = distinct.hint("merge")
    grouped = finish_step(groups.join(distinct, "fingerprint"))
    group_ids = grouped.groupBy("group").agg(F.min("least_id").alias("group_id"))
    group_labels = skew_join(grouped, group_ids, "group").select(
        "fingerprint", "group_id"
    )
    labels = distinct.join(group_labels, "fingerprint", "left").select(
        "fingerprint", coalesce("group_id", "least_id").alias("component_id")
    )
    return skew_join(doc_fingerprints, labels.hint("merge"), "fingerprint")


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the full-text ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its minimum id. Null texts and texts with no words have
    fingerprint zero and are matched normally. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the component is null. Empty input returns no rows.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the minimum-id row, with all columns, of each of the ``near_duplicate_components``.

    Rows with the same id and text are deduplicated.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    canonical_keys = components.where(
        col("doc_id").eqNullSafe(col("component_id"))
    ).select(*ROW_KEY)
    key_counts = finish_step(canonical_keys.groupBy(*ROW_KEY).count())
    keyed_docs = add_row_key(documents)
    unique_keys = key_counts.where(col("count") == 1)
    duplicate_keys = key_counts.where(col("count") > 1)
    canonical_docs = join_rows(keyed_docs, unique_keys, "left_semi")
    if not duplicate_keys.isEmpty():
        deduplicated = join_rows(
            keyed_docs, duplicate_keys, "left_semi"
        ).dropDuplicates(list(ROW_KEY))
        canonical_docs = canonical_docs.unionByName(deduplicated)
    return canonical_docs.select("row.*")
