"""Exact k-nearest-neighbour search by cosine similarity, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is handled
by one task. Multiplying the int8-quantized vectors estimates every similarity within a proven error
bound. Only pairs that could still be in a query's top k are rescored in double precision, and the
per-tile results are merged with heaps. Pruning never discards a true neighbour, so recall is 1.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

_QUERIES_PER_PRODUCT = 128
_COMPONENTS_PER_RECHECK = 1 << 20
# Well above the float32 rounding error in an estimate or its bound.
_ROUNDING_TOLERANCE = 1e-5


class _Block(NamedTuple):
    """A block of vectors; ``codes * scales`` gives their unit vectors with L2 error ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        table = table.sort_by("vec_id")
        components = table["embedding"].combine_chunks().flatten().to_numpy()
        vectors = components.astype(np.float64).reshape(len(table), -1)
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
            np.float32
        )
        return cls(table["vec_id"].to_numpy(), vectors, norms, codes, scales, errors)

    def take(self, indices: np.ndarray | slice) -> "_Block":
        return self._make(field[indices] for field in self)

    def first_copies(self, max_copies: int) -> "_Block":
        """Keep the ``max_copies`` lowest ids per distinct vector, since ties go to the lower id."""
        row_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}").ravel()
        group_ids = np.unique(row_bytes, return_inverse=True)[1]
        order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        return self.take(np.sort(order[rank_in_group < max_copies]))


def _prune_candidates(
    queries: _Block, candidates: _Block, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound is at least the query's k-th highest lower bound."""
    # BLAS does not support int8, so use a float type that holds the integer dot products exactly.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimates = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates *= np.outer(queries.scales, candidates.scales)
    # By Cauchy-Schwarz, unit vectors with errors e and f have a dot product within e + f + e * f.
    error_bounds = np.outer(1 + queries.errors, 1 + candidates.errors) - (
        1 - _ROUNDING_TOLERANCE
    )
    ids_differ = queries.ids[:, None] != candidates.ids
    lower_bounds = np.where(ids_differ, estimates - error_bounds, -np.inf)
    # An id with multiple vectors counts only once towards the top k.
    lower_bounds[:, np.flatnonzero(np.diff(candidates.ids) == 0)] = -np.inf
    threshold = (
        np.partition(lower_bounds, -k, axis=1)[:, [-k]]
        if lower_bounds.shape[1] >= k
        else -np.inf
    )
    return np.nonzero(ids_differ & (estimates + error_bounds >= threshold))


def _nearest_in_tile(queries: _Block, candidates: _Block, k: int) -> pa.Table:
    query_idx, candidate_idx = _prune_candidates(queries, candidates, k)
    scores = np.empty(len(query_idx))
    chunk_size = max(1, _COMPONENTS_PER_RECHECK // queries.vectors.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (
            queries.vectors[query_idx[chunk]] * candidates.vectors[candidate_idx[chunk]]
        ).sum(1)
    scores /= queries.norms[query_idx] * candidates.norms[candidate_idx]

    pairs = pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": candidates.ids[candidate_idx]}
    )
    by_ids = pairs.append_column("score", [scores]).group_by(
        pairs.column_names, use_threads=False
    )
    max_scores = by_ids.aggregate([("score", "max")]).rename_columns(
        {"score_max": "score"}
    )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = max_scores.sort_by(sort_keys)
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(ranked)) - np.searchsorted(query_ids, query_ids) < k
    )


def _merge_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple[int, int, int, float]]:
    """Rank each query's top k neighbours using a bounded heap.

    Input must be sorted by ``query_id``, ``vec_id`` and descending ``score``.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for query_id, matches in itertools.groupby(rows, key=lambda row: row[0]):
        heap = []
        for vec_id, pair_rows in itertools.groupby(matches, key=lambda row: row[1]):
            push = heapq.heappush if len(heap) < k else heapq.heappushpop
            push(heap, (next(pair_rows)[2], -vec_id))
        for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), start=1):
            yield query_id, rank, -negated_id, score


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_embeddings = embeddings.where(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_embeddings.select(col("vec_id").cast("long"), "embedding")


def _replicate_to_tiles(
    embeddings: DataFrame, num_own_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each distinct row to its ``own`` block and replicate it for every ``other`` block."""
    return embeddings.distinct().select(
        "*",
        size("embedding").alias("dimensions"),
        pmod(xxhash64("vec_id", "embedding"), lit(num_own_blocks))
        .cast("int")
        .alias("own"),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias("other"),
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` nearest candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is cosine similarity in double
    precision, and ties go to the lower id. A query is compared with every candidate of the same
    dimension, except those with its own id. Rows are ignored if the id is null or the vector is
    null, zero or has a null or non-finite component. Rows are deduplicated, and an id with multiple
    vectors uses its highest score. The result is empty if either input is. A task holds about
    ``block_rows`` vectors from each side.
    """
    queries = _filter_valid_embeddings(queries)
    candidates = _filter_valid_embeddings(candidates)
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    min_candidate_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_query_blocks
    )
    num_candidate_blocks = max(
        min_candidate_blocks, math.ceil(candidates.count() / block_rows)
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (len(query_rows) and len(candidate_rows)):
            return pa.schema(
                {"query_id": "i8", "vec_id": "i8", "score": "f8"}
            ).empty_table()
        query_block = _Block.of(query_rows)
        candidate_block = _Block.of(candidate_rows).first_copies(k + 1)
        return pa.concat_tables(
            _nearest_in_tile(
                query_block.take(slice(start, start + _QUERIES_PER_PRODUCT)),
                candidate_block,
                k,
            )
            for start in range(0, len(query_rows), _QUERIES_PER_PRODUCT)
        )

    def merge_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"query_id": "i8", "rank": "i4", "vec_id": "i8", "score": "f8"}
        )
        ranked = _merge_top_k(batches, k)
        while rows := list(itertools.islice(ranked, 10_000)):
            yield pa.record_batch(list(zip(*rows)), schema)

    tiled_queries = _replicate_to_tiles(queries, num_query_blocks, num_candidate_blocks)
    tiled_candidates = _replicate_to_tiles(
        candidates, num_candidate_blocks, num_query_blocks
    )
    return (
        tiled_queries.groupBy("dimensions", "own", "other")
        .cogroup(tiled_candidates.groupBy("dimensions", "other", "own"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .sortWithinPartitions("query_id", "vec_id", desc("score"))
        .mapInArrow(merge_tiles, "query_id long, rank int, vec_id long, score double")
    )
