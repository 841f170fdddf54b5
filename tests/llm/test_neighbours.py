"""Test the block matrix join against a brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from marketlake.llm.neighbours import _Block, _prune_candidates, nearest_neighbours
from marketlake.llm.queries import embedding_neighbours, read_table
from marketlake.operators.frames import literal_rows
from tests.support import assert_rows, collect_sorted_rows


def _make_vectors(spark, rows):
    vectors = literal_rows(spark, rows, "vec_id long, embedding array<double>")
    return vectors.selectExpr("*", "1 AS score", "2 AS own", "3 AS query_id")


def _brute_force(queries, candidates, k):
    def normalise(vector):
        return np.array(vector, float) / math.hypot(*vector)

    unit_vectors = [(vec_id, normalise(vector)) for vec_id, vector in candidates]
    for query_id, vector in queries:
        query, best_scores = normalise(vector), {}
        for vec_id, candidate in unit_vectors:
            if vec_id != query_id and len(candidate) == len(query):
                best_scores[vec_id] = max(
                    best_scores.get(vec_id, -2), math.fsum(query * candidate)
                )
        nearest_ids = sorted(
            best_scores, key=lambda vec_id: (-best_scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, n, best_scores[n])
            for rank, n in enumerate(nearest_ids, start=1)
        )


def test_full_recall_on_stored_embeddings(spark, data_dir):
    rows = collect_sorted_rows(
        read_table(spark, data_dir / "sf0.1", "embeddings").drop("label")
    )
    expected = _brute_force([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert_rows(embedding_neighbours(spark, data_dir / "sf0.1"), expected)


def test_handles_ties_near_ties_and_edge_case_vectors_across_tiles(spark):
    rng = np.random.default_rng(4)
    hot_vector = rng.normal(size=12)
    axis_vector = np.eye(12)[0] * 1_000
    vectors = [*rng.normal(size=(120, 12)), *[hot_vector] * 90]
    vectors += [
        *hot_vector + rng.normal(0, 1e-3, (30, 12)),
        *axis_vector + rng.normal(size=(30, 12)),
    ]
    vectors += [rng.normal(size=12) * scale for scale in (1e200, 1e-200)]
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), map(np.ndarray.tolist, vectors))
    )
    rows += [(500, [1.0, 2.0]), (501, [2.0, 1.0]), (-(2**63), [-1.0, 0.5])]
    queries = rows[:-5:7] + rows[-5:]
    rows += rows[:20] + [(502, (hot_vector + 0.01 * n).tolist()) for n in range(1, 8)]
    invalid = [
        None,
        [],
        [0.0] * 12,
        *([value] + [1.0] * 11 for value in (None, math.nan, math.inf)),
    ]
    invalid = [*enumerate(invalid, start=600), (None, hot_vector.tolist())]
    join_sides = (
        _make_vectors(spark, valid + invalid) for valid in (queries * 2, rows)
    )
    assert_rows(
        nearest_neighbours(*join_sides, k=5, block_rows=25),
        _brute_force(queries, rows, 5),
    )


def test_error_bounds_prune_most_candidate_pairs(spark):
    rows = enumerate(np.random.default_rng(5).normal(size=(3_000, 64)).tolist())
    block = _Block.of(_make_vectors(spark, rows).toArrow())
    assert block.codes.dtype == np.int8
    assert (
        20 * 5
        <= len(_prune_candidates(block.take(slice(20)), block, k=5)[0])
        <= 20 * 20
    )


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_join_side_returns_no_neighbours(spark, empty_side):
    join_sides = [
        _make_vectors(spark, [] if side == empty_side else [(1, [1.0])])
        for side in (0, 1)
    ]
    assert_rows(nearest_neighbours(*join_sides, k=5), [])
