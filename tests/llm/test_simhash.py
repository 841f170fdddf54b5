"""Check SimHash fingerprints and groups against brute-force reference implementations."""

import re

import numpy as np
import pytest
import xxhash

from marketlake.llm.queries import near_duplicate_groups, read_table
from marketlake.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_groups
from marketlake.operators.frames import literal_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, final_plan, recorded_writes, collect_sorted_rows


def _reference_fingerprint(text: str) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _reference_component_labels(
    fingerprints: np.ndarray, labels: np.ndarray, distance: int
) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    while not np.array_equal(
        labels, propagated := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = propagated
    return labels


def test_fingerprints_match_reference_implementation(chance):
    texts = [
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "É a\x1cb\xa0c d",
        "a b c d",
        "a b " * 40_000,
    ]
    for text in [*texts, random_text(chance, 200)]:
        assert fingerprint(text.encode(), 3) % 2**64 == _reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "bucket_rows"), [(1, 1_024), (2, 40), (5, 1_024)])
def test_groups_match_all_pairs_comparison(spark, chance, distance, bucket_rows):
    fingerprints = [0, 2**63, 2**64 - 1, *(chance.getrandbits(64) for _ in range(40))]
    for _ in range(250):
        flipped_bits = chance.sample(range(64), distance + chance.randint(-1, 1))
        fingerprints.append(
            chance.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[5] ^ chance.getrandbits(13) for _ in range(100)]
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    signed = fingerprints.view(np.int64)
    labels = _reference_component_labels(fingerprints, signed, distance).tolist()
    fingerprints_df = literal_rows(spark, zip(signed.tolist()), "fingerprint long")
    expected = [
        (fp, label)
        for fp, label in zip(signed.tolist(), labels)
        if labels.count(label) > 1
    ]
    assert_rows(fingerprint_groups(fingerprints_df, distance, bucket_rows), expected)


def test_stored_corpus_groups_match_all_pairs_comparison(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, source_dir, "documents").select("doc_id", "text")
        )
    )
    fingerprints = [_reference_fingerprint(text) for text in texts]
    labels = _reference_component_labels(
        np.array(fingerprints, np.uint64), np.array(ids), 2
    ).tolist()
    hex_fingerprints = map("{:016x}".format, fingerprints)
    assert_rows(
        near_duplicate_groups(spark, source_dir), zip(ids, hex_fingerprints, labels)
    )


def test_keeps_one_row_per_group_without_pairing_exact_duplicates(spark, chance):
    edge_cases = edge_case_rows()
    duplicate_text = random_text(chance, 50)
    rows = [(n, duplicate_text) for n in range(5, 3_000)] + [
        (9_100, edge_cases[3][1] + " more"),
        *edge_cases,
    ]
    with recorded_writes() as writes:
        deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert_rows(
        deduplicated_df,
        with_extra_columns(
            [(5, duplicate_text), edge_cases[0], edge_cases[3], *edge_cases[5:10]]
        ),
    )
    assert max(count for _, count in writes) <= len(rows)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_signature_index_is_never_broadcast(spark, chance):
    rows = [(n, random_text(chance, 20)) for n in range(50)]
    with recorded_writes() as writes:
        assert drop_near_duplicates(make_documents(spark, rows)).count() == len(rows)
    joins = [
        join for plan, _ in writes for join in re.findall(r"(\w+Join) \[segment", plan)
    ]
    assert set(joins) == {"SortMergeJoin"}


def test_documents_join_to_groups_without_broadcast(spark, chance, tmp_path):
    rows = [(n, random_text(chance, 20)) for n in range(50)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    plan = final_plan(near_duplicate_groups(spark, tmp_path))
    assert set(re.findall(r"(\w+Join) \[fingerprint\S+ _key_hash", plan)) == {
        "SortMergeJoin"
    }
