"""Test compact windows and passage deduplication against a brute-force subsequence search."""

import cProfile
import re
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import passages as search
from marketlake.llm.compact_windows import compact_windows, join_windows
from marketlake.llm.passages import (
    PassageRule,
    remove_repeated_passages,
    find_repeated_shingles,
)
from marketlake.llm.queries import read_table, texts_without_repeated_passages
from marketlake.operators.frames import literal_rows
from tests.llm.corpus import make_documents, edge_case_rows, random_text, words
from tests.support import recorded_writes, collect_sorted_rows


@pytest.mark.parametrize("distinct_hashes", [6, 2**60])
def test_window_covers_exactly_the_subsequences_sharing_its_minhashes(distinct_hashes):
    hashes = np.random.default_rng(3).integers(1, distinct_hashes, (2, 200), np.uint64)
    doc_ids = np.repeat(range(4), [90, 3, 7, 100])
    width = 7
    is_valid_start = np.append(
        doc_ids[: 1 - width] == doc_ids[width - 1 :], [False] * (width - 1)
    )
    windows = join_windows(
        [compact_windows(row, is_valid_start, width) for row in hashes]
    )

    def get_minhashes(left: int, right: int) -> tuple | None:
        if left >= 0 and right < len(doc_ids) and doc_ids[left] == doc_ids[right]:
            return tuple(hashes[:, left : right + 1].min(axis=1))
        return None

    signatures = set()
    for start in np.flatnonzero(is_valid_start):
        window_index = np.searchsorted(windows.first, start, side="right") - 1
        signature, _, left, right = (field[window_index] for field in windows)
        minhashes = get_minhashes(start, start + width - 1)
        assert (
            left <= start <= right - width + 1
            and get_minhashes(left, right) == minhashes
        )
        assert minhashes not in (
            get_minhashes(left - 1, right),
            get_minhashes(left, right + 1),
        )
        signatures.add((signature, minhashes))
    assert (
        len(signatures)
        == len(dict(signatures))
        == len({minhashes for _, minhashes in signatures})
    )


def test_removes_only_exact_and_near_duplicate_passages(spark, chance):
    passage = words(chance, 120)
    edited = [*passage[:30], "changed", *passage[31:85], "added", *passage[85:]]
    prefixes, suffixes = ([random_text(chance, 60) for _ in range(6)] for _ in range(2))
    prefixes[1] = "📦 " + random_text(chance, 60_000)
    bodies = [passage, passage, edited, passage[40:90], passage[40:89], passage[::-1]]
    rows = [
        (n, f"{prefixes[n]} {' '.join(bodies[n])}. {suffixes[n]}") for n in range(6)
    ]
    rows += [
        (6, "ha " * 500),
        (7, "Ha, " * 70),
        (None, rows[0][1]),
        rows[2],
        *edge_case_rows(),
    ]
    deduplicated = remove_repeated_passages(make_documents(spark, rows)).collect()

    cleaned_texts = {n: f"{prefixes[n]} {suffixes[n]}" for n in (1, 2, 3)} | {7: ""}
    expected = [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in rows]
    assert sorted((tuple(row[:2]) for row in deduplicated), key=repr) == sorted(
        expected, key=repr
    )
    for doc_id, _, passages in (row for row in deduplicated if row.doc_id in (1, 2, 3)):
        start = len(prefixes[doc_id]) + 1
        assert passages == [(start, start + len(" ".join(bodies[doc_id])), 0)]


def test_high_recall_at_threshold_and_no_matches_below_it(spark, chance):
    rows = []
    for pair_id in range(600):
        passage = words(chance, 50)
        rows.append(
            (2 * pair_id, " ".join([*words(chance, 20), *passage, *words(chance, 20)]))
        )
        # Changing one word gives a Jaccard similarity of 41/51; changing two gives 36/56.
        for position in [15, 35][: 1 + pair_id % 2]:
            passage[position] = "changed"
        rows.append((2 * pair_id + 1, " ".join([*words(chance, 20), *passage])))
    matched = remove_repeated_passages(make_documents(spark, rows)).where(
        "size(passages) > 0"
    )
    ((remainder, match_count),) = collect_sorted_rows(
        matched.groupBy(matched.doc_id % 4).count()
    )
    assert remainder == 1 and match_count >= 0.92 * 300


def test_detects_hot_passage_despite_earlier_fragments_without_pair_explosion(
    spark, chance
):
    passage = words(chance, 70)
    bodies = [passage[start : start + 40] for start in range(0, 31, 5)] + [
        passage
    ] * 1_000
    rows = [(n, " ".join([*words(chance, 9), *body])) for n, body in enumerate(bodies)]
    with recorded_writes() as writes:
        deduplicated = remove_repeated_passages(make_documents(spark, rows))
    assert sorted(
        row.doc_id for row in deduplicated.collect() if not row.passages
    ) == list(range(8))
    assert max(count for _, count in writes) <= 40 * len(rows)


def test_detects_exact_duplicate_when_earlier_documents_share_all_signatures(
    spark, chance
):
    rows, expected = [], {}
    for base_id in range(0, 200, 5):
        passage = words(chance, 50)
        for i, body in enumerate([passage[:49], passage[1:], passage, passage]):
            rows.append(
                (
                    base_id + i,
                    " ".join([random_text(chance, 60), *body, random_text(chance, 60)]),
                )
            )
        padded = " ".join(
            [random_text(chance, 200), *passage, random_text(chance, 200)]
        )
        rows.append((base_id + 4, f"{padded} {padded}"))
        expected |= {base_id + 3: [base_id + 2], base_id + 4: [base_id + 2] * 2}
    matched = remove_repeated_passages(make_documents(spark, rows)).where(
        "size(passages) > 0"
    )
    assert (
        dict(matched.select("doc_id", "passages.source_doc_id").collect()) == expected
    )


@pytest.mark.parametrize("fragments", [2, 40])
def test_detects_near_duplicates_despite_earlier_fragments(spark, chance, fragments):
    pair_rows, fragment_rows = [], []
    for base_id in range(0, 4_000, 100):
        passage = words(chance, 50)
        edited = [*passage[:25], "changed", *passage[26:]]
        bodies = [passage[:49], passage[1:]] * (fragments // 2) + [passage, edited]
        for i, body in enumerate(bodies):
            text = f"{random_text(chance, 30)}{i} {' '.join(body)} {i}{random_text(chance, 30)}"
            (fragment_rows if i < fragments else pair_rows).append((base_id + i, text))

    def get_source_ids(rows: list[tuple]) -> dict:
        matched = remove_repeated_passages(make_documents(spark, rows)).where(
            "size(passages) > 0"
        )
        return dict(matched.select("doc_id", "passages.source_doc_id").collect())

    baseline = get_source_ids(pair_rows)
    with_fragments = get_source_ids(fragment_rows + pair_rows)
    assert len(baseline) >= 36 and baseline.keys() <= with_fragments.keys()
    assert all(
        n % 100 == fragments + 1 and ids == [n - 1] for n, ids in with_fragments.items()
    )


def test_detects_near_duplicates_of_hot_passage_without_pair_explosion(spark, chance):
    passage = words(chance, 50)
    bodies = [passage[:40], passage[10:], passage]
    bodies += [[*passage[:25], f"edit{n}", *passage[26:]] for n in range(500)]
    bodies += [[*passage[:pos], "changed", *passage[pos + 1 :]] for pos in range(5, 45)]
    rows = [(n, " ".join([*words(chance, 9), *body])) for n, body in enumerate(bodies)]
    with recorded_writes() as writes:
        deduplicated = remove_repeated_passages(make_documents(spark, rows))
    matched_ids = [row.doc_id for row in deduplicated.collect() if row.passages]
    # Allow a few misses: some near-duplicates at the threshold share no signature with any document.
    assert min(matched_ids) > 2 and len(matched_ids) >= 0.95 * (len(rows) - 3)
    assert max(count for _, count in writes) <= 40 * len(rows)


def test_copies_just_below_threshold_cause_no_pair_explosion_or_missed_match(
    spark, chance
):
    passage = words(chance, 50)
    original_verify = search._tried
    pair_counts = []
    texts = [
        [*passage[:24], f"a{n}", passage[25], f"b{n}", *passage[27:]]
        for n in range(400)
    ]
    # The last text is a near-duplicate of only the previous one, which lacks its two middle words.
    texts += [[*passage[:24], *passage[26:], "the", "end"]]
    texts += [[*passage[:24], "two", "more", *passage[26:]]]
    texts[:40] = [[*passage[:24], f"a{n}", f"b{n}", *passage[26:]] for n in range(40)]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with mock.patch.object(search, "_tried", count_and_verify):
        matched = remove_repeated_passages(make_documents(spark, rows)).where(
            "size(passages) > 0"
        )
    assert dict(matched.select("doc_id", "passages.source_doc_id").collect()) == {
        401: [400]
    }
    assert sum(pair_counts) <= 40 * len(rows)


def test_computes_signatures_once_per_document(spark, chance):
    rows = [(n, random_text(chance, 80)) for n in range(20)]
    compute_signatures = search._signed_windows
    doc_count = spark.sparkContext.accumulator(0)

    def count_and_compute_signatures(batch, rule):
        doc_count.add(len(batch))
        return compute_signatures(batch, rule)

    with mock.patch.object(search, "_signed_windows", count_and_compute_signatures):
        deduplicated = remove_repeated_passages(
            make_documents(spark, [*rows, (20, rows[0][1])])
        )
    assert [row.doc_id for row in deduplicated.collect() if row.passages] == [20]
    assert doc_count.value == 21


def test_links_windows_to_earliest_source_for_hot_and_regular_signatures(spark, chance):
    rule = PassageRule()
    passages = [words(chance, 60) for _ in range(12)]
    # The first passage is hot only in the first partition; its earliest occurrence is in the last.
    bodies = [passages[0]] * 60 + passages * 5
    texts = [
        " ".join([*words(chance, 9), *body[chance.randrange(20) :]]) for body in bodies
    ]
    rows = [*zip(range(len(texts), 0, -1), texts)]
    rows += [
        (200, f"{random_text(chance, 9)} {' '.join(passages[0][::-1])}")
        for _ in range(40)
    ]
    windows_by_signature = defaultdict(list)
    expected = []
    for band in search._signed_windows(
        pa.record_batch([*zip(*rows)], ["doc_id", "text"]), rule
    ):
        for signature, content_hash, *location, _ in band.tolist():
            windows_by_signature[signature].append((tuple(location), content_hash))
    for windows in map(sorted, windows_by_signature.values()):
        first, last = windows[0][0], windows[-1][0]
        first_by_hash = {
            content_hash: location for location, content_hash in reversed(windows)
        }
        for location, content_hash in windows:
            source = next(
                (
                    other
                    for other in (first_by_hash[content_hash], first)
                    if other[0] < location[0]
                ),
                None,
            )
            may_miss_match = (
                len(first_by_hash) > 2
                and first[0] < last[0]
                and first_by_hash[content_hash][0] == location[0]
            )
            if source or may_miss_match:
                expected.append((location, source or (), may_miss_match))

    linked = search._link_windows(
        make_documents(spark, rows).select("doc_id", "text"), rule
    )
    hot_links = search._link_hot_signatures(linked.where("crowd IS NOT NULL")).collect()
    regular_links = linked.where("crowd IS NULL").collect()
    actual = [
        (tuple(row.place), tuple(row.source or ()), row.may_hide)
        for row in hot_links + regular_links
    ]
    assert hot_links and regular_links and sorted(actual) == sorted(expected)


def test_counts_and_ranks_postings_across_buckets(spark, chance):
    passage = [chance.getrandbits(64) - 2**63 for _ in range(90)]
    rows = [
        (
            chance.getrandbits(64) - 2**63,
            (chance.randrange(50), 0, 99),
            passage[start : start + 60],
        )
        for start in chance.choices(range(30), k=80)
    ]
    rows.append(rows[0])
    inverted_index = defaultdict(list)
    for piece_id, (doc_id, _, _), shingles in rows:
        for shingle in shingles:
            inverted_index[shingle].append((doc_id, piece_id))

    schema = f"piece long, place {search._LOCATION_SCHEMA}, shingles array<long>"
    pieces = literal_rows(spark, rows, schema).coalesce(3)
    candidates = search._find_candidate_pieces(pieces, 5, PassageRule())
    probes = set()
    for row in candidates.collect():
        posting_lists = [inverted_index[shingle] for shingle in row.shingles]
        assert row.holders == [
            len(postings) * (min(postings)[0] < row.place.doc_id)
            for postings in posting_lists
        ]
        probes.update(row.probes)
    expected = [
        (probe, *posting, rank)
        for probe in sorted(probes)
        for rank, posting in enumerate(sorted(inverted_index[probe])[:4], 1)
    ]
    actual = search._get_earliest_postings(pieces, candidates, 5, 4).collect()
    assert probes and sorted(map(tuple, actual)) == expected


def test_detects_near_duplicate_despite_earlier_fragments_in_same_source():
    passage, filler, replacements = np.random.default_rng(5).integers(
        1, 2**60, (3, 46), np.uint64
    )
    edited = np.concatenate([passage[:20], replacements[:5], passage[25:]])
    source = np.concatenate([passage[:10], filler, passage[-10:], filler, passage])
    assert find_repeated_shingles(edited, source, PassageRule()).all()


def test_verification_call_count_does_not_scale_with_repetitive_text_length():
    shared_line, target_line, source_line = np.random.default_rng(7).integers(
        1, 2**60, (3, 5), np.uint64
    )

    def count_calls(repeats: int) -> int:
        target, source = (
            np.tile(np.concatenate([*[shared_line] * 8, line]), repeats)
            for line in (target_line, source_line)
        )
        # The source contains every target shingle, but never all within one window.
        source = np.concatenate([source, np.tile(source_line, 20), target_line])
        with cProfile.Profile() as profile:
            repeated_mask = find_repeated_shingles(target, source, PassageRule())
        assert not repeated_mask.any()
        return sum(entry.callcount for entry in profile.getstats())

    assert count_calls(100) <= 2 * count_calls(10)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("distinct_shingles", [3, 10, 40, 100_000])
def test_verification_matches_brute_force(similarity, distinct_shingles):
    rule = PassageRule(12, 3, similarity)
    rng = np.random.default_rng(11)
    shingles = rng.integers(1, 2**60, distinct_shingles, np.uint64)
    width = rule.width

    def is_repeated(window: list, source: list) -> bool:
        first, last, candidates = window[0], window[-1], []
        in_source = [shingle in source for shingle in window]
        if not (
            in_source[0] and in_source[-1] and sum(in_source) >= similarity * width
        ):
            return False
        for pos, shingle in enumerate(source):
            lookahead = source[pos : pos + 2 * width]
            if shingle == first or sorted(lookahead[:width]) == sorted(window):
                candidates.append(lookahead[:width])
            if shingle == first:
                candidates += [
                    lookahead[:n] for n, end in enumerate(lookahead, 1) if end == last
                ] or [lookahead]
            if shingle == last:
                candidates.append(source[: pos + 1][-width:])
        window_set = set(window)
        return any(
            len(window_set & other) >= similarity * len(window_set | other)
            for other in map(set, candidates)
        )

    for _ in range(40):
        source = np.resize(
            rng.choice(shingles, rng.integers(1, 150)), rng.integers(1, 90)
        )
        target = np.resize(
            source[rng.random(len(source)) < 0.9], rng.integers(width, 90)
        )
        target = np.where(
            rng.random(len(target)) < 0.1, rng.choice(shingles, len(target)), target
        )
        already_matched = rng.random(len(target)) < rng.choice([0, 0.8])
        expected = already_matched.copy()
        for start in range(len(target) - width + 1):
            window = slice(start, start + width)
            expected[window] |= is_repeated(target[window].tolist(), source.tolist())
        assert np.array_equal(
            find_repeated_shingles(target, source, rule, already_matched), expected
        )


def test_removes_all_repeated_fifty_word_ngrams_from_stored_corpus(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    results_by_id = {
        row.doc_id: row
        for row in texts_without_repeated_passages(spark, dataset_dir).collect()
    }
    seen_ngrams, seen_shingles = set(), set()
    for doc_id, text, *_ in sorted(
        collect_sorted_rows(read_table(spark, dataset_dir, "documents"))
    ):
        tokens = list(re.finditer(r"[^\W_]+", text))
        normalised = [token[0].encode().lower() for token in tokens]
        doc_ngrams, doc_shingles = (
            [
                hash(tuple(normalised[pos : pos + size]))
                for pos in range(len(normalised) - size + 1)
            ]
            for size in (50, 5)
        )
        passages = results_by_id.pop(doc_id).passages
        is_removed = [
            any(p.start <= token.start() < p.end for p in passages) for token in tokens
        ]
        assert all(
            all(is_removed[pos : pos + 50])
            for pos, ngram in enumerate(doc_ngrams)
            if ngram in seen_ngrams
        )
        for start, end, _ in passages:
            token_positions = [
                pos for pos, token in enumerate(tokens) if start <= token.start() < end
            ]
            assert len(token_positions) >= 50
            assert (
                np.mean(
                    [doc_shingles[pos] in seen_shingles for pos in token_positions[:-4]]
                )
                >= 0.8
            )
        seen_ngrams.update(doc_ngrams)
        seen_shingles.update(doc_shingles)
    assert not results_by_id


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
