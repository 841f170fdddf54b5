"""Test the q-gram filter and banded alignment against a full edit-distance computation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import decontamination
from marketlake.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    leaks_per_document,
)
from marketlake.llm.queries import benchmark_contamination
from marketlake.operators.frames import literal_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows, run_sql


def _make_benchmark(spark, rows):
    return literal_rows(spark, rows, "item_id long, text string").selectExpr(
        "*", "0 AS passages"
    )


def _apply_random_edits(rng, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def _substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(passage, start=1):
        row = np.append(
            prefix_len, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


@pytest.mark.parametrize("hits_per_sort", [1 << 21, 300])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefghé📦"])
def test_qgram_filter_has_no_false_negatives(
    chance, monkeypatch, alphabet, hits_per_sort
):
    monkeypatch.setattr(decontamination, "_HITS_PER_SORT", hits_per_sort)

    def random_string(length: int) -> str:
        return "".join(chance.choices(alphabet, k=length))

    items = [random_string(length) for length in (40, 64, 99, 150)] + ["ab" * 30]
    texts = ["", "ab" * 200]
    for item in items * 12:
        num_edits = len(item) // 10 + chance.randint(-3, 2)
        padding = [random_string(chance.choice([0, 1, 40])) for _ in range(2)]
        texts.append(_apply_random_edits(chance, item, num_edits).join(padding))
    for item in items:
        max_edits, mid = len(item) // 10, len(item) // 2
        texts += [
            item[max_edits:],
            item[:-max_edits],
            item[:mid] + "#" * max_edits + item[mid:],
        ]
        texts += [item[:mid], item[mid:], item[:mid] + item[mid + max_edits :]]
    passages = pa.table(
        {"item": range(5), "codes": [item.encode("utf-32-le") for item in items]}
    )
    leaks_per_text = decontamination._PassageIndex(passages, LeakRule()).leaks(
        pa.array(texts)
    )

    for text, leaks in zip(texts, leaks_per_text, strict=True):
        distances = {
            i: _substring_edit_distance(item, text) for i, item in enumerate(items)
        }
        expected = {
            i: edits for i, edits in distances.items() if edits <= len(items[i]) // 10
        }
        assert {i: edits for i, _, _, edits in leaks} == expected
        assert all(
            _substring_edit_distance(items[i], text[start:end]) == edits
            for i, start, end, edits in leaks
        )


@pytest.mark.parametrize("block_passages", [10_000, 3])
def test_detects_reformatted_edited_and_partial_quotes(spark, chance, block_passages):
    short_item = random_text(chance, 14)
    long_item = random_text(chance, 90)
    lines = [random_text(chance, count) for count in (11, 30, 4)]
    items = [
        (1, f" {short_item}\n"),
        (2, long_item),
        (2, long_item),
        (3, "\n".join(lines)),
    ]
    items += [(4, None), (5, ""), (6, "x"), (None, "y" * 50)]
    filler = random_text(chance, 30_000) + " 📦 "
    contaminated_rows = [
        (1, filler + short_item),
        (2, short_item.upper().replace(" ", " \r\n\t")),
        (3, _apply_random_edits(chance, long_item, len(long_item) // 10)),
        (4, "as they say, " + long_item[150:420]),
        (8, f"{lines[0]}\n{lines[2]}"),
        (None, "Y" * 45),
    ]
    clean_rows = [
        (5, " ".join(reversed(long_item.split()))),
        (6, short_item[:40]),
        (7, short_item[40:]),
        (9, lines[2]),
    ]
    clean_rows += edge_case_rows()
    docs = make_documents(spark, contaminated_rows + clean_rows)
    benchmark = _make_benchmark(spark, items)
    leaks = collect_sorted_rows(
        find_leaks(docs, benchmark, block_passages=block_passages)
    )
    assert len(leaks) == len(set(leaks))
    assert {leak[:2] for leak in leaks} == {
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (8, 3),
        (None, None),
    }
    assert (
        1,
        1,
        1,
        len(short_item) + 1,
        len(filler),
        len(filler + short_item),
        0,
    ) in leaks
    per_doc = leaks_per_document(
        docs, benchmark, block_passages=block_passages
    ).collect()
    assert Counter(doc_id for doc_id, doc_leaks in per_doc if not doc_leaks) == Counter(
        row[0] for row in clean_rows
    )
    assert Counter(
        (doc_id, *leak) for doc_id, doc_leaks in per_doc for leak in doc_leaks
    ) == Counter(leaks)
    decontaminated = drop_contaminated(docs, benchmark, block_passages=block_passages)
    assert_rows(decontaminated, with_extra_columns(clean_rows))


def test_detects_partial_quote_at_every_offset(spark, chance):
    items = [random_text(chance, 25), random_text(chance, 70)]
    quotes = [item[pos : pos + 64] for item in items for pos in range(len(item) - 63)]
    # Normalisation collapses double spaces, which would count as a seventh edit.
    quotes += [
        _apply_random_edits(chance, quote, 6).replace("  ", " # ") for quote in quotes
    ]
    clean_rows = [
        (-1, item[pos : pos + 57]) for item in items for pos in range(len(item))
    ]
    docs = make_documents(
        spark, [(n, f"📦 <{quote}>") for n, quote in enumerate(quotes)] + clean_rows
    )
    benchmark = _make_benchmark(spark, list(enumerate(items)))
    assert_rows(drop_contaminated(docs, benchmark), with_extra_columns(clean_rows))
    for doc_id, item_id, item_start, item_end, start, end, edits in collect_sorted_rows(
        find_leaks(docs, benchmark)
    ):
        assert (
            _substring_edit_distance(
                items[item_id][item_start:item_end], f"📦 <{quotes[doc_id]}>"[start:end]
            )
            == edits
        )


@pytest.mark.parametrize(
    ("alphabet", "hits_per_sort"), [("ab", 300), ("abcdefghé📦", 1 << 21)]
)
def test_sliding_window_count_has_no_false_negatives(
    chance, monkeypatch, alphabet, hits_per_sort
):
    monkeypatch.setattr(decontamination, "_HITS_PER_SORT", hits_per_sort)
    item = "".join(chance.choices(alphabet, k=180))
    rule = LeakRule()
    quotes = [item[pos : pos + 64] for pos in range(len(item) - 63)]
    texts = [
        _apply_random_edits(chance, quote, chance.randint(5, 9))
        for quote in quotes[::4]
    ]
    columns = ["item_start", "item_end", "codes", "origins"]
    rows = [
        dict(zip(columns, row)) for row in decontamination._extract_passages(item, rule)
    ]
    leaks_per_text = decontamination._Block(pa.Table.from_pylist(rows), rule).leaks(
        pa.array(texts)
    )
    for text, leaks in zip(texts, leaks_per_text, strict=True):
        min_edits = min(_substring_edit_distance(quote, text) for quote in quotes)
        assert min((leak[-1] for leak in leaks), default=None) == (
            min_edits if min_edits <= 6 else None
        )


def test_contamination_flags_match_sql_on_stored_corpus(spark, data_dir):
    sql = """SELECT doc_id, bool_or(contains(lower(d.text), lower(b.text)))
             FROM documents d, benchmark b GROUP BY doc_id"""
    flagged = benchmark_contamination(spark, data_dir / "sf0.01").drop("leaks")
    assert_rows(flagged, collect_sorted_rows(run_sql(data_dir / "sf0.01", sql)))


def test_rows_with_duplicate_ids_are_flagged_independently(spark, tmp_path, chance):
    question = random_text(chance, 14)
    clean_text = random_text(chance, 40)
    rows = [
        (1, question),
        (1, question),
        (1, clean_text),
        (None, question),
        (None, clean_text),
        (2, None),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    _make_benchmark(spark, [(7, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    flagged = benchmark_contamination(spark, tmp_path).drop("leaks")
    assert_rows(flagged, [(doc_id, text == question) for doc_id, text in rows])


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, "some text that is long enough to be told from chance")]
    assert find_leaks(make_documents(spark, []), _make_benchmark(spark, rows)).isEmpty()
    assert find_leaks(make_documents(spark, rows), _make_benchmark(spark, [])).isEmpty()
    assert_rows(
        drop_contaminated(make_documents(spark, rows), _make_benchmark(spark, [])),
        with_extra_columns(rows),
    )
