"""Test the template tree against a pure-Python reference. All log lines are synthetic."""

import math
import re
from collections import Counter, defaultdict

from marketlake.llm.line_templates import (
    drop_recurring_lines,
    find_recurring_templates,
    strip_recurring_lines,
)
from marketlake.llm.queries import read_table, texts_without_boilerplate
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, final_plan, recorded_writes, collect_sorted_rows


def _tokenise_and_mask(line: str) -> tuple[str, ...]:
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(tokens if 3 * masked.count("<*>") > 2 * len(tokens) else masked)


def _brute_force(rows):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    lines_by_text = {
        text: set(map(_tokenise_and_mask, text.split("\n"))) - {()}
        for text in min_id_by_text
    }

    def get_field_keys(tokens):
        return [(len(tokens), tokens[:2], *field) for field in enumerate(tokens)]

    support = Counter(
        key
        for lines in lines_by_text.values()
        for tokens in lines
        for key in get_field_keys(tokens)
    )

    def build_template(tokens):
        counts = [support[key] for key in get_field_keys(tokens)]
        min_fixed_tokens = max(math.ceil(0.6 * len(tokens)), min(len(tokens), 4))
        baseline_support = sorted(counts)[-min_fixed_tokens] if tokens else 0
        return tuple(
            token if 2 * n > baseline_support else "<*>"
            for token, n in zip(tokens, counts)
        )

    ids_by_template = defaultdict(set)
    for text, lines in lines_by_text.items():
        for tokens in lines:
            ids_by_template[build_template(tokens)].add(min_id_by_text[text])
    for doc_id, text in rows:
        line_doc_ids = [
            (line, ids_by_template[build_template(_tokenise_and_mask(line))])
            for line in text.split("\n")
        ]
        retained_lines = [
            line
            for line, ids in line_doc_ids
            if len(ids) < 5 or min(ids) == min_id_by_text[text]
        ]
        yield doc_id, "\n".join(retained_lines), len(line_doc_ids) - len(retained_lines)


def test_matches_brute_force_on_stored_corpus_without_python_udfs(spark, data_dir):
    rows = collect_sorted_rows(
        read_table(spark, data_dir / "sf0.01", "documents").select("doc_id", "text")
    )
    with recorded_writes() as writes:
        stripped = texts_without_boilerplate(spark, data_dir / "sf0.01")
    plans = [final_plan(stripped), *(plan for plan, _ in writes)]
    assert not any(re.search("Python|Arrow|Pandas|Cartesian", plan) for plan in plans)
    assert_rows(stripped, _brute_force(rows))


def test_masks_variable_fields_and_drops_matching_lines(spark, chance):
    def make_log_lines(doc_id: int) -> list[str]:
        user = words(chance, 1)[0]
        city = ["Oslo", "Lima", "Bern", "Riga"][doc_id % 4]
        return [
            f"Login  failed for {user} from {city} at 10:{doc_id:02d}\r",
            f"Page {doc_id} of 9",
        ]

    bodies = [
        f"Login failed {random_text(chance, 6)}\n\n{n} {n}.5 {n}%" for n in range(40)
    ]
    rows = [(n, "\n".join([body, *make_log_lines(n)])) for n, body in enumerate(bodies)]
    unchanged_rows = [
        *zip(range(100, 110), [random_text(chance, 20)] * 10),
        *edge_case_rows(),
    ]
    docs = make_documents(
        spark, [*rows, rows[7], (None, "Page 1 of 2"), *unchanged_rows]
    )
    assert_rows(
        find_recurring_templates(docs),
        [("Login failed for <*> from <*> at <*>", 40, 0), ("Page <*> of <*>", 41, 0)],
    )
    cleaned_rows = [rows[0], *list(enumerate(bodies))[1:], (7, bodies[7])]
    assert_rows(
        drop_recurring_lines(docs), with_extra_columns(cleaned_rows + unchanged_rows)
    )


def test_keep_first_false_strips_all_occurrences(spark):
    rows = [(n, "Subscribe now\n" * (1 + 30_000 * n) + "kept" * n) for n in range(5)]
    stripped = strip_recurring_lines(make_documents(spark, rows), keep_first=False)
    assert_rows(stripped.drop("row"), [("kept" * n, 1 + 30_000 * n) for n in range(5)])


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    docs = make_documents(spark, [])
    result = drop_recurring_lines(docs)
    assert result.columns == docs.columns and result.isEmpty()
