"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketlake.llm.queries import read_table
from tests.llm.corpus import edge_case_rows, random_text, words
from tests.support import collect_sorted_rows

FOOTER = "Printed on 2024-01-{:02d} by the example press"


@pytest.fixture
def stage_outputs(monkeypatch) -> list:
    """Capture the output of every pipeline stage except the last."""
    outputs = []
    original_finish_step = corpus_pipeline.finish_step

    def capture_output(df, _):
        outputs.append(original_finish_step(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "finish_step", capture_output)
    return outputs


def _write_parquet(folder, name: str, rows: list[tuple], **types: str) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    pq.write_table(table, folder / f"{name}.parquet")


def _write_corpus(folder, documents=(), labels=(), benchmark_items=()) -> None:
    _write_parquet(
        folder,
        "documents",
        documents,
        doc_id="i8",
        text="str",
        n_chars="i8",
        fingerprint="str",
    )
    _write_parquet(folder, "labels", labels, doc_id="i8", toxic="i4")
    _write_parquet(folder, "benchmark", benchmark_items, item_id="i8", text="str")


def test_each_stage_filters_previous_stage_output(
    spark, tmp_path, chance, stage_outputs
):
    vocabulary = words(chance, 400)
    question = random_text(chance, 25)
    bodies = [" ".join(chance.choices(vocabulary, k=80)) for _ in range(100)]
    rows = [(n, f"{body}\n{FOOTER.format(n)}") for n, body in enumerate(bodies[:70])]
    rows += [(n, f"{bodies[n]} snarlbag snarlbag") for n in range(70, 100)]
    rows += [
        (100, FOOTER.format(1)),
        (101, f"{FOOTER.format(2)}\n{bodies[9]}"),
        (102, bodies[9]),
    ]
    rows += [(103, f"{random_text(chance, 90)} {question}"), *edge_case_rows()]
    _write_corpus(
        tmp_path, rows, [(n, int(n >= 70)) for n in range(10, 95)], [(1, question)]
    )
    result = corpus_pipeline.run(spark, str(tmp_path))

    expected_ids = {doc_id for doc_id, _ in rows}
    removed_ids_by_stage = [set(range(70, 100)), {100}, {101, 102, 9_001, 9_002}, {103}]
    for output, removed_ids in zip(stage_outputs, removed_ids_by_stage, strict=True):
        assert output.dtypes == read_table(spark, tmp_path, "documents").dtypes
        expected_ids -= removed_ids
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(output.select("doc_id"))
        } == expected_ids
    assert (5, bodies[5], len(bodies[5]), None) in collect_sorted_rows(
        stage_outputs[-1]
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(result.select("doc_id"))
    } == expected_ids


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    _write_corpus(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
