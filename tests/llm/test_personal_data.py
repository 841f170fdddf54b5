"""Test the PII patterns and CRF tagger. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.crf import LinearChainCRF
from marketlake.llm.personal_data import (
    PATTERN_KINDS,
    PersonalDataModel,
    find_personal_data,
    redact_personal_data,
    train_personal_data_model,
)
from marketlake.llm.personal_data_examples import generate_synthetic_examples
from marketlake.llm.queries import personal_data_report, read_table
from marketlake.llm.word_shapes import NUM_FEATURES
from marketlake.operators.frames import literal_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(generate_synthetic_examples(spark))


def _reference_matches(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _path_scores(crf: LinearChainCRF, features: np.ndarray) -> dict[tuple, float]:
    scores = crf.emissions[features].sum(axis=0)
    return {
        path: scores[range(len(path)), path].sum()
        + crf.transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(3), repeat=len(scores))
    }


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(2)
    crf = LinearChainCRF(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    offsets = np.cumsum([0, 3, 1, 5, 2, 5])
    features = rng.integers(5, size=(2, 16))
    tags = rng.integers(3, size=16)
    sequences = [slice(*bounds) for bounds in itertools.pairwise(offsets)]

    def compute_loss() -> float:
        scored = (
            (_path_scores(crf, features[:, seq]), tuple(tags[seq])) for seq in sequences
        )
        return sum(
            np.logaddexp.reduce([*scores.values()]) - scores[true_path]
            for scores, true_path in scored
        )

    for seq in sequences:
        scores = _path_scores(crf, features[:, seq])
        assert tuple(crf.decode(features, offsets)[seq]) == max(scores, key=scores.get)
    gradients = crf.gradients(features, tags, offsets[:-1], np.diff(offsets))
    for weights, gradient in zip(crf, gradients):
        for i in range(0, weights.size, 2):
            base_loss = compute_loss()
            weights.flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[i], abs=1e-4
            )


@pytest.mark.parametrize("piece_tokens", [1, 2, 7, 64])
def test_decoded_path_is_independent_of_chunk_size(piece_tokens):
    rng = np.random.default_rng(3)
    crf = LinearChainCRF(rng.normal(size=(900, 4)), 3 * rng.normal(size=(4, 4)))
    offsets = np.cumsum([0, 200, 1, 0, 64, 65, 7, 128, 0])
    features = rng.integers(900, size=(2, offsets[-1]))
    unchunked_path = crf.decode(features, offsets, piece_tokens=offsets[-1])
    assert np.array_equal(crf.decode(features, offsets, piece_tokens), unchunked_path)


def test_decodes_long_line_as_single_sequence():
    # Entering the name tag scores +1 and any transition from it -9, so only the last token is tagged.
    transitions = np.array([[0, 1], [-9, -9]], np.float32)
    model = PersonalDataModel(
        ("name",), LinearChainCRF(np.zeros((NUM_FEATURES, 2), "f4"), transitions)
    )
    text = " ".join(["word"] * 5_000)
    assert model.spans(pa.array([text])) == [
        [("name", len(text) - 4, len(text), "tagger")]
    ]


def test_tagger_detects_spans_in_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, rows=1_500, seed=5).toArrow()
    annotations = enumerate(held_out["spans"].to_pylist())
    expected = {(row, *span.values()) for row, spans in annotations for span in spans}
    predicted = set(model._tagged(held_out["text"].combine_chunks()))
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_linear_time_patterns_match_reference_regexes(model, chance):
    fragments = [
        *"ab@._-+ ()019",
        "255",
        "256",
        "000",
        "a@b.c",
        "1.2.",
        "4111111111111111",
        "é",
        "\n",
    ]
    texts = ["".join(chance.choices(fragments, k=40)) for _ in range(3_000)] + [
        "+1 (202) 555-0123"
    ]
    for text, spans in zip(texts, model.spans(pa.array(texts)), strict=True):
        assert [
            span[:3] for span in spans if span[3] == "pattern"
        ] == _reference_matches(text)


def test_report_counts_pattern_matches_without_flagging_plain_prose(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    texts = dict(
        collect_sorted_rows(
            read_table(spark, dataset_dir, "documents").select("doc_id", "text")
        )
    )
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        personal_data_report(spark, dataset_dir)
    ):
        matches = _reference_matches(text := texts.pop(doc_id))
        expected_spans = ["{}:{}:{}".format(*match) for match in matches]
        assert counts == [
            sum(match[0] == kind for match in matches) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert bool(spans) == bool(matches or re.search(r"\b[0-9]{16}\b", text))
    assert not texts


def test_redacts_free_form_personal_data(spark, model, chance):
    filler = "📦 " + random_text(chance, 30_000)
    redactions = {
        "Please ask Dr. Édith Quorn about it.": "Please ask Dr. [PERSON] about it.",
        "We moved to 221 Larch Street in 1999.": "We moved to [STREET_ADDRESS] in 1999.",
        "Ring (202) 555-0123 or ann@example.com": "Ring [CALL_NUMBER] or [EMAIL]",
        f"{filler} 123-45-6789": f"{filler} [IDENTITY_NUMBER]",
        "Version 2.0 came out on 2024-03-01.": "Version 2.0 came out on 2024-03-01.",
    }
    adversarial_rows = [(50, "a" * 300_000 + "@"), (51, "7" * 300_000)]
    docs = make_documents(
        spark, [*enumerate(redactions), *adversarial_rows, *edge_case_rows()]
    )
    expected = [*enumerate(redactions.values()), *adversarial_rows, *edge_case_rows()]
    assert_rows(redact_personal_data(docs, model), with_extra_columns(expected))
    assert (
        find_personal_data(docs, model).where("size(spans) = 0").count()
        == len(expected) - 4
    )
    assert find_personal_data(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, {"kind": "x", "start": 0}])]]
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    model = train_personal_data_model(
        literal_rows(spark, rows, generate_synthetic_examples(spark, 0).schema)
    )
    assert model.spans(pa.array(["Dr. Quorn 10.0.0.1", ""])) == [
        [("ip", 10, 18, "pattern")],
        [],
    ]
