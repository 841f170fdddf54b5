"""Secret detection in nested encodings. All credentials here are fake test data."""

import base64
import bz2
import gzip
import hashlib
import itertools
import json
import lzma
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from marketlake.llm import secret_scan
from marketlake.llm.queries import read_table, secret_report
from marketlake.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows

SECRET = "password=not-a-real-one"


def _base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": lambda text: _base64(text.encode()),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "mail": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    "gzip": lambda text: _base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: _base64(zlib.compress(text.encode())),
    "bzip2": lambda text: _base64(bz2.compress(text.encode())),
    "xz": lambda text: _base64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: _base64(zstandard.compress(text.encode())),
}


def _reference_matches(text: str) -> list[tuple]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    spans = [
        ("assign", *m.span()) for m in re.finditer(assignment, text) if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("outermost", ENCODERS)
def test_triple_encoded_secret_maps_to_source_span(outermost):
    for inner, middle in itertools.product(ENCODERS.values(), repeat=2):
        encoded = ENCODERS[outermost](middle(inner(SECRET)))
        findings = [finding[:3] for finding in scan_text(f"é📦 {encoded} end")]
        assert ("encoded_assign", 3, 3 + len(encoded)) in findings


@pytest.mark.parametrize(
    "escape",
    [
        quote,
        lambda text: json.dumps(text).strip('"'),
        lambda text: json.dumps(text).strip('"').replace("\\u", "%u"),
        lambda text: text.encode().decode("ascii", "backslashreplace"),
    ],
)
def test_detects_escaped_unicode_obfuscation(escape):
    for letter in ("w\u200b", "w\u2060", "w\ufeff", "\uff37", "\uff57", "\U0001d430"):
        escaped = escape(SECRET.replace("w", letter))
        (finding,) = scan_text(f"é {escaped} x")
        assert finding[:3] == ("encoded_assign", 2, 2 + len(escaped))


def test_detects_form_encoded_assignment_with_plus_for_space():
    encoded_once = quote_plus("token  = made+up")
    for encoded in (encoded_once, quote_plus(encoded_once)):
        assert ("encoded_assign", 0, len(encoded)) in [
            finding[:3] for finding in scan_text(encoded)
        ]


def test_each_secret_in_long_decoded_text_has_its_own_span():
    # The secret and its surrounding text are multiples of three bytes, so they align with base64 blocks.
    findings = scan_text(_base64("é token=madeup ñ".encode() * 20_000))
    assert [f[1:3] for f in findings] == [
        (24 * n + 4, 24 * n + 20) for n in range(20_000)
    ]


def test_span_covers_only_the_encoded_secret():
    prefix, secret, suffix = (
        _base64(part.encode()) for part in ("ñandú, ", SECRET + "1", " ok")
    )
    (finding,) = scan_text(f"path/{prefix}{secret}{suffix}")
    assert finding == (
        "encoded_assign",
        5 + len(prefix),
        5 + len(prefix + secret),
        ("base64",),
    )
    assert [f[1:3] for f in scan_text("a%20b?token%3Dabcdef%26x")] == [(6, 20)]
    assert [f[1:3] for f in scan_text("\u200b to\u200bken\uff1dabcdef\u200b")] == [
        (2, 15)
    ]


@pytest.mark.parametrize(
    "text",
    [
        _base64(SECRET.encode("utf-16")),
        json.dumps(json.dumps({"api_key": "made-up-value"})),
        _base64(gzip.compress(f"{SECRET} and then more".encode())[:-12]),
        "token&" + "amp;" * 300 + "#61;madeup",
    ],
    ids=["utf-16", "nested json", "cut short", "300 deep"],
)
def test_detects_secrets_in_edge_case_encodings(text):
    assert {finding.kind for finding in scan_text(text)} == {"encoded_assign"}


def test_plaintext_secret_is_deduplicated_across_decoded_layers():
    assert scan_text(f"100%25 \\n {SECRET} &amp;") == [
        ("assign", 10, 10 + len(SECRET), ())
    ]


def test_scan_terminates_when_a_layer_decodes_to_itself(monkeypatch):
    def identity_decode(layer, _):
        yield secret_scan._Layer(layer.text, layer, "gzip", lambda *span: span)

    monkeypatch.setattr(secret_scan, "_unwrap", identity_decode)
    assert [finding.kind for finding in scan_text(SECRET)] == ["assign"]


@pytest.mark.parametrize("codec", [bz2, gzip, zstandard])
def test_decompression_bomb_over_limit_is_flagged_as_undecoded(codec):
    payload = _base64(codec.compress(b" " * 3_000_000 + SECRET.encode()))
    assert scan_text(payload)[0][:3] == ("encoded_assign", 0, len(payload))
    assert scan_text(payload, 1_000)[0][:3] == ("undecoded", 0, len(payload))


def test_plaintext_findings_match_reference_patterns(chance):
    fragments = [
        *"\"' :=_é",
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "AKIA",
        "0A1B2C3D",
        "0a1b2c3d",
    ]
    for _ in range(3_000):
        text = "".join(chance.choices(fragments, k=25))
        assert [
            f[:3] for f in scan_text(text) if not f.encodings
        ] == _reference_matches(text)


def test_secret_report_counts_and_hashes_plaintext_findings(spark, data_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        matches = _reference_matches(text)
        serialized = ",".join("{}:{}:{}".format(*match) for match in matches)
        counts = (
            sum(match[0] == kind for match in matches) for kind in secret_scan.PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    rows = collect_sorted_rows(
        read_table(spark, data_dir / "sf0.01", "documents").select("doc_id", "text")
    )
    assert_rows(
        secret_report(spark, data_dir / "sf0.01"),
        itertools.starmap(build_expected_row, rows),
    )


def test_redacts_end_of_long_text_and_preserves_edge_case_rows(spark, chance):
    filler = random_text(chance, 50_000)
    docs = make_documents(
        spark, [(1, f"{filler} {ENCODERS['gzip'](SECRET)}"), *edge_case_rows()]
    )
    redacted = [(1, f"{filler} [ENCODED_ASSIGN]"), *edge_case_rows()]
    assert_rows(redact_secrets(docs), with_extra_columns(redacted))
    findings_df = (
        find_secrets(docs).where("size(spans) > 0").select("doc_id", "spans.encodings")
    )
    assert_rows(findings_df, [(1, [["base64", "gzip"]])])
    assert find_secrets(make_documents(spark, [])).isEmpty()
