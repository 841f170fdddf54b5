"""Secret scanning for text, including credentials inside arbitrarily nested encodings.

A worklist starts with the original text. Each layer is scanned, and any decodable content (URL
escapes, Unicode escapes and homoglyphs, base64, compressed streams) is decoded and queued, until
no new layers are produced. Every layer maps its offsets back to its parent's, so a finding at any
depth is reported as a span of the original text.
"""

import binascii
import bisect
import bz2
import hashlib
import html
import itertools
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from marketlake.llm.batches import map_text_batches
from marketlake.llm.spans import redact

# Maps each kind to (regex, minimum capture group length). Covers values assigned to secret-like
# names, cloud access keys and long hexadecimal keys.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
DECODED_CHARACTERS = 32 << 20

_MIN_SECRET_LENGTH = 12
_BUDGET_PER_CHARACTER = 64
_CHARACTERS_PER_CHECKPOINT = 1024

# Form encoding uses + for space. Only decode it next to an escaped = or :, where it is not base64.
_URL_ESCAPES = re.compile(
    r"(?ai)%(?:[0-9A-F]{2}|u[0-9A-F]{4})|(?<=%3[AD])\++|(?<!\+)\++(?=%3[AD])"
)
_UNICODE_ESCAPES = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|[\\\"'/nrt])"
    r"|&(?:#[0-9]{1,6}|#[xX][0-9A-Fa-f]{1,5}|amp|quot|apos|equals|colon);"
)
# Invisible characters (including the NULs between letters in UTF-16) and ASCII homoglyphs.
_OBFUSCATED_CHARS = re.compile(
    r"[\x00\u200b-\u200d\u2060\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
# The same characters as they appear after unescaping: raw UTF-8 bytes or a surrogate pair.
_OBFUSCATED_UTF8_BYTES = re.compile(
    r"\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
    r"|\xf0\x9d[\x90-\x9f][\x80-\xbf]|\ud835[\udc00-\udfff]"
)
_BASE64_RUNS = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*={0,2}"
)
_BASE64_LINES = re.compile(r"[^\r\n=]+")
_STANDARD_ALPHABET = str.maketrans("-_", "+/")

# Magic bytes of the supported compression formats.
_COMPRESSION_SIGNATURES = (
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])"
    r"|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_COMPRESSED = re.compile(_COMPRESSION_SIGNATURES)
_SCANNABLE_CONTENT = re.compile(
    rf"(?:[\t\n\r -~]\x00?){{8}}|[^\x00-\xff]|{_COMPRESSION_SIGNATURES}"
)

Span = tuple[int, int]


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


class _Layer(NamedTuple):
    """Decoded text (one character per byte if binary) and an offset mapping to its parent layer."""

    text: str
    parent: "_Layer | None" = None
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None

    def finding(self, kind: str, start: int, end: int) -> Finding:
        layer, encodings = self, []
        while layer.parent is not None:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return Finding(kind, start, end, tuple(reversed(encodings)))


def _unescape_layer(
    layer: _Layer, encoding: str, escapes: re.Pattern, decode: Callable[[str], str]
) -> Iterator[_Layer]:
    """Yield an unescaped layer if any escapes match. Each decodes to at most one character."""
    positions, shifts = [], [0]

    def replace(escape: re.Match) -> str:
        character = decode(escape[0])
        # Place an escape that decodes to "" between two characters so it maps to neither.
        positions.append(escape.start() - shifts[-1] - (0 if character else 0.5))
        shifts.append(shifts[-1] + len(escape[0]) - len(character))
        return character

    def to_parent(start: int, end: int) -> Span:
        start_idx = bisect.bisect_left(positions, start)
        end_idx = bisect.bisect(positions, end - 1)
        return start + shifts[start_idx], end + shifts[end_idx]

    text = escapes.sub(replace, layer.text)
    if positions:
        yield _Layer(text, layer, encoding, to_parent)


def _decode_url_escape(escape: str) -> str:
    return " " if escape[0] == "+" else chr(int(escape.lstrip("%uU"), 16))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)[:1]
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16))


def _deobfuscate_char(character: str) -> str:
    return (
        unicodedata.normalize("NFKC", character)[:1] if character.isprintable() else ""
    )


def _deobfuscate_utf8_bytes(parts: str) -> str:
    if len(parts) == 2:
        return _deobfuscate_char(
            parts.encode("utf-16", "surrogatepass").decode("utf-16")
        )
    return _deobfuscate_char(parts.encode("latin-1").decode())


def _layer_from_bytes(
    data: bytes,
    parent: _Layer,
    encoding: str,
    bytes_to_parent: Callable[[int, int], Span],
) -> _Layer:
    """Build a layer by decoding the bytes as UTF-8, falling back to Latin-1 if they are invalid."""
    if data.isascii() or len((text := data.decode(errors="ignore")).encode()) != len(
        data
    ):
        return _Layer(data.decode("latin-1"), parent, encoding, bytes_to_parent)

    step = _CHARACTERS_PER_CHECKPOINT
    sizes = (
        len(text[start : start + step].encode()) for start in range(0, len(text), step)
    )
    checkpoints = list(itertools.accumulate(sizes, initial=0))

    def to_byte_offset(position: int) -> int:
        index = position // step
        return checkpoints[index] + len(text[index * step : position].encode())

    return _Layer(
        text,
        parent,
        encoding,
        lambda *span: bytes_to_parent(*map(to_byte_offset, span)),
    )


def _decode_base64_layers(layer: _Layer, match: re.Match) -> Iterator[_Layer]:
    """Decode a base64 run at up to four alignments, since it may start with unrelated text."""
    lines = list(_BASE64_LINES.finditer(layer.text, *match.span()))
    encoded = "".join(line[0] for line in lines).translate(_STANDARD_ALPHABET)
    line_starts = [0]
    for line in lines[:-1]:
        line_starts.append(line_starts[-1] + len(line[0]))

    def map_offset(position: int) -> int:
        line_idx = bisect.bisect(line_starts, position) - 1
        return lines[line_idx].start() + position - line_starts[line_idx]

    for shift in range(min(4, len(encoded) - 15)):

        def to_parent(start: int, end: int, shift: int = shift) -> Span:
            lo = shift + start * 4 // 3
            hi = shift - (-end * 4 // 3)
            return map_offset(lo), (
                match.end() if hi >= len(encoded) else map_offset(hi - 1) + 1
            )

        aligned = encoded[shift:]
        data = binascii.a2b_base64(aligned + "A" * (-len(aligned) % 4))[
            : len(aligned) * 3 // 4
        ]
        decoded = _layer_from_bytes(data, layer, "base64", to_parent)
        if _SCANNABLE_CONTENT.search(decoded.text):
            yield decoded


class _ZstdStream:
    """Zstandard decompressor with a stdlib-style output limit, accurate to within one block."""

    def __init__(self):
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, chunk: bytes, limit: int) -> bytes:
        data = bytearray()
        while chunk and not self.eof and len(data) < limit:
            data += self._frame.decompress(chunk[:1])
            self.eof, chunk = self._frame.eof, chunk[1:]
        self.unused_data = chunk
        return data


def _decompress_layer(layer: _Layer, header: re.Match, limit: int) -> _Layer:
    """Decompress the stream's valid prefix, stopping once the output exceeds ``limit`` bytes."""
    encoding = header.lastgroup
    decoders = {
        "bzip2": bz2.BZ2Decompressor,
        "xz": lzma.LZMADecompressor,
        "zstd": _ZstdStream,
    }
    stream = (
        decoders[encoding]() if encoding in decoders else zlib.decompressobj(32 + 15)
    )
    data, end = bytearray(), header.start()
    while end < len(layer.text) and len(data) <= limit and not stream.eof:
        chunk = layer.text[end : end + 256].encode("latin-1", "replace")
        try:
            data += stream.decompress(chunk, limit + 1 - len(data))
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            break
        end += len(chunk) - len(stream.unused_data)
    stream_span = (header.start(), end)
    if len(data) > limit:
        return _Layer(data.decode("latin-1"), layer, encoding, lambda *_: stream_span)
    return _layer_from_bytes(data, layer, encoding, lambda *_: stream_span)


def _unwrap(layer: _Layer, limit: int) -> Iterator[_Layer]:
    """Yield every child layer produced by a single decoding step."""
    if "%" in layer.text:
        yield from _unescape_layer(layer, "url", _URL_ESCAPES, _decode_url_escape)
    yield from _unescape_layer(
        layer, "unicode", _UNICODE_ESCAPES, _decode_unicode_escape
    )
    yield from _unescape_layer(layer, "unicode", _OBFUSCATED_CHARS, _deobfuscate_char)
    for match in _BASE64_RUNS.finditer(layer.text):
        yield from _decode_base64_layers(layer, match)
    if layer.parent is not None:
        yield from _unescape_layer(
            layer, "unicode", _OBFUSCATED_UTF8_BYTES, _deobfuscate_utf8_bytes
        )
        for header in _COMPRESSED.finditer(layer.text):
            yield _decompress_layer(layer, header, limit)


def _match_secret_patterns(layer: _Layer) -> Iterator[Finding]:
    prefix = "" if layer.parent is None else "encoded_"
    has_assign_op = ":" in layer.text or "=" in layer.text
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in (
            re.finditer(pattern, layer.text)
            if has_assign_op or kind != "assign"
            else ()
        ):
            if len(match[1]) >= min_length:
                yield layer.finding(prefix + kind, *match.span())


def scan_text(text: str, decode_budget: int = DECODED_CHARACTERS) -> list[Finding]:
    """Return a text's secrets sorted by start offset, each with its shortest encoding chain."""
    budget = decode_budget + _BUDGET_PER_CHARACTER * len(text)
    worklist = deque([_Layer(text)])
    seen = set()
    findings = {}
    while worklist:
        layer = worklist.popleft()
        for finding in _match_secret_patterns(layer):
            findings.setdefault(
                (finding.kind.removeprefix("encoded_"), *finding[1:3]), finding
            )
        for child in _unwrap(layer, budget) if budget >= 0 else ():
            if len(child.text) < _MIN_SECRET_LENGTH:
                continue
            source_span = child.finding("undecoded", 0, len(child.text))
            digest = hashlib.blake2b(child.text.encode(errors="surrogatepass")).digest()
            # Deduplicate by content and source span to skip cycles and reordered decoding steps.
            if (key := (digest, source_span.start, source_span.end)) in seen:
                continue
            seen.add(key)
            budget -= len(child.text)
            if budget < 0:
                findings["undecoded", 0, len(text)] = source_span._replace(
                    start=0, end=len(text)
                )
                break
            worklist.append(child)
    return sorted(findings.values(), key=lambda finding: finding.start)


def find_secrets(
    documents: DataFrame, decode_budget: int = DECODED_CHARACTERS
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` in each row's full text, without a shuffle.

    Spans are sorted by start offset and have ``kind``, ``start``, ``end`` and ``encodings``
    (outermost first). The kind is a key of ``PATTERNS``, prefixed with ``encoded_`` if decoding was
    required. Nesting depth is unlimited. To guard against decompression bombs, total decoded output
    per text is capped at ``decode_budget`` characters plus 64 times the text length. A text that
    exceeds the cap gets a full-length ``undecoded`` span, so it is never reported as clean.

    Null or empty text has no spans. Rows with null ids and duplicate rows are scanned as usual;
    empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        return [scan_text(text, decode_budget) for text in texts.to_pylist()]

    schema = "struct<kind: string, start: int, end: int, encodings: array<string>>"
    return documents.select(
        "doc_id", map_text_batches(scan_batch, f"array<{schema}>").alias("spans")
    )


def redact_secrets(
    documents: DataFrame, decode_budget: int = DECODED_CHARACTERS
) -> DataFrame:
    """Replace each span that ``find_secrets`` reports with ``[KIND]``. Null text is preserved."""

    def mask_secrets(texts: pa.Array) -> list[str | None]:
        scanned = ((text, scan_text(text, decode_budget)) for text in texts.to_pylist())
        return [redact(text, spans) if spans else None for text, spans in scanned]

    return documents.withColumn(
        "text", coalesce(map_text_batches(mask_secrets, "string"), "text")
    )
