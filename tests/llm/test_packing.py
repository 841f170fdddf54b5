"""Test that sequence packing preserves the tokenizer's token IDs exactly."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm import packing
from marketlake.llm.packing import assemble_sequences, pack_documents
from marketlake.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows


def _tokenizer_path(filename: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def _encode_rows(rows, tokenizer_file: str = TOKENIZER_FILE) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(str(_tokenizer_path(tokenizer_file))).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row[0], np.array([*e.ids, 1], "<u4").tobytes())
        for row, e in zip(rows, encodings)
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_each_document_once_without_gaps(spark, chance, name):
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u0301'İΣ7.",
        "'s",
        "<|endoftext|>",
        "<|",
        "é",
        "word",
    ]
    rows = [(n, "".join(chance.choices(fragments, k=n))) for n in range(150)]
    rows += [(200, random_text(chance, 900)), *edge_case_rows()]
    pieces = pack_documents(
        make_documents(spark, rows),
        _tokenizer_path(name),
        sequence_length=100,
        end_id=1,
    )
    position, unpacked = 0, []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 100)
        assert piece.length == min(100 - piece.offset, piece.doc_tokens - piece.start)
        doc_id, token_bytes = unpacked.pop() if piece.start else (piece.doc_id, b"")
        assert (doc_id, len(token_bytes)) == (piece.doc_id, 4 * piece.start)
        unpacked.append((doc_id, token_bytes + piece.ids))
        position += piece.length
    assert Counter(unpacked) == Counter(_encode_rows(rows, name))


@pytest.mark.parametrize("remembered_bytes", [100, 1 << 20])
def test_per_word_encoding_matches_tokenizer(chance, monkeypatch, remembered_bytes):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", remembered_bytes)
    fragments = [
        *"  \n\0.,,'JHSWaz7éİ\u030c\u0331\u030a\u3099",
        "'re",
        "<|endoftext|>",
        "Endoftext|>",
    ]
    rows = [(n, "".join(chance.choices(fragments, k=n % 40))) for n in range(4_000)]
    encoder = packing._Encoder(_tokenizer_path().read_text(encoding="utf-8"))
    for start in range(0, len(rows), 500):
        batch = rows[start : start + 500]
        encoded = encoder.encode(pa.array(text for _, text in batch)).to_pylist()
        assert encoded == [token_bytes[:-4] for _, token_bytes in _encode_rows(batch)]
    assert encoder.encode(pa.array([""])).to_pylist() == [b""]


def test_manifest_records_checksum_for_each_piece(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    encoded_docs = dict(
        _encode_rows(
            collect_sorted_rows(
                read_table(spark, dataset_dir, "documents").select("doc_id", "text")
            )
        )
    )
    pieces = collect_sorted_rows(packed_pieces(spark, dataset_dir))
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )
        assert 4 * doc_tokens == len(encoded_docs[doc_id]) and offset + length <= 2048
    assert 4 * sum(piece[2] for piece in pieces) == sum(map(len, encoded_docs.values()))


@pytest.mark.parametrize(
    ("texts", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, texts, last):
    pieces = pack_documents(
        make_documents(spark, enumerate([""] * texts)), _tokenizer_path(), 8, end_id=1
    )
    full_seq, partial_seq = (
        assemble_sequences(pieces, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in (full_seq, partial_seq)
    ] == [[1] * 8, last]
    assert [boundary.offset for boundary in partial_seq.boundaries] == list(
        range(texts - 8)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), _tokenizer_path(), 2048, end_id=1
    ).isEmpty()
