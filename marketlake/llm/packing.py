"""Pack documents into fixed-length token sequences by concatenating and chunking.

The first pass tokenizes each partition and assigns partition-local token offsets. Prefix sums over
the partition totals convert these to global offsets in one token stream, which the second pass
splits at every multiple of the sequence length. Tokens are never shuffled, and only the last
sequence can be short.
"""

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from marketlake.llm.batches import text_slices, utf8_bytes, sanitize_text
from marketlake.llm.steps import broadcast_object
from marketlake.operators.frames import literal_rows
from marketlake.workspace import materialize

# Token ids are stored as little-endian unsigned 32-bit integers in binary columns.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 2000
_SLICE_BYTES = 2 << 20
_TOKENIZER_PROBE_TEXT = (
    " One  two's,\tThree.\n\n45 (six.seven,)\x0b\x0c\r\nÉté \u0301x "
)


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Normalize texts to reduce the number of distinct words: ``Word,`` becomes ``word ,``.

    Applies only to ASCII letters, and skips capitals that may be followed by a combining mark.
    """
    data, offsets = utf8_bytes(texts)
    data = data.copy()
    is_initial_capital = (
        (data[:-2] <= ord(" ")) & (data[1:-1] - ord("A") < 26) & (data[2:] < 0xCC)
    )
    data[1:-1] |= is_initial_capital.view(np.uint8) << 5
    punct_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    punct_idx = punct_idx[(data[punct_idx - 1] | 0x20) - ord("a") < 26]
    buffers = (
        offsets + np.searchsorted(punct_idx, offsets),
        np.insert(data, punct_idx, ord(" ")),
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class _Encoder:
    """Encodes texts as binary token ids, caching per word where possible.

    A tokenizer that drops whitespace encodes a word the same way in any context, so each worker
    caches the ids per word. When the cache is full, words not in the current batch are evicted. If
    the tokenizer also ignores case and splits on punctuation, texts are pretokenized to collapse
    word variants. A probe text detects both properties; any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": "string", "ids": "binary"}).empty_table()
        self._drops_spaces, self._ignores_respelling = (
            b"".join(self._encode_words(probe.split()))
            == self._encode_text(_TOKENIZER_PROBE_TEXT)
            for probe in (
                _TOKENIZER_PROBE_TEXT,
                _pretokenize(pa.array([_TOKENIZER_PROBE_TEXT]))[0].as_py(),
            )
        )

    def _encode_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoded.ids, ID_TYPE).tobytes()
            bounds = ID_TYPE.itemsize * np.searchsorted(
                encoded.word_ids, range(len(batch) + 1)
            )
            yield from (
                ids[start:end] for start, end in itertools.pairwise(bounds.tolist())
            )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word and update the cache. ``words`` must be distinct."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        ids = list(
            self._encode_words(cache_misses.to_numpy(zero_copy_only=False).tolist())
        )
        new_entries = pa.table([cache_misses, ids], schema=self._known.schema)
        cache = (
            self._known
            if self._known.nbytes < _REMEMBERED_BYTES
            else cache_hits.combine_chunks()
        )
        self._known = pa.concat_tables([cache, new_entries]) if ids else cache
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._drops_spaces:
            return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        texts = _pretokenize(texts) if self._ignores_respelling else texts
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _tokenize_documents(
    documents: DataFrame, tokenizer_file: str | os.PathLike, end_id: int
) -> DataFrame:
    """Return each document's token ids, partition id and token offset within that partition."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_object(documents.sparkSession, _Encoder(tokenizer_json))
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                rows = batch[chunk]
                ids = pc.binary_join_element_wise(
                    encoder.value.encode(rows["text"]), eos_bytes, b""
                )
                token_counts = (
                    pc.binary_length(ids).to_numpy().astype(np.int64)
                    // ID_TYPE.itemsize
                )
                local_offsets = running_total + np.cumsum(token_counts) - token_counts
                running_total += token_counts.sum()
                columns = [
                    rows["doc_id"],
                    rows["partition"],
                    local_offsets,
                    token_counts,
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "partition", "before", "tokens", "ids"]
                )

    return documents.select(
        col("doc_id").cast("long"),
        spark_partition_id().alias("partition"),
        sanitize_text().alias("text"),
    ).mapInArrow(
        tokenize_partition,
        "doc_id long, partition int, before long, tokens long, ids binary",
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return each partition's global start offset, with one row per task of the first pass."""
    totals = sorted(tokenized.groupBy("partition").agg(F.sum("tokens")).collect())
    offsets = itertools.accumulate((num_tokens for _, num_tokens in totals), initial=0)
    rows = [(partition, offset) for (partition, _), offset in zip(totals, offsets)]
    return literal_rows(
        tokenized.sparkSession, rows, "partition int, partition_offset long"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    sequence_length: int,
    end_id: int,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. Each
    segment has ``doc_id``, ``start`` (in its document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in its sequence) and ``ids``. Documents are packed in input
    partition order. The first pass is materialized, so task retries cannot change that order.

    A null or empty text is encoded as just ``end_id``, and a long one spans as many sequences as
    needed. Every row is packed, including duplicates and null ids. Empty input gives no segments.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be positive, not {sequence_length}")
    tokenized = materialize(_tokenize_documents(documents, tokenizer_file, end_id))
    with_offsets = tokenized.join(broadcast(_partition_offsets(tokenized)), "partition")
    with_offsets = with_offsets.withColumn(
        "first", col("partition_offset") + col("before")
    )
    sequence_ids = sequence(
        expr(f"first div {sequence_length}"),
        expr(f"(first + tokens - 1) div {sequence_length}"),
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest("first", sequence_start)
    start_in_doc = segment_start - col("first")
    length = (
        least(col("first") + col("tokens"), sequence_start + sequence_length)
        - segment_start
    )
    byte_start, byte_count = (
        (n * ID_TYPE.itemsize).cast("int") for n in (start_in_doc, length)
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start_in_doc.alias("start"),
        length.alias("length"),
        col("tokens").alias("doc_tokens"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring("ids", byte_start + 1, byte_count).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate segments into training sequences.

    Each row has ``sequence_id``, the ``tokens`` count, ``ids`` and the segment ``boundaries``. A
    short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    padded = rpad(ids, sequence_length * ID_TYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "tokens",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
