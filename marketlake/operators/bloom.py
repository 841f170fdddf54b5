"""A distributed Bloom filter, stored as a DataFrame so that it need not fit on one machine.

Each key sets a few bits of one 64-bit word. A key whose bits are not all set was definitely never
added; the false positive rate is about 1 in 500.
"""

import functools
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from marketlake.operators.joins import skew_join

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7
# 8 MB of bits. Even with ten million keys, the false positive rate is only about 10%.
_MAX_BROADCAST_WORDS = 1_000_000


def _position(key: str, size: int) -> dict[str, Column]:
    """Return the key's ``word`` index and bit ``mask``; six hash bits select each mask bit."""
    bit_hash = xxhash64(key, lit("bits"))
    bits = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index in range(_BITS_PER_KEY)
    )
    mask = functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return {"word": pmod(xxhash64(key), lit(size)), "mask": mask}


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words; ``words`` stores those with any ``bits`` set."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, max_size: int = sys.maxsize
    ) -> "BloomFilter":
        """Build a filter of the non-null keys, sized by row count up to ``max_size`` words."""
        size = min(rows.count() // _KEYS_PER_WORD + 64, max_size)
        hashed = rows.where(col(key).isNotNull()).withColumns(_position(key, size))
        words = hashed.groupBy("word").agg(bit_or("mask").alias("bits"))
        return cls(words.sortWithinPartitions("word"), size)

    def certainly_absent(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is non-null and definitely not in the filter."""
        hashed = rows.where(col(key).isNotNull()).withColumns(_position(key, self.size))
        probed = skew_join(hashed, self.words, "word", "left")
        all_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        return probed.where(~all_set).select(*rows.columns)


def flag_candidates(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the key may be in ``lookup``, false if not, null for a null key.

    Broadcasts a Bloom filter to avoid shuffling ``rows``. Its size is capped, and exceeding its
    capacity only increases the false positive rate.
    """
    bloom = BloomFilter.of(lookup, key, _MAX_BROADCAST_WORDS)
    word, mask = _position(key, bloom.size).values()
    words = broadcast(bloom.words.toDF("_word", "_bits"))
    probed = rows.join(words, word == col("_word"), "left").withColumn("_mask", mask)
    all_set = col("_bits").bitwiseAND(col("_mask")).eqNullSafe(col("_mask"))
    return probed.select(
        *rows.columns, when(col(key).isNotNull(), all_set).alias(flag_col)
    )
