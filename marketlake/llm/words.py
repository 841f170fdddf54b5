"""Vectorised word tokenisation and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlake.llm.batches import concat_ranges, utf8_bytes

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudo-random permutation of 64-bit values, using SplitMix64's constants."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return up to the first eight bytes of each span of ``data`` as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """Alphanumeric tokens of a text batch; ``bounds[i:i + 2]`` is the word range of text ``i``.

    ``data`` holds the ASCII-lowercased UTF-8 bytes, and all positions are byte offsets into it.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_starts = utf8_bytes(texts)
        data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        # Exclude the punctuation and symbols in U+0080-00BF and U+2000-2FFF by their lead bytes.
        for lead, size in ((0xC2, 2), (0xE2, 3)):
            in_word.put(
                np.flatnonzero(data == lead)[:, None] + np.arange(size), False, "clip"
            )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(leading_bytes(self.data, self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        blocks = leading_bytes(
            self.data, self.starts[word_ids] + offsets, lengths[word_ids] - offsets
        )
        np.add.at(hashes, word_ids, mix64(mix64(blocks) + offsets.astype(np.uint64)))
        return hashes

    def shingles(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-word shingle starting at each word.

        The last ``size - 1`` shingles of each text run past its end and are invalid.
        """
        hashes = np.concatenate([self.hashes(), np.zeros(size, np.uint64)])
        num_words = len(self.starts)
        shingles = np.zeros(num_words, np.uint64)
        for position in range(size):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles += hashes[position : position + num_words]
        return shingles
