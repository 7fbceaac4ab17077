"""Byte-level and word-level representations of texts, and rolling hashes over them."""

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.batches import split_at_offsets, flatten_to_bytes

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_STEP = 2**16
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``length`` values. High bits are the best mixed."""
    hashes = np.empty(max(len(values) - length + 1, 0), np.uint64)
    powers = _powers(_HASH_BASE, _STEP + length)
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), _STEP)
    for start in range(0, len(hashes), _STEP):
        chunk = values[start : start + _STEP + length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[1 : len(chunk) + 1], out=prefix_sums[1:])
        out = hashes[start : start + _STEP]
        np.subtract(prefix_sums[length:], prefix_sums[:-length], out=out)
        out *= inverse_powers[: len(out)]
    return hashes


def eight_byte_digits(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Bytes:
    """A batch of texts flattened into one byte sequence; ``offsets`` marks where each text starts."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_to_bytes(texts)
        self.byte_offsets = self.offsets
        self.values = self.data

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in ``data`` for the given unit ranges."""
        return start, end


class Words:
    """A batch of texts flattened into one sequence of words, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_to_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in ``data`` for non-empty word ranges."""
        return self.starts[start], self.ends[end - 1]

    @cached_property
    def values(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in eight-byte chunks."""
        chunks = eight_byte_digits(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.cumsum(tail_counts) - tail_counts
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(tail_starts, tail_counts) + 1
        )
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tails = mix64(tails + offsets.astype(np.uint64) * np.uint64(_HASH_BASE))
        hashes[long_words] += np.add.reduceat(tails, tail_starts)
        return hashes

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs, collision-free within this batch."""
        if not len(self.starts):
            return np.empty(0, np.int32)
        words_and_gaps = split_at_offsets(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return pc.dictionary_encode(words).indices.to_numpy()


Units = Bytes | Words
