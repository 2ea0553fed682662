"""Tokenisation, hashing and ragged arrays for batches of text, without a Python object per word.

A ragged array is a flat array plus offsets (`bounds`): row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array, returning zero for empty rows."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def row_counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each row. Faster than `row_sums` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`; an oversized item gets its own."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow string array."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, offsets, pa.py_buffer(data)
    )


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to flat bytes and row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """Byte offsets of the words in a batch of texts. `bounds` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.of_bytes(*to_ragged_bytes(texts))

    @classmethod
    def of_bytes(cls, data: np.ndarray, text_bounds: np.ndarray) -> "Words":
        """Split a ragged byte array on ASCII whitespace."""
        in_word = ~is_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        return string_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word that is stable across batches."""
        lengths = self.ends - self.starts
        blocks = uint64_windows(self.data, "<")
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
