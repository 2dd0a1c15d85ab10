"""Vectorized NumPy tokenization and hashing for operators that process Arrow batches.

Words are delimited by ASCII whitespace. Words and word n-grams are represented by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this many bytes so the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 512

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is below `limit`."""
    starts = np.unique(lengths_to_offsets(weights)[:-1] // limit, return_index=True)[1]
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def estimate_text_bytes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text plus a fixed per-row overhead."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, encoded texts) pairs of roughly `SLICE_BYTES` each, without splitting any text."""
    return (
        (row_slice, encode_utf8(texts[row_slice]))
        for row_slice in slice_by_weight(estimate_text_bytes(texts), SLICE_BYTES)
    )


def as_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Convert a non-empty column of equal-length binary values to a matrix with one row per value."""
    packed = column.cast(pa.binary(len(column[0].as_py())))
    width = packed.type.byte_width
    data = packed.buffers()[1].slice(packed.offset * width, len(packed) * width)
    return np.frombuffer(data, dtype).reshape(len(packed), -1)


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


class TokenizedTexts:
    """The words of a batch of texts, in order. Text `i` has `counts[i]` words, starting at word `offsets[i]`.

    Word `j` spans `lengths[j]` bytes of `data` from `starts[j]`. `lower` lowercases ASCII A-Z only.
    """

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        is_whitespace = (self.data == 0x20) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = self._block_hashes(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_word_indices] - 1) >> 3
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        byte_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), tail_block_counts
        )
        tail_hashes = self._block_hashes(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, along with the number of bytes remaining in the word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * HASH_MULTIPLIER
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of `width` words, and the n-gram count per text.

        A text with fewer than `width` words yields a single n-gram of all its words, or none if it has no words.
        """
        starts = lengths_to_offsets(self.counts + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.hashes()
        rolling_hashes = padded[: starts[-1]].copy()
        for offset in range(1, width):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return mix64(rolling_hashes[concat_ranges(starts[:-1], counts)]), counts
