"""Shingle sets, b-bit MinHash signatures and multi-index hash keys for near-duplicate detection.

See Li and König, "b-Bit Minwise Hashing" (WWW 2010); Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing" (CVPR 2012); and Sandes, Teodoro and Melo, "Bitmap Filter" (Information Systems, 2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from wardflow.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
    get_run_indices,
    mix64,
)

PARITY_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least `percent` over shingles of `shingle_words` words.

    A signature has `chunks * chunk_symbols` symbols, each the lowest `bits` bits of a MinHash value. By the
    pigeonhole principle, two signatures within Hamming distance `radius` have a chunk with at most
    `chunk_errors` mismatches. One key is generated per chunk and combination of mismatch positions, so such a
    pair is guaranteed to share a key. With the defaults, 4 in a million pairs at exactly 80% similarity fall
    outside the radius, and fewer than 1 in 100 million at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 16
    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if not (
            0 < self.bits <= 16
            and 0 <= self.chunk_errors < self.chunk_symbols
            and 0 < self.percent <= 100
        ):
            raise ValueError(f"{self} cannot be indexed")

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def slots(self) -> np.ndarray:
        """The signature positions that make up each index key."""
        positions = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [chunk * self.chunk_symbols + positions for chunk in range(self.chunks)]
        )

    def shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each lowercased text, concatenated, and the set sizes."""
        hashes, counts = TokenizedTexts(texts, lower=True).windows(self.shingle_words)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return hashes[distinct_indices], np.diff(
            np.searchsorted(distinct_indices, offsets)
        )

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one MinHash signature row per shingle set, with zeros for empty sets."""
        num_symbols = self.chunks * self.chunk_symbols
        multipliers = (
            mix64(np.arange(1, num_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.empty((num_symbols, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(sizes), num_symbols), np.uint16)
        signatures[sizes > 0] = min_hashes.T & ((1 << self.bits) - 1)
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature. A key modulo the number of slots is its slot index."""
        slots = self.slots
        hashes = np.zeros((len(signatures), len(slots)), np.uint64)
        for positions in slots.T:
            hashes += signatures[:, positions]
            hashes *= HASH_MULTIPLIER
        return (hashes >> len(slots).bit_length() + 1).view(np.int64) * len(
            slots
        ) + np.arange(len(slots))

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs within the Hamming radius."""
        return np.count_nonzero(left != right, axis=1) <= self.radius

    def first_shared_slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching slot of each signature pair, so the pair is emitted from only one bucket."""
        return (left == right)[:, self.slots].all(axis=2).argmax(axis=1)

    def reached(
        self, difference_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of sets meets the Jaccard threshold, given its symmetric difference size."""
        return (100 + self.percent) * difference_sizes <= (
            100 - self.percent
        ) * total_sizes


def parities(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a parity bitmap for each set, in which every shingle flips one bit."""
    bit_indices = get_run_indices(sizes) * PARITY_BITS + (
        shingles >> 32 & PARITY_BITS - 1
    ).view(np.int64)
    bits = (
        np.bincount(bit_indices, minlength=len(sizes) * PARITY_BITS).astype(np.uint8)
        & 1
    )
    return np.packbits(bits).view(np.uint64).reshape(len(sizes), -1)


def symmetric_difference_lower_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a guaranteed lower bound on the symmetric difference size of each set pair from its parity bitmaps."""
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
