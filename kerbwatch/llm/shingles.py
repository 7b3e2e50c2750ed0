"""Word shingles, MinHash signatures, and compact sketches for pruning candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from kerbwatch.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    mix64,
    rows_to_binary_array,
    rows_to_list_array,
    to_struct_array,
)
from kerbwatch.llm.words import Words, extend_ngram_hashes

SUMMARY_SCHEMA = "n_shingles long, set_key binary, signature array<long>, sketch binary"

_PARITY_BITS = 1024


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A shorter text yields one shingle of all its words, and a text with no words yields none.
    """
    tokens, counts = words.hashes(), words.counts
    ngrams = [tokens]
    for offset in range(1, width):
        ngrams.append(extend_ngram_hashes(ngrams[-1][:-1], tokens[offset:]))
    sets = []
    for start, count in zip(words.bounds.tolist(), counts.tolist()):
        size = max(min(count, width), 1)
        sorted_hashes = np.sort(ngrams[size - 1][start : start + count - size + 1])
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        sets.append(
            sorted_hashes[np.append(True, ~is_duplicate)]
            if is_duplicate.any()
            else sorted_hashes
        )
    return sets


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Attributes:
        width: Words per shingle.
        threshold: Minimum Jaccard similarity of the shingle sets.
        coordinates: Signature length; must be a multiple of eight.
        miss_rate: Maximum false negative rate for a pair exactly at the threshold.
    """

    width: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.width < 1 or self.coordinates % 8 or not 0 < self.threshold <= 1:
            raise ValueError(f"Unusable settings: {self}")
        if not self.min_collisions:
            raise ValueError("So low a threshold needs more coordinates.")

    @property
    def min_collisions(self) -> int:
        """Minimum number of signature coordinates that must match for a candidate pair."""
        n, p = self.coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Compute a :data:`SUMMARY_SCHEMA` struct for each text.

        The sketch holds one byte per signature coordinate, followed by the parity of the shingle
        count in each of 1024 bins.
        """
        sets = shingle_sets(Words.between_spaces(texts), self.width)
        sizes = np.fromiter(map(len, sets), np.int64)
        shingles = np.concatenate(sets)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(shingles)
        signatures = np.zeros((len(sets), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(
            mix64(np.arange(self.coordinates) + 1) | 1
        ):
            np.multiply(shingles, multiplier, out=permuted)
            signatures[sizes > 0, coordinate] = np.minimum.reduceat(permuted, starts)
        bins = expand_runs(sizes)[0] * _PARITY_BITS + (
            shingles.view(np.int64) & _PARITY_BITS - 1
        )
        parity = (
            np.bincount(bins, minlength=len(sets) * _PARITY_BITS).astype(np.uint8) & 1
        )
        parity = np.packbits(parity).reshape(len(sets), -1)
        return to_struct_array(
            n_shingles=sizes,
            set_key=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=rows_to_list_array(signatures.view(np.int64)),
            sketch=rows_to_binary_array(
                np.hstack([mix64(signatures).astype(np.uint8), parity])
            ),
        )

    def screen(
        self, sketch_xor: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Count each pair's collisions from the XOR of its sketches, returning 0 for pruned pairs.

        Comparing one byte per coordinate can only overcount collisions. The size and parity checks
        have no false negatives: both are lower bounds on the size of the symmetric difference.
        """
        collisions = (sketch_xor[:, : self.coordinates] == 0).sum(axis=1)
        parity_diffs = np.bitwise_count(
            sketch_xor.view(np.uint64)[:, self.coordinates // 8 :]
        )
        min_diff = np.maximum(
            parity_diffs.sum(axis=1, dtype=np.int64), np.abs(left_sizes - right_sizes)
        )
        allowed_diff = (left_sizes + right_sizes) * (1 - self.threshold) / (
            1 + self.threshold
        ) + 1e-3
        return collisions * (
            (collisions >= self.min_collisions) & (min_diff <= allowed_diff)
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check whether each pair's full shingle sets meet the Jaccard similarity threshold."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        is_similar = []
        for left, right in zip(
            shingle_sets(Words.between_spaces(left_texts), self.width),
            shingle_sets(Words.between_spaces(right_texts), self.width),
        ):
            n_common = len(np.intersect1d(left, right, assume_unique=True))
            is_similar.append(
                0
                < denominator * n_common
                >= numerator * (len(left) + len(right) - n_common)
            )
        return pa.array(is_similar, pa.bool_())
