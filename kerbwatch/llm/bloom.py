"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models").

A count is rounded to a level on a logarithmic scale, and its key is inserted once for each level up
to that. To read it back, the levels are probed until one is missing. A level is never too low, and
too high by ``d`` with a probability that falls exponentially with ``d``.
"""

import math
from dataclasses import dataclass

import numpy as np

from kerbwatch.llm.arrays import GOLDEN_RATIO, mix64


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encode counts into Bloom filter bit arrays and decode their estimates.

    Attributes:
        growth: The ratio between the counts of consecutive levels, with a minimum step of 1.
        probes: Bits set per key and level. The false positive rate is one in ``2 ** probes``.
    """

    growth: float = 1.5
    probes: int = 7

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter for ``keys`` as packed bytes, sized so that half of its bits are set."""
        levels = np.searchsorted(self._least_counts(), counts, "right")
        n_bytes = max(64, math.ceil(levels.sum() * self.probes / math.log(2) / 8))
        bits = np.zeros(8 * n_bytes, bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            hashes = _salted_hash(keys, level)
            for _ in range(self.probes):
                bits[_hash_to_index(hashes, np.uint64(len(bits)))] = True
                hashes *= GOLDEN_RATIO
        return np.packbits(bits, bitorder="little")

    def read(
        self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the estimated count of each key from its filter, ``data[start:end]``."""
        return self.estimates()[self.read_levels(data, keys, starts, ends)]

    def read_levels(
        self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`read`, but return each key's level, an index into :meth:`estimates`."""
        min_counts = self._least_counts()
        bit_offsets = 8 * starts
        n_bits = (8 * (ends - starts)).astype(np.uint64)
        levels = np.zeros(len(keys), np.int64)
        active = np.flatnonzero(n_bits)
        for level in range(1, len(min_counts)):
            hashes = _salted_hash(keys[active], level)
            offsets = bit_offsets[active]
            sizes = n_bits[active]
            found = np.uint8(1)
            for _ in range(self.probes):
                bit_idx = offsets + _hash_to_index(hashes, sizes)
                found = found & data[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7)
                hashes *= GOLDEN_RATIO
            active = active[found == 1]
            if not len(active):
                break
            levels[active] = level
        return levels

    def estimates(self) -> np.ndarray:
        """Return the estimated count for each level, starting at level 0."""
        min_counts = self._least_counts()
        return np.concatenate([[0], (min_counts[:-1] + min_counts[1:] - 1) / 2])

    def _least_counts(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(self.growth ** np.arange(math.log(2**63, self.growth) + 1))
        )


def _salted_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys + mix64(np.array([level])))


def _hash_to_index(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each hash to ``[0, size)``, using multiply-shift to avoid division."""
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64)
