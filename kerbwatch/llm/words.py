"""Vectorised word splitting and hashing, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kerbwatch.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    expand_runs,
    mix64,
    to_byte_buffer,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split the texts on ASCII whitespace."""
        data, text_offsets = _concat_with_spaces(pc.ascii_lower(texts))
        return cls._runs(data, text_offsets, (data != 32) & ((data < 9) | (data > 13)))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and extract runs of letters and digits in any script."""
        data, text_offsets = _concat_with_spaces(pc.utf8_lower(texts))
        word_mask = (
            (data > 127) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
        )
        # These UTF-8 lead bytes begin Latin-1 symbols, general punctuation and symbols, and emoji.
        for lead_byte, size in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
                False
            )
        return cls._runs(data, text_offsets, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = mix64(
            uint64_windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        long_idx = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_idx] - 1) // 8
        word_idx, block_idx = expand_runs(extra_blocks)
        offsets = 8 * (block_idx + 1)
        blocks = uint64_windows[self.starts[long_idx][word_idx] + offsets]
        blocks &= _PREFIX_BYTE_MASKS[np.minimum(sizes[long_idx][word_idx] - offsets, 8)]
        hashes[long_idx] += np.add.reduceat(
            mix64(blocks + mix64(offsets)), sizes_to_offsets(extra_blocks)[:-1]
        )
        return hashes + sizes.astype(np.uint64) * GOLDEN_RATIO


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise ``hashes``. Return a code per hash and one input position per distinct hash."""
    codes, uniques = pd.factorize(hashes)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return mix64(ngram_hashes * GOLDEN_RATIO + next_word_hashes)


def _concat_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with a space after each so no word spans two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return to_byte_buffer(pc.binary_join_element_wise(texts, empty, space))
