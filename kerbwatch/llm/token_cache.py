"""Tokenize each distinct word once per batch, for byte-level BPE with the standard split regex."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from kerbwatch.llm.arrays import to_binary_array, to_byte_buffer

ID_BYTES = 4

_MAX_CACHED_WORDS = 350_000
_MAX_CACHED_WORD_LENGTH = 64


class TokenCache:
    """Encodes texts as little-endian uint32 token IDs, caching the results per word.

    The pre-tokenization regex always starts a new match at the last character of a whitespace run
    and after a run of letters or digits. It has no lookbehind, so splitting a text at these
    boundaries does not change its tokens.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = pa.array(self._look_up(words.dictionary), pa.large_binary())
        ids, id_offsets = to_byte_buffer(ids_by_word.take(words.indices))
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(ids_by_word) if ids is None]
        new_words = [words[i] for i in miss_indices]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        while len(self._known) > _MAX_CACHED_WORDS:
            self._known.popitem()
        for i, word, ids in zip(
            miss_indices, new_words, self._encode_words(new_words), strict=True
        ):
            ids_by_word[i] = ids
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        return ids_by_word


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenization regex is guaranteed to start a match."""
    # Unsigned byte subtraction wraps around, so a range check needs only one comparison.
    is_alphanumeric = ((data | 32) - 97 < 26) | (data - 48 < 10)
    is_control_space = data - 9 < 5
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_visible = (data > 32) & (data != 0xC2) & (data - 0xE1 >= 3)
    is_visible[text_offsets[text_offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (is_control_space | (data == 32))[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_control_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_alphanumeric[:-1] & (~is_alphanumeric & (data < 128))[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
