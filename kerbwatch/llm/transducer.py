"""Byte-pair encoding (BPE) as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is the BPE of its bytes if and only if every adjacent pair, encoded on its own,
yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization").
This defines a nondeterministic transducer: traverse the vocabulary trie, pick a candidate token
boundary, and accept it if the token may follow the previous one. It is determinised by tracking
all candidates at once and emitting their common prefix. The pending bytes identify the active
candidates, so they serve as the state. The maximum state size depends on the vocabulary, not on
the input text.
"""

import struct
from collections.abc import Mapping
from itertools import pairwise

_SINGLE_BYTES = [bytes([value]) for value in range(256)]


class MergeTransducer:
    """Converts bytes to token ids, computing and caching transitions on first use.

    As in a lazy DFA regex engine, the cache is cleared when it would exceed ``max_transitions``
    entries. This bounds memory usage without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 400_000):
        self._ranks = ranks
        self._ids = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self._tokens = {token: token for token in ranks}
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._max_transitions = max_transitions
        self._transitions: dict[bytes, tuple[bytes, bytes]] = {}
        self._paths: dict[bytes, tuple[bytes, ...]] = {b"": ()}
        self._allowed: dict[tuple[bytes, ...], bool] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern as little-endian 32-bit token ids."""
        if piece in self._ids:
            return self._ids[piece]
        emitted, state = self.feed(b"", piece)
        return emitted + self.flush(state)

    def feed(self, state: bytes, data: bytes) -> tuple[bytes, bytes]:
        """Consume ``data`` starting from ``state``. Return the finalised ids and the new state."""
        transitions, output = self._transitions, []
        for byte in data:
            pending = state + _SINGLE_BYTES[byte]
            emitted, state = transitions.get(pending) or self._determinise(pending)
            output.append(emitted)
        return b"".join(output), state

    def flush(self, state: bytes) -> bytes:
        """Return the remaining token ids when the input ends in ``state``."""
        return b"".join(map(self._ids.__getitem__, self._path(state)))

    def _determinise(self, pending: bytes) -> tuple[bytes, bytes]:
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._paths, self._allowed = {b"": ()}, {}
        common_prefix = self._path(pending)
        for start in range(len(pending)):
            if pending[start:] in self._unfinished:
                candidate = self._path(pending[:start])
                while common_prefix != candidate[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
                if not common_prefix:
                    break
        emitted = b"".join(map(self._ids.__getitem__, common_prefix))
        transition = self._transitions[pending] = (
            emitted,
            pending[sum(map(len, common_prefix)) :],
        )
        return transition

    def _path(self, data: bytes) -> tuple[bytes, ...]:
        """Return the unique valid token sequence that covers exactly ``data``."""
        paths, prefix_len = self._paths, len(data)
        while data[:prefix_len] not in paths:
            prefix_len -= 1
        for end in range(prefix_len + 1, len(data) + 1):
            for start in range(end):
                if token := self._tokens.get(data[start:end]):
                    path = (*paths[data[:start]], token)
                    if self._is_allowed(path[-2:]):
                        paths[data[:end]] = path
                        break
        return paths[data]

    def _is_allowed(self, tokens: tuple[bytes, ...]) -> bool:
        allowed = self._allowed.get(tokens)
        if allowed is None:
            allowed = self._allowed[tokens] = self._merged(b"".join(tokens)) == tokens
        return allowed

    def _merged(self, data: bytes) -> tuple[bytes, ...]:
        """Apply BPE merges directly, lowest rank first, taking the leftmost pair on ties."""
        get_rank, no_merge = self._ranks.get, float("inf")
        parts = [_SINGLE_BYTES[byte] for byte in data]
        ranks = [get_rank(left + right, no_merge) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=no_merge)) != no_merge:
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return tuple(parts)


class Utf8StreamDecoder:
    """Incrementally decodes UTF-8, handling characters that are split across chunks.

    The state is the incomplete character and its number of missing continuation bytes.
    Invalid UTF-8 bytes become replacement characters, regardless of chunk boundaries.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode ``chunk``, buffering any incomplete trailing character."""
        data = self._unfinished + chunk
        buffered = missing = 0
        # UTF-8 is self-synchronising, so the last three bytes determine the state.
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                buffered = 1
                missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and missing > 1:
                buffered, missing = buffered + 1, missing - 1
            else:
                buffered = missing = 0
        complete_len = len(data) - buffered
        self._unfinished = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, decoding any incomplete sequence as replacement characters."""
        remainder, self._unfinished = self._unfinished, b""
        return remainder.decode(errors="replace")
