"""Encode text as byte-level BPE token ids, and decode ids back to text.

Ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. Encoding and decoding are both row-wise and need no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm.arrays import to_byte_buffer, to_struct_array
from kerbwatch.llm.frames import (
    apply_text_udf,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)
from kerbwatch.llm.token_cache import ID_BYTES, TokenCache
from kerbwatch.llm.transducer import MergeTransducer, Utf8StreamDecoder

# Pre-tokenization pattern for byte-level BPE. Splits text into contractions, letters, digits, other
# symbols and whitespace before merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids binary, n_tokens long"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each token to its rank, which is both its id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the ``ids`` and ``n_tokens`` columns.

    Null or empty text produces no ids. Special token strings are treated as ordinary text. Which
    characters count as letters depends on the Unicode version of the ``regex`` package.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_encoder(vocabulary)
    )
    fields = apply_text_udf(
        lambda texts: _to_encoded_struct(get_encoder().encode(texts)),
        _ENCODED_SCHEMA,
        sanitize_text(),
    )
    return with_struct_fields(docs, fields)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` text column.

    Null ids decode to an empty string. Unknown ids and invalid UTF-8 decode to replacement
    characters. Trailing bytes that do not form a complete id are ignored.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, lambda: _build_decoder(vocabulary)
    )
    decoded = apply_text_udf(
        lambda ids: get_decoder()(ids), "string", F.coalesce("ids", F.lit(b""))
    )
    return encoded.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    get_codec = cache_per_worker(
        docs.sparkSession,
        lambda: (_build_encoder(vocabulary), _build_decoder(vocabulary)),
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return _to_encoded_struct(ids, decoded=decoder(ids))

    return with_struct_fields(
        docs,
        apply_text_udf(
            encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string", sanitize_text()
        ),
    )


def _to_encoded_struct(ids: pa.Array, **extra_fields: pa.Array) -> pa.Array:
    return to_struct_array(
        ids=ids, n_tokens=np.diff(to_byte_buffer(ids)[1]) // ID_BYTES, **extra_fields
    )


def _build_encoder(vocabulary: Vocabulary) -> TokenCache:
    transducer = MergeTransducer(vocabulary.ranks)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_word(word: bytes) -> bytes:
        return b"".join(
            [transducer.encode(piece.encode()) for piece in pretokenize(word.decode())]
        )

    return TokenCache(lambda words: list(map(encode_word, words)))


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(i, _REPLACEMENT) for i in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_row(row: bytes) -> str:
        ids = np.minimum(np.frombuffer(row, "<u4", len(row) // ID_BYTES), unknown_id)
        chunks = (
            ids[i : i + _IDS_PER_CHUNK] for i in range(0, len(ids), _IDS_PER_CHUNK)
        )
        stream = Utf8StreamDecoder()
        parts = [
            stream.feed(to_byte_buffer(tokens.take(chunk))[0].tobytes())
            for chunk in chunks
        ]
        return "".join(parts) + stream.close()

    return lambda rows: pa.array(map(decode_row, rows.to_pylist()), pa.string())
