"""Test the BPE transducer against tiktoken and check that round trips are lossless."""

from collections.abc import Callable
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis.strategies import binary, lists, text

from kerbwatch.llm import bpe
from kerbwatch.llm.token_cache import TokenCache
from kerbwatch.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    unicode_chars = "".join(
        map(chr, [*range(1, 0x600), *range(0x2000, 0x2070), *range(0x3000, 0x3100)])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_chars,
        " ".join(unicode_chars),
        "a" * 30_000,
        "語" * 9000,
        prose(1, 400_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "ids", "N_TOKENS", "decoded", "a.b"
    )

    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))

    reference_encoder = make_reference_encoder(vocabulary.ranks)
    for row, original in zip(rows, texts, strict=True):
        assert row.ids == reference_encoder(original or "")
        assert (row.n_tokens, row.decoded) == (len(row.ids) / 4, original or "")
        assert row["a.b"] == "other"


def test_empty_input_invalid_ids_and_incomplete_vocabulary(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS)
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    invalid_ids = np.array([65, 9999, 0xE2, 0x82], "<u4").tobytes() + b"\1"
    encoded_df = spark.createDataFrame(
        [(0, None), (1, invalid_ids)], "doc_id long, ids binary"
    )
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode(encoded_df, vocabulary))
    ] == ["", "A��"]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken_with_transition_eviction(seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = MergeTransducer(ranks, max_transitions=50)
    reference_encoder = make_reference_encoder(ranks)
    for size in range(1, 80):
        piece = bytes(rng.choices(b"abc", k=size))
        assert transducer.encode(piece) == reference_encoder(piece.decode())


def test_lookahead_is_bounded(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks)
    state = b""
    max_lookahead = 0
    for byte in "".join(filter(str.isalpha, prose(2, 3000))).encode() + b"a" * 5000:
        _, state = transducer.feed(state, bytes([byte]))
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead < 40


@settings(max_examples=500)
@given(lists(text("as't1 .\n\t\x1cé  ’", max_size=12), max_size=4))
def test_word_splitting_preserves_split_pattern_matches(texts):
    def delimit_matches(data: bytes) -> bytes:
        return "".join(
            f"{m}|" for m in regex.findall(bpe.SPLIT_PATTERN, data.decode())
        ).encode()

    cache = TokenCache(lambda words: list(map(delimit_matches, words)))
    actual = cache.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [delimit_matches(original.encode()) for original in texts]


@given(lists(binary(max_size=4) | text(max_size=3).map(str.encode)))
def test_streaming_decode_matches_one_shot_decode(chunks):
    data = b"".join(chunks)
    decoder = Utf8StreamDecoder()
    decoded = "".join(decoder.feed(bytes([byte])) for byte in data) + decoder.close()
    assert decoded == data.decode(errors="replace")
