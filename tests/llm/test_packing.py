"""Test that every token is packed exactly once, into a near-minimal number of sequences."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis.strategies import dictionaries, integers
from tokenizers import Tokenizer

from kerbwatch.llm import packing
from kerbwatch.llm.packing_plan import best_fit, plan_packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def assert_contiguous_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(
    dictionaries(integers(1, 60), integers(1, 5) | integers(1, 10**10)), integers(1, 12)
)
def test_plan_packs_every_item_exactly_once(histogram, n_groups):
    packed_counts = Counter()
    for pattern, count in plan_packing(histogram, 60, n_groups).items():
        assert 0 < sum(pattern) <= 60 and count > 0
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert best_fit(Counter(), histogram, 1000).total() == 11_000
    assert plan_packing(histogram, 1000, groups=5, small_share=0.1).total() == 9000


def test_billion_document_plan_is_compact_with_high_utilization():
    rng = Random(1)
    length_counts = Counter(
        int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1 for _ in range(50_000)
    )
    plan = plan_packing(
        {length: 20_000 * n for length, n in length_counts.items()}, 2048
    )
    n_tokens = sum(sum(pattern) * count for pattern, count in plan.items())
    assert len(plan) < 5000 and n_tokens > 0.995 * 2048 * plan.total()


def test_assembled_sequences_contain_all_document_tokens(spark, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(n, n * n) for n in range(40)),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "piece", "length", "offset"
    )

    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, path, capacity=64), capacity=64
    )

    rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous_sequences(rows, 64) == len(sequences)
    tokenizer = Tokenizer.from_file(path)
    tokens_by_doc = defaultdict(list)
    tokenizer.encode_special_tokens = True
    for row in rows:
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        tokens_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(tokens_by_doc.values()) == [[*encoding.ids, 0] for encoding in expected]


def test_packs_duplicate_rows_and_skewed_lengths(any_spark):
    rows = [(None, 0, 7)] * 300 + [(n, 0, n % 20 + 1) for n in range(200)]
    chunks_df = with_conflicting_columns(
        any_spark.createDataFrame(rows, PIECES_SCHEMA), "offset", "_row", "count"
    )
    packed_rows = packing.pack(chunks_df, capacity=20).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    # Of the chunks of length >= 7, 70 are too long to pair up; the other 370 fit two per sequence.
    assert assert_contiguous_sequences(packed_rows, 20) == 70 + 370 / 2


def test_empty_and_invalid_input(spark, tokenizer_dir):
    docs_df = make_documents(spark, [])
    chunks_df = packing.tokenize_and_chunk(docs_df, tokenizer_dir / "byte_bpe_50k.json")
    assert packing.pack(chunks_df).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_chunk(docs_df, tokenizer_dir / "word_bpe_49k.json")
    for length in (None, 0, 2049):
        with pytest.raises(ValueError, match="length"):
            packing.pack(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA))
