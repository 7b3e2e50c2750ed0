"""Test Bloom filter language model scores against a model with exact n-gram counts."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbwatch.llm import language_model
from kerbwatch.llm.bloom import LogFrequencyCode
from kerbwatch.scale.scratch import LARGE_ROW_WRITE_OPTIONS, stage
from tests.llm.brute_force import words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
)

REPEATED_TEXT = "row row row your boat gently down the stream"
TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(60)), *[REPEATED_TEXT] * 40]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1),
    prose(99, 5000),
    REPEATED_TEXT,
    " ".join(reversed(REPEATED_TEXT.split())),
]
WEIGHT = 50


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [None, *words(text), None]
    return [
        [tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def compute_exact_scores(order: int) -> list[tuple]:
    counts = Counter(
        g for text in TRAINING_TEXTS for grams in ngrams(text, order) for g in grams
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    rows = []
    for text in SCORING_TEXTS:
        token_ngrams, unigram_score, score = ngrams(text, order), 0.0, 0.0
        for unigram, *higher_order_grams in token_ngrams:
            prob = (counts[unigram] + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
            unigram_score += math.log10(prob)
            for gram in higher_order_grams:
                prob = (counts[gram] + WEIGHT * prob) / (counts[gram[:-1]] + WEIGHT)
            score += math.log10(prob)
        n_known = sum(counts[grams[0]] > 0 for grams in token_ngrams)
        rows.append(
            (len(token_ngrams), n_known, sum(unigram_counts), unigram_score, score)
        )
    return rows


def scores(spark, **train_options) -> list:
    model = language_model.train(
        make_documents(spark, TRAINING_TEXTS), prior_weight=WEIGHT, **train_options
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, SCORING_TEXTS), "score", "batch"
    )
    return collect_sorted_by_id(language_model.score(docs_df, model))


@pytest.mark.parametrize("order", [1, 3])
def test_high_precision_filter_matches_exact_model(spark, order):
    rows = scores(spark, order=order, code=LogFrequencyCode(growth=1.01, probes=24))
    for row, expected in zip(rows, compute_exact_scores(order), strict=True):
        assert row[1:5] == pytest.approx(expected[:4], rel=1e-12)
        assert row.score == pytest.approx(expected[4], rel=2e-3)


def test_default_filter_scores_are_within_tolerance_and_independent_of_broadcast(
    spark, cramped_spark
):
    rows = scores(spark)
    for row, expected in zip(rows, compute_exact_scores(2), strict=True):
        # Quantization changes a count by at most 25%.
        assert row.score == pytest.approx(
            expected[4], abs=row.n_tokens * math.log10(1.25)
        )
    assert rows[-2].score > rows[-1].score + 5
    assert scores(cramped_spark) == rows


def test_large_model_is_not_broadcast(spark, monkeypatch):
    model = language_model.train(make_documents(spark, TRAINING_TEXTS))
    docs_df = make_documents(spark, SCORING_TEXTS)
    expected = collect_sorted_by_id(language_model.score(docs_df, model))
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda _: pytest.fail("copied")
    )
    assert (
        collect_sorted_by_id(
            language_model.score(docs_df, replace(model, n_bytes=50 << 20))
        )
        == expected
    )


def test_reading_large_row_group_retains_no_off_heap_copy(cramped_spark, tmp_path):
    def get_direct_memory_bytes() -> int:
        pool = getattr(cramped_spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$")
        return getattr(pool, "MODULE$").getMetricValue(None)

    ids = range(1000)
    path = str(tmp_path / "padded.parquet")
    padded_table = pa.table(
        {"doc_id": ids, "text": [f"word {n}".ljust(96_000) for n in ids]}
    )
    pq.write_table(
        padded_table, path, compression="none", use_dictionary=False, write_batch_size=8
    )
    docs_df = cramped_spark.read.parquet(path)
    baseline_bytes = get_direct_memory_bytes()
    scored_df = language_model.score(docs_df, language_model.train(docs_df))
    assert [row.n_known for row in scored_df.collect()] == [3] * len(ids)
    assert get_direct_memory_bytes() - baseline_bytes < padded_table.nbytes * 0.75


def test_large_rows_are_staged_in_small_row_groups(spark):
    noise_expr = "array_join(transform(sequence(1, 30000), n -> sha2(concat(id, ' ', n), 256)), '')"
    (file,) = stage(
        spark.range(0, 12, 1, 1).selectExpr(f"{noise_expr} text"),
        LARGE_ROW_WRITE_OPTIONS,
    ).inputFiles()
    metadata = pq.read_metadata(file.removeprefix("file://"))
    assert (
        max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)) <= 3
    )


def test_filter_never_underestimates_quantized_counts_and_has_few_false_positives():
    rng = np.random.default_rng(1)
    codec = LogFrequencyCode()
    keys = rng.integers(2**63, size=40_000).astype(np.uint64)
    counts = rng.zipf(1.6, 20_000)
    data = codec.write(keys[:20_000], counts)
    estimates = codec.read(
        data, keys, np.zeros(len(keys), int), np.full(len(keys), len(data))
    )
    ratios = estimates[:20_000] / counts
    assert ratios.min() > 0.8 and np.mean(ratios > 1.25) < 0.012
    assert np.mean(estimates[20_000:] > 0) < 0.012


def test_empty_input_and_null_ids(any_spark):
    empty_df = make_documents(any_spark, [])
    model = language_model.train(empty_df)
    assert language_model.score(empty_df, model).isEmpty()
    scored_df = language_model.score(
        make_documents(any_spark, ["a b"] * 2, [None] * 2), model
    )
    assert scored_df.collect() == [(None, 3, 0, 0, 0, 0)] * 2
