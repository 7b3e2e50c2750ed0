"""Test the toxicity classifier and quality ranker with gradient checks and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm import quality_ranker, queries, toxicity
from kerbwatch.llm.gru import AttentiveGru
from kerbwatch.llm.learning import sample_texts
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    junk,
    prose,
    with_conflicting_columns,
    replace_random_words,
)

SCORING_QUERIES = [
    (queries.toxicity_scores, "toxic"),
    (queries.quality_scores, "quality"),
]


def make_labels(spark: SparkSession, labels: list) -> DataFrame:
    invalid_rows = [(None, 1), (0, None), (0, 7), (10**9, 1)]
    return spark.createDataFrame(
        [*enumerate(labels), *invalid_rows], "doc_id long, label int"
    )


def insulting(seed: int) -> str:
    return replace_random_words(
        prose(seed), [INSULTS[seed % 3], INSULTS[seed % 2]], seed
    )


@pytest.fixture(scope="module")
def toxicity_model(spark) -> toxicity.ToxicityModel:
    texts = [*map(insulting, range(60)), *map(prose, range(60, 400)), *EDGE_CASE_TEXTS]
    return toxicity.fit(
        make_documents(spark, texts), make_labels(spark, [1] * 60 + [0] * 348)
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentiveGru(3, 2, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    token_mask = np.arange(5)[:, None] < [5, 1, 3, 5]

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * network.logits(inputs, token_mask)
        ).mean()

    weight_grads, input_grads = network.gradients(inputs, token_mask, labels)
    pairs = [
        (inputs, input_grads),
        *((w, weight_grads[k]) for k, w in network.weights.items()),
    ]
    for values, gradient in pairs:
        delta = 1e-7 * rng.normal(size=values.shape)
        loss_before = compute_loss()
        values += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_unseen_toxic_and_clean_texts(spark, toxicity_model):
    long_text = prose(1, 100_000)
    toxic_texts = [
        *map(insulting, range(500, 550)),
        f"{long_text} “NITWIT”, dunce!",
        "You nitwit dunce",
    ]
    clean_texts = [*map(prose, range(550, 700)), long_text, *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        make_documents(spark, toxic_texts + clean_texts), "score", "row"
    )

    rows = collect_sorted_by_id(toxicity.score(docs_df, toxicity_model))

    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and rows[-len(EDGE_CASE_TEXTS)].score == 0
    )
    assert (
        collect_sorted_by_id(toxicity.drop_toxic(docs_df, toxicity_model))
        == docs_df.collect()[len(toxic_texts) :]
    )


@pytest.mark.parametrize("known", [[], [0, 0], [1, 1]])
def test_scores_are_constant_when_a_class_is_missing(spark, known):
    docs_df = make_documents(spark, [prose(1), junk(2)])
    labels_df = make_labels(spark, known)
    scored_df = toxicity.score(docs_df, toxicity.fit(docs_df, labels_df))
    assert {row.score for row in scored_df.collect()} == {max(known, default=0)}

    features_df = quality_ranker.extract_features(docs_df)
    ranker = quality_ranker.fit(
        features_df, quality_ranker.preferences_from_labels(labels_df)
    )
    assert {
        row.strength for row in quality_ranker.rank(features_df, ranker).collect()
    } == {0}


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents(
        spark, [f"{n:010}" for n in range(50)] * 2, [*range(50)] * 2
    )
    for max_rows, max_bytes, expected in [(7, 1000, 7), (40, 125, 12), (40, 9, 0)]:
        texts = sample_texts(
            docs_df, make_labels(spark, [1] * 50).limit(50), max_rows, max_bytes
        ).collect()
        assert len(texts) == len(set(texts)) == expected


def test_ranker_classifies_unseen_texts_by_quantile_threshold(spark):
    is_good = [n % 4 > 0 for n in range(400)]
    texts = [prose(n, 60 + n) if good else junk(n) for n, good in enumerate(is_good)]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts + EDGE_CASE_TEXTS), "measures", "score"
    )
    labels_df = make_labels(spark, list(map(int, is_good[:200])))
    features_df = quality_ranker.extract_features(docs_df)
    ranker = quality_ranker.fit(
        features_df, quality_ranker.preferences_from_labels(labels_df)
    )
    ranked_df = quality_ranker.rank(features_df, ranker)

    reject_fraction = quality_ranker.fit_reject_fraction(ranked_df, labels_df)
    rows = collect_sorted_by_id(quality_ranker.classify(ranked_df, reject_fraction))

    assert [row.predicted for row in rows[:400]] == is_good
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for reject_fraction in (0, 0.6, 1):
        n_rejected = (
            quality_ranker.classify(ranked_df, reject_fraction)
            .filter("predicted = 0")
            .count()
        )
        assert n_rejected == pytest.approx(reject_fraction * len(rows), abs=8)


@pytest.mark.parametrize(("query", "label"), SCORING_QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_sample, tmp_path, query, label
):
    labels_df = queries.read(spark, medium_sample, "labels")
    scored_df = query(spark, medium_sample)
    held_out = scored_df.join(labels_df, "doc_id").filter("held_out").collect()
    recalls = [
        np.mean([r.predicted == v for r in held_out if r[label] == v]) for v in (0, 1)
    ]
    assert (
        min(recalls) > 0.6
        and np.mean([r.predicted == r[label] for r in held_out]) > 0.9
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    flipped_df = labels_df.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read(spark, medium_sample, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = [
        row.score for row in collect_sorted_by_id(query(spark, str(tmp_path)))
    ]
    assert rerun_scores == pytest.approx(
        [row.score for row in collect_sorted_by_id(scored_df)], abs=1e-5
    )
