"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm import (
    bpe,
    embedding_dedup,
    language_model,
    minhash_dedup,
    packing,
    pii,
    quality_ranker,
    quality_rules,
    toxicity,
)
from kerbwatch.llm.pii_patterns import PATTERN_KINDS
from kerbwatch.llm.shingles import SimilarityConfig

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_CLASSIFIER_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9) and its near-duplicate cluster."""
    return embedding_dedup.find_near_duplicates(read(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(matches, lambda s: s["kind"] == kind)).cast("long")

    matches = F.filter("spans", lambda span: span["by_pattern"])
    tagger = pii.fit(pii.load_seed_examples(spark))
    return pii.find_spans(read(spark, data_dir, "documents"), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(matches), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return packing_layout(read(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs``, replacing each chunk's token IDs with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and divergence metrics, and its ``kept`` flag."""
    return quality_rules.evaluate_quality(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "nearest_lang",
        "character_distance",
        "word_distance",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard >= 0.8 on four-word shingles)."""
    return minhash_dedup.near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(width=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% held-out labels."""
    scored_df = toxicity.score(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out(_CLASSIFIER_FOLDS), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = _load_training_labels(spark, data_dir, "toxic")
    return toxicity.fit(read(spark, data_dir, "documents"), labels)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.read(_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return bpe.round_trip(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% held-out labels."""
    labels = _load_training_labels(spark, data_dir, "quality")
    features_df = quality_ranker.extract_features(read(spark, data_dir, "documents"))
    ranker = quality_ranker.fit(
        features_df, quality_ranker.preferences_from_labels(labels)
    )
    ranked_df = quality_ranker.rank(features_df, ranker)
    scored_df = quality_ranker.classify(
        ranked_df, quality_ranker.fit_reject_fraction(ranked_df, labels)
    )
    return scored_df.select(
        "doc_id", _is_held_out(_CLASSIFIER_FOLDS), "score", "predicted", "strength"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    scored_df = language_model.score(docs, language_model.train(docs.filter(~held_out)))
    return scored_df.select("doc_id", held_out, *scored_df.columns[1:])


def _is_held_out(n_folds: int) -> Column:
    """Flag rows in the held-out fold. Rows with a null ``doc_id`` are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(_CLASSIFIER_FOLDS))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)
