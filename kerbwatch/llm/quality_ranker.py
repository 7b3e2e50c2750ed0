"""Rank documents by quality with a Bradley-Terry model, and keep those above a score quantile.

The probability that one text is preferred to another is modelled as the logistic function of their
score difference. Scores are piecewise linear in language-independent text features. Texts are read
once and never shuffled; only their features are stored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm.arrays import to_byte_buffer, rows_to_list_array, sigmoid
from kerbwatch.llm.frames import apply_text_udf, sanitize_text
from kerbwatch.llm.learning import sample_labels
from kerbwatch.llm.words import Words, extend_ngram_hashes
from kerbwatch.scale.scratch import stage

DEFAULT_CUTOFF = 0.7

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_N_MEASURES = len(_BYTE_CLASSES) + 8
_KNOTS = (0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98)
_SCORE_STEP = 0.01


@dataclass(frozen=True)
class Ranker:
    """A piecewise linear model with one weight per feature and interval between ``knots``."""

    knots: np.ndarray
    weights: np.ndarray

    def ramps(self, features: np.ndarray) -> np.ndarray:
        """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
        widths = np.diff(self.knots, axis=0)
        scaled = (features[:, None, :] - self.knots[:-1]) / np.where(
            widths > 0, widths, np.inf
        )
        return scaled.clip(0, 1).reshape(len(features), widths.size)

    def strength(self, features: Column) -> Column:
        """Compute the Bradley-Terry score. A difference of 1 multiplies the win odds by e."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.ramps(_to_feature_matrix(batch)) @ self.weights)

        return F.arrow_udf(score_batch, "double")(features)


def extract_features(docs: DataFrame) -> DataFrame:
    """Stage ``doc_id`` and the features (``measures``) of the full ``text``; null counts as empty."""
    features = apply_text_udf(_compute_features, "array<float>", sanitize_text())
    return stage(docs.select("doc_id", features.alias("measures")))


def preferences_from_labels(
    labels: DataFrame, max_documents: int = 20_000, pairs_per_document: int = 2
) -> DataFrame:
    """Sample random pairs of a ``better`` ID with ``label`` 1 and a ``worse`` ID with label 0.

    Uses at most ``max_documents`` labelled IDs. Returns no pairs if either class is missing.
    """
    sample = sample_labels(labels, max_documents).toArrow().sort_by("doc_id")
    class_indices = [
        np.flatnonzero(sample["label"].to_numpy() == label) for label in (1, 0)
    ]
    n_pairs = max(pairs_per_document * len(sample), 5000) * all(map(len, class_indices))
    rng = np.random.default_rng(0)
    ids = [
        sample["doc_id"].take(rng.permutation(np.resize(idx, n_pairs)))
        for idx in class_indices
    ]
    return labels.sparkSession.createDataFrame(pa.table(ids, ["better", "worse"]))


def fit(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    l2_penalty: float = 3e-4,
) -> Ranker:
    """Minimise the logistic loss over at most ``max_pairs`` (``better``, ``worse``) ID pairs.

    Pairs with an unknown ID are ignored. If there are no pairs, all documents get the same score.
    """
    shuffled_df = preferences.select("better", "worse").orderBy(
        F.xxhash64("better", "worse")
    )
    pairs = shuffled_df.dropna().limit(max_pairs).toArrow().to_pandas()
    ids_df = features_df.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs.to_numpy())})
    )
    matched_df = (
        features_df.join(F.broadcast(ids_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("measures"))
    )
    known_ids, feature_rows = matched_df.toArrow().sort_by("doc_id").columns
    known_ids = known_ids.to_numpy()
    features = _to_feature_matrix(feature_rows.combine_chunks())
    valid_pairs = pairs[pairs.isin(known_ids).all(axis=1)]
    better, worse = np.searchsorted(known_ids, valid_pairs.to_numpy()).T

    quantiles = (0, *_KNOTS, 1)
    knots = np.quantile(
        features if len(features) else np.zeros((1, _N_MEASURES)), quantiles, axis=0
    )
    ranker = Ranker(knots, np.zeros((len(quantiles) - 1) * _N_MEASURES))
    ramps = ranker.ramps(features)
    weights = ranker.weights
    differences = ramps[better] - ramps[worse]
    ridge = l2_penalty * max(len(better), 1)
    for _ in range(25):
        error_prob = sigmoid(-differences @ weights)
        hessian = differences.T * (error_prob * (1 - error_prob)) @ differences
        hessian += ridge * np.eye(len(weights))
        newton_step = np.linalg.solve(
            hessian, error_prob @ differences - ridge * weights
        )
        weights += newton_step
        if np.abs(newton_step).max() < 1e-4:
            break
    return ranker


def rank(features_df: DataFrame, ranker: Ranker) -> DataFrame:
    """Score each row and stage its ``doc_id`` and Bradley-Terry ``strength``."""
    return stage(
        features_df.select(
            "doc_id", ranker.strength(F.col("measures")).alias("strength")
        )
    )


def fit_reject_fraction(ranked_df: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths that, as a threshold, minimises errors on ``labels``."""
    bins, counts = _histogram(ranked_df)
    labelled_df = ranked_df.join(
        labels.select("doc_id", "label").where("int(label) IN (0, 1)"), "doc_id"
    )
    labelled_bins, net_positives = _histogram(
        labelled_df, F.sum(2 * F.col("label").cast("int") - 1)
    )
    if not len(labelled_bins):
        return 0.0
    errors = np.cumsum(np.append(0, net_positives))
    ties = np.flatnonzero(errors == errors.min())
    edges = np.concatenate(
        [[-np.inf], (labelled_bins[:-1] + labelled_bins[1:]) / 2, [np.inf]]
    )
    return float(counts[bins < edges[ties[len(ties) // 2]]].sum() / counts.sum())


def classify(
    ranked_df: DataFrame, reject_fraction: float, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``: 1 if the score is at least ``cutoff``.

    The score is the probability of being preferred to a fixed baseline, calibrated so that
    ``cutoff`` falls on the ``reject_fraction`` quantile of all strengths. Tied rows get the same
    prediction, so the fraction actually rejected is the closest achievable one.
    """
    bins, counts = _histogram(ranked_df)
    threshold = 0.0
    if len(bins):
        edges = np.concatenate(
            [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
        )
        cdf = np.cumsum(np.append(0, counts)) / counts.sum()
        threshold = _SCORE_STEP * edges[np.abs(cdf - reject_fraction).argmin()]
    baseline = float(threshold - np.log(cutoff / (1 - cutoff)))
    scored_df = ranked_df.withColumn(
        "score", 1 / (1 + F.exp(baseline - F.col("strength")))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def _histogram(ranked_df: DataFrame, weight: Column | None = None) -> np.ndarray:
    """Collect sorted strength bins and their weights. Clipped ramps bound the number of bins."""
    grouped = ranked_df.groupBy(F.floor(F.col("strength") / _SCORE_STEP))
    rows = grouped.agg(F.count("*") if weight is None else weight).collect()
    return np.array(sorted(rows), np.int64).reshape(-1, 2).T


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, _N_MEASURES)


def _compute_features(texts: pa.Array) -> pa.Array:
    """Compute byte class ratios, word count, word length statistics and repetition ratios."""
    data, offsets = to_byte_buffer(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    words = Words.between_spaces(texts)
    text_idx = words.owners
    hashes = words.hashes()
    word_lengths = words.ends - words.starts

    def average_over_words(
        values: np.ndarray, group_idx: np.ndarray = text_idx
    ) -> np.ndarray:
        return np.bincount(group_idx, values, len(texts)) / np.maximum(words.counts, 1)

    def compute_duplicate_ratio(ngrams: np.ndarray, order: int) -> np.ndarray:
        ngram_text_idx = text_idx[: len(ngrams)]
        is_within_text = ngram_text_idx == text_idx[order - 1 :]
        keys = np.sort(
            (ngram_text_idx << 40 | (ngrams >> np.uint64(24)).view(np.int64))[
                is_within_text
            ]
        )
        return average_over_words(keys[1:] == keys[:-1], keys[1:] >> 40)

    trigrams = extend_ngram_hashes(
        extend_ngram_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
    )
    last_bytes = words.data[words.ends - 1]
    columns = [
        *(
            byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        np.log1p(words.counts),
        average_over_words(np.minimum(word_lengths, 40)),
        average_over_words(word_lengths <= 3),
        average_over_words(word_lengths > 20),
        average_over_words((last_bytes - 97 < 26) | (last_bytes > 127)),
        average_over_words(
            (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1]), text_idx[1:]
        ),
        compute_duplicate_ratio(hashes, 1),
        compute_duplicate_ratio(trigrams, 3),
    ]
    return rows_to_list_array(np.column_stack(columns).astype(np.float32))
