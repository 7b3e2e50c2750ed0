"""Score text toxicity with a recurrent network applied to overlapping sliding windows.

A text's score is the maximum over its windows, so an insult at the end of a long text counts as
much as one in a short text. Labels are per text, so training alternates between selecting each
text's highest-scoring window and training on those windows. The model is fitted on a bounded
sample and broadcast, and scoring needs no shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    find_sorted_indices,
    sigmoid,
)
from kerbwatch.llm.frames import (
    apply_text_udf,
    cache_per_worker,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from kerbwatch.llm.gru import AttentiveGru
from kerbwatch.llm.learning import Adam, sample_texts
from kerbwatch.llm.shingles import shingle_sets
from kerbwatch.llm.words import Words, distinct
from kerbwatch.scale.scratch import scratch_scope

DEFAULT_THRESHOLD = 0.3

_WINDOW, _STRIDE = 32, 24
_WINDOWS_PER_BATCH = 1024
_HIDDEN_UNITS = 8
_EMBEDDING_DIM = 4
_BUCKET_BITS = 16
_EVIDENCE_DIM = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_documents`` and ``max_bytes`` cap the sample and thus model size."""

    max_documents: int = 10_000
    max_bytes: int = 32 << 20
    passes: int = 2
    steps_per_pass: int = 120
    batch_size: int = 128
    seed: int = 0


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Unless both classes occur among texts with words, the model gives all such texts a constant
    score. Training runs on a bounded sample in an executor task, so only the weights are collected
    to the driver.
    """

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            sample = pa.concat_batches(batch_list)
            fitted = ToxicityModel(sample["text"], sample["label"].to_numpy(), config)
            state = vars(fitted) | {"network": fitted.network.weights}
            yield pa.record_batch({"state": [pickle.dumps(state)]})

    model = ToxicityModel(pa.array([], pa.string()), np.empty(0, np.int64))
    with scratch_scope(docs.sparkSession):
        sample_df = sample_texts(docs, labels, config.max_documents, config.max_bytes)
        for row in sample_df.mapInArrow(fit_sample, "state binary").collect():
            fitted_state = pickle.loads(row.state)
            model.network.weights = fitted_state.pop("network")
            vars(model).update(fitted_state)
    return model


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted`` (1 if >= ``threshold``).

    A text that is null or has no words scores 0.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    score_col = apply_text_udf(
        lambda texts: pa.array(get_model().scores(texts)), "double", sanitize_text()
    )
    predicted = (score_col >= threshold).cast("int")
    return with_struct_fields(
        docs, F.struct(score_col.alias("score"), predicted.alias("predicted"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return score(wrapped_df, model, threshold).filter("predicted = 0").select("row.*")


class ToxicityModel:
    """GRU toxicity classifier with three inputs per word.

    The inputs are the word embedding, the mean embedding of its character trigrams, and evidence
    features derived from the word's document frequency in toxic and clean training texts.
    """

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ):
        rng = np.random.default_rng(config.seed)
        self.network = AttentiveGru(
            2 * _EMBEDDING_DIM + _EVIDENCE_DIM, _HIDDEN_UNITS, rng
        )
        self.by_word, self.by_trigram = np.zeros(
            (2, 1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32
        )
        unique_indices = _deduplicate_texts(texts)
        texts, labels = texts.take(unique_indices), labels[unique_indices]
        self.constant = (
            None if 0 < labels.sum() < len(labels) else float(labels.max(initial=0))
        )
        if self.constant is None:
            chunks = [
                (_TokenizedWindows(texts[rows]), labels[rows])
                for rows in text_slices(texts)
            ]
            self._count_words(chunks)
            self._train(chunks, config, rng)

    def scores(self, texts: pa.Array) -> np.ndarray:
        tokenized = _TokenizedWindows(texts)
        scores = np.zeros(len(texts))
        if self.constant is not None:
            scores[tokenized.owners] = self.constant
        elif len(tokenized.owners):
            inputs = np.hstack(
                [self._embed(tokenized), self._evidence(self._counts(tokenized))]
            )
            logits = self._logits(inputs, tokenized.windows)
            np.maximum.at(scores, tokenized.owners, sigmoid(logits.astype(float)))
        return scores

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        padded = np.vstack([inputs, np.zeros_like(inputs[:1])])
        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
        return np.concatenate(
            [self.network.logits(padded.take(b.T, 0), b.T >= 0) for b in batches]
        )

    def _embed(self, words: _TokenizedWindows | _TrainingInputs) -> np.ndarray:
        n_trigrams = np.diff(words.trigram_bounds)[:, None].astype(np.float32)
        sums = np.add.reduceat(
            self.by_trigram.take(words.trigrams, 0), words.trigram_bounds[:-1]
        )
        return np.hstack([self.by_word.take(words.buckets, 0), sums / n_trigrams])

    def _counts(self, tokenized: _TokenizedWindows) -> np.ndarray:
        return self.text_counts[find_sorted_indices(self.vocabulary, tokenized.hashes)]

    def _evidence(self, counts: np.ndarray) -> np.ndarray:
        """Compute each word's smoothed toxic rate above the prior and its toxic-only confidence."""
        n_clean, n_toxic = np.maximum(counts, 0).T
        prior = self.toxic_share
        toxic_rate = (n_toxic + 10 * prior) / (n_toxic + n_clean + 10)
        log_likelihood_ratio = n_toxic * np.log(0.95 / prior) + n_clean * np.log(
            0.05 / (1 - prior)
        )
        confidence = sigmoid(
            log_likelihood_ratio - np.log(len(self.vocabulary) + 1) + 2
        )
        return 3 * np.column_stack(
            [np.maximum(toxic_rate - prior, 0), confidence]
        ).astype(np.float32)

    def _count_words(self, chunks: list[tuple[_TokenizedWindows, np.ndarray]]) -> None:
        hashes = np.concatenate([tokenized.hashes for tokenized, _ in chunks])
        partial_counts = np.concatenate(
            [tokenized.texts_by_label(labels) for tokenized, labels in chunks]
        )
        unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
        counts = np.column_stack(
            [np.bincount(word_ids, column) for column in partial_counts.T]
        )
        is_repeated = counts.sum(axis=1) > 1
        self.vocabulary = unique_hashes[is_repeated]
        self.text_counts = np.vstack([counts[is_repeated], [0, 0]]).astype(np.float32)
        self.toxic_share = min(counts[:, 1].sum() / counts.sum(), 0.8)

    def _train(
        self,
        chunks: list[tuple[_TokenizedWindows, np.ndarray]],
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        labels = np.concatenate([chunk_labels for _, chunk_labels in chunks]).astype(
            np.float32
        )
        self.network.weights["offset"] += np.log(labels.mean() / (1 - labels.mean()))
        optimizer = Adam(self.network.weights, rate=0.02)
        for pass_idx in range(config.passes):
            train_set = _TrainingInputs.joined(
                [self._worst_windows(*chunk, bool(pass_idx)) for chunk in chunks]
            )
            for _ in range(config.steps_per_pass):
                batch_indices = rng.integers(len(labels), size=config.batch_size)
                self._learn(
                    train_set.of_windows(batch_indices),
                    labels[batch_indices],
                    optimizer,
                )
            optimizer.rate /= 3

    def _worst_windows(
        self, tokenized: _TokenizedWindows, labels: np.ndarray, use_network: bool
    ) -> _TrainingInputs:
        """Select each text's highest-scoring window.

        Evidence excludes the text's own label (leave-one-out) to match inference on unseen text.
        """
        counts = self._counts(tokenized)
        n_words = len(tokenized.hashes)
        evidence = np.vstack(
            [self._evidence(counts - one_hot) for one_hot in np.eye(2)]
        )
        label_offsets = n_words * labels[tokenized.owners, None]
        windows = np.where(tokenized.windows < 0, -1, tokenized.windows + label_offsets)
        if use_network:
            inputs = np.hstack([np.tile(self._embed(tokenized), (2, 1)), evidence])
            window_scores = self._logits(inputs, windows)
        else:
            window_scores = np.append(evidence.sum(axis=1) ** 4, 0)[windows].sum(axis=1)
        order = np.lexsort([-window_scores, tokenized.owners])
        top_windows = windows[
            order[np.searchsorted(tokenized.owners, np.arange(len(labels)))]
        ].ravel()
        word_ids = top_windows % n_words
        trigram_runs = _runs(tokenized.trigrams, tokenized.trigram_bounds, word_ids)
        return _TrainingInputs(
            top_windows >= 0,
            evidence[top_windows],
            tokenized.buckets[word_ids],
            *trigram_runs,
        )

    def _learn(
        self, batch: _TrainingInputs, labels: np.ndarray, optimizer: Adam
    ) -> None:
        inputs = (
            np.hstack([self._embed(batch), batch.evidence]) * batch.is_word[:, None]
        )
        time_major_inputs = (
            inputs.reshape(len(labels), _WINDOW, -1).transpose(1, 0, 2).copy()
        )
        is_word = batch.is_word.reshape(-1, _WINDOW).T
        weight_grads, input_grads = self.network.gradients(
            time_major_inputs, is_word, labels
        )
        optimizer.step(weight_grads)
        # Use plain SGD for embeddings, so only those with consistent gradients change much.
        input_grads = (
            input_grads.transpose(1, 0, 2).reshape(inputs.shape)
            * batch.is_word[:, None]
        )
        n_trigrams = np.diff(batch.trigram_bounds)
        for i in range(_EMBEDDING_DIM):
            trigram_grads = np.repeat(
                input_grads[:, _EMBEDDING_DIM + i] / n_trigrams, n_trigrams
            ).astype(np.float32)
            np.subtract.at(self.by_word[:, i], batch.buckets, input_grads[:, i])
            np.subtract.at(self.by_trigram[:, i], batch.trigrams, trigram_grads)


class _TokenizedWindows:
    """Texts as sliding windows of word IDs (-1 for padding), with each word's hashed trigrams."""

    def __init__(self, texts: pa.Array):
        words = Words.of_letters(texts)
        hashes = words.hashes()
        word_ids, unique_indices = distinct(hashes)
        self.hashes = hashes[unique_indices]
        self.buckets = (self.hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint16)

        # Build one trigram centered on each byte of a word, zero-padded at the word boundaries.
        self.trigram_bounds = offsets = sizes_to_offsets(
            (words.ends - words.starts)[unique_indices]
        )
        word_idx, byte_idx = expand_runs(np.diff(offsets))
        center_bytes = words.data[
            words.starts[unique_indices][word_idx] + byte_idx
        ].astype(np.uint32)
        prev_bytes = np.roll(center_bytes, 1)
        next_bytes = np.roll(center_bytes, -1)
        prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
        trigram_hashes = (
            prev_bytes << 16 | center_bytes << 8 | next_bytes
        ) * np.uint32(0x9E3779B1)
        self.trigrams = (trigram_hashes >> 32 - _BUCKET_BITS).astype(np.uint16)

        # Align each text's last window to end on its last word.
        last_start = np.maximum(words.counts - _WINDOW, 0)
        self.owners, window_idx = expand_runs(
            (words.counts > 0) * (1 - (-last_start // _STRIDE))
        )
        starts = words.bounds[self.owners] + np.minimum(
            window_idx * _STRIDE, last_start[self.owners]
        )
        positions = starts[:, None] + np.arange(_WINDOW)
        positions[positions >= words.bounds[self.owners + 1, None]] = -1
        self.windows = np.append(word_ids, -1).astype(np.int32)[positions]

    def texts_by_label(self, labels: np.ndarray) -> np.ndarray:
        """Count the clean and toxic texts that contain each distinct word."""
        n_words = len(self.hashes)
        pairs = np.sort(
            (self.owners[:, None] * n_words + self.windows)[self.windows >= 0]
        )
        text_ids, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_words)
        return np.bincount(
            2 * word_ids + labels[text_ids], minlength=2 * n_words
        ).reshape(-1, 2)


@dataclass(frozen=True)
class _TrainingInputs:
    """Per-word input features of training windows, flattened across windows."""

    is_word: np.ndarray
    evidence: np.ndarray
    buckets: np.ndarray
    trigrams: np.ndarray
    n_trigrams: np.ndarray

    @classmethod
    def joined(cls, chunks: list[_TrainingInputs]) -> _TrainingInputs:
        return cls(
            *map(np.concatenate, zip(*(vars(chunk).values() for chunk in chunks)))
        )

    @property
    def trigram_bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.n_trigrams)

    def of_windows(self, window_indices: np.ndarray) -> _TrainingInputs:
        positions = (window_indices[:, None] * _WINDOW + np.arange(_WINDOW)).ravel()
        trigram_runs = _runs(self.trigrams, self.trigram_bounds, positions)
        return _TrainingInputs(
            self.is_word[positions],
            self.evidence[positions],
            self.buckets[positions],
            *trigram_runs,
        )


def _runs(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Gather the runs at ``indices``, returning their concatenated values and their sizes."""
    sizes = offsets[indices + 1] - offsets[indices]
    run_idx, positions = expand_runs(sizes)
    return values[offsets[indices][run_idx] + positions], sizes


def _deduplicate_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that contain words, dropping most near duplicates.

    Near duplicates would make incidental words look predictive.
    """
    row_by_minhash: dict[int, int] = {}
    for rows in text_slices(texts):
        for row, shingles in enumerate(
            shingle_sets(Words.of_letters(texts[rows]), 8), rows.start
        ):
            if len(shingles):
                row_by_minhash.setdefault(int(shingles[0]), row)
    return np.fromiter(row_by_minhash.values(), np.int64)
