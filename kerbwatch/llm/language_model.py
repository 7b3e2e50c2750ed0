"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training data is counted by its 64-bit hash. The model is a table of shards,
each holding the filter and the exact unigram counts for one hash range. The shard count scales with
the input size so that each shard fits in a single task.

Small models are broadcast and scored without a shuffle. For larger models, each text batch's
distinct n-grams are shuffled to their shards for lookup, so a worker holds only one shard or one
batch at a time. Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    iter_group_batches,
    expand_runs,
    find_sorted_indices,
    mix64,
    to_byte_buffer,
    find_run_offsets,
    stream_groups,
)
from kerbwatch.llm.bloom import LogFrequencyCode
from kerbwatch.llm.frames import (
    BATCH_BYTES,
    get_broadcast_limit,
    repartition_and_sort,
    limit_arrow_batch_size,
    reading_in_small_steps,
    release_memory,
    text_slices,
    sanitize_text,
)
from kerbwatch.llm.words import Words, extend_ngram_hashes
from kerbwatch.scale.scratch import LARGE_ROW_WRITE_OPTIONS, stage
from kerbwatch.session import preferring

_END_TOKEN_HASH = mix64(np.array([1]))[0]
_MIN_SHARDS = 512
_TEXT_BYTES_PER_SHARD = 8 << 20
_COUNTING_BYTES = 6 << 20
_TEXT_BYTES_PER_TASK = 32 << 20
# Each Python worker deserialises its own copy of a broadcast model, outside the executor heap.
_MAX_COPIED_BYTES = 16 << 20
# Lookup requests are larger than their texts, so they run in waves with only one on disk at a time.
_WAVES = 2

_SHARD_SCHEMA = "shard long, filter binary, words binary, counts binary, tokens long"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` is a regular DataFrame that can be saved and reloaded."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    code: LogFrequencyCode
    estimator: Estimator


@dataclass(frozen=True)
class Estimator:
    """Converts n-gram counts to smoothed probabilities.

    Each order is interpolated with the next lower order, as if ``prior_weight`` extra tokens had
    been drawn from that distribution after every context. Unigrams use add-one smoothing.
    """

    order: int
    prior_weight: float
    train_tokens: int
    vocabulary_size: int

    def scores(
        self, index: _NgramIndex, exact: np.ndarray, estimated: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the score columns from the exact and estimated counts of ``index.keys``."""
        denominator = self.train_tokens + self.vocabulary_size + 1
        unigram_counts = exact[index.codes[0]]
        counts = estimated[index.codes[0]]
        probability = np.minimum((counts + 1) / denominator, 1)
        for context_len in range(1, self.order):
            context_counts = np.roll(counts, 1)
            # An n-gram cannot outnumber its sub-n-grams. This cap removes most false positives.
            counts = np.minimum(
                estimated[index.codes[context_len]], np.minimum(counts, context_counts)
            )
            smoothed = (counts + self.prior_weight * probability) / (
                context_counts + self.prior_weight
            )
            probability = np.where(index.places >= context_len, smoothed, probability)
        return [
            index.per_text(np.ones(len(unigram_counts), np.int64)),
            index.per_text((unigram_counts > 0).astype(np.int64)),
            np.full(len(index.bounds) - 1, self.train_tokens),
            index.per_text(np.log10((unigram_counts + 1) / denominator)),
            index.per_text(np.log10(probability)),
        ]


def train(
    docs: DataFrame,
    order: int = 2,
    prior_weight: float = 2000.0,
    code: LogFrequencyCode = LogFrequencyCode(),
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in each full ``text``.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Null
    texts are treated as empty, and rows are not deduplicated. If ``docs`` is empty, every token has
    probability 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    with reading_in_small_steps(docs.sparkSession):
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(_MIN_SHARDS, text_bytes * max(order - 1, 1) // _TEXT_BYTES_PER_SHARD)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_size(batches, _COUNTING_BYTES):
            yield from _partial_counts(batch["text"], order, n_shards)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard(*key, group, code)
            for key, group in stream_groups(batches, "shard")
        )

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, is_word boolean, keys binary, counts binary"
    )
    by_shard = repartition_and_sort(
        partial_counts, ["shard"], min_tasks=text_bytes // _TEXT_BYTES_PER_TASK
    )
    shards = _stage_and_release_shuffle(
        by_shard.mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    train_tokens, vocabulary_size, n_bytes = shards.selectExpr(
        "ifnull(sum(tokens), 0)",
        "ifnull(sum(length(words) DIV 8), 0)",
        "ifnull(sum(length(filter) + length(words) + length(counts)), 0)",
    ).first()
    estimator = Estimator(order, prior_weight, train_tokens, vocabulary_size)
    return LanguageModel(shards, n_shards, n_bytes, code, estimator)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs``. A null or empty text is scored as a single end token.

    Returns:
        A DataFrame with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (log10 probability from exact unigram counts with add-one
        smoothing) and ``score`` (log10 probability under the n-gram model).
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    can_broadcast = model.n_bytes <= min(
        get_broadcast_limit(docs.sparkSession), _MAX_COPIED_BYTES
    )
    return (_score_map_side if can_broadcast else _score_with_shuffle)(
        texts, model, schema
    )


def _stage_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Stage a DataFrame and have Spark clean up its shuffle files immediately."""
    cleanup_setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark = df.sparkSession
    with preferring(spark, cleanup_setting, "true"), reading_in_small_steps(spark):
        return stage(df, LARGE_ROW_WRITE_OPTIONS)


def _limit_batch_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in text_slices(batch["text"], limit=max_bytes)
        )
    release_memory()


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-gram ending at each token, and each text's token count.

    The end token is also prepended to each text as context for its first word.
    """
    words = Words.between_spaces(texts)
    token_counts = words.counts + 2
    tokens = np.full(token_counts.sum(), _END_TOKEN_HASH)
    tokens[np.arange(len(words.starts)) + 2 * words.owners + 1] = words.hashes()
    ngrams = [tokens]
    for _ in range(1, order):
        ngrams.append(extend_ngram_hashes(np.roll(ngrams[-1], 1), tokens))
    return ngrams, token_counts


class _NgramIndex:
    """Dictionary-encoded n-grams: sorted distinct ``keys``, and ``codes`` that index into them."""

    def __init__(self, texts: pa.Array, order: int):
        ngrams, token_counts = _hash_ngrams(texts, order)
        self.keys, self.codes = np.unique(np.stack(ngrams), return_inverse=True)
        self.codes = self.codes.reshape(order, -1)
        self.bounds = sizes_to_offsets(token_counts)
        self.places = expand_runs(token_counts)[1]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * (self.places > 0), self.bounds[:-1])


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def _group_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted keys by shard, returning the shard ids and the group offsets."""
    shard_ids = _get_shard_ids(keys, n_shards)
    offsets = find_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def _partial_counts(
    texts: pa.Array, order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts so that even the most frequent n-gram is shuffled once per batch."""
    ngrams, token_counts = _hash_ngrams(texts, order)
    positions = expand_runs(token_counts)[1]
    for context_len, hashes in enumerate(ngrams):
        keys, counts = np.unique(
            hashes[positions >= max(context_len, 1)], return_counts=True
        )
        shard_ids, offsets = _group_by_shard(keys, n_shards)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "is_word": np.full(len(shard_ids), context_len == 0),
                "keys": to_binary_array(keys, offsets),
                "counts": to_binary_array(counts.astype(np.uint32), offsets),
            }
        )


def _build_shard(
    shard_id: int, partial_counts: Iterator[pa.RecordBatch], code: LogFrequencyCode
) -> pa.RecordBatch:
    """Merge a shard's partial counts incrementally, since frequent words appear in every batch."""

    def merge_counts(
        keys: np.ndarray, counts: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        keys = np.append(keys, to_byte_buffer(batch["keys"])[0].view(np.uint64))
        counts = np.append(counts, to_byte_buffer(batch["counts"])[0].view(np.uint32))
        keys, codes = np.unique(keys, return_inverse=True)
        return keys, np.bincount(codes, counts).astype(np.int64)

    ngrams = words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in partial_counts:
        ngrams = merge_counts(*ngrams, batch)
        words, counts = merge_counts(words, counts, batch.filter(batch["is_word"]))
    return pa.record_batch(
        {
            "shard": [shard_id],
            "filter": [code.write(*ngrams).tobytes()],
            "words": [words.tobytes()],
            "counts": [counts.tobytes()],
            "tokens": [int(counts.sum())],
        }
    )


def _load_shard_range(shards: pa.Table, start: int, stop: int) -> dict[str, np.ndarray]:
    """Load the shards with ids in ``[start, stop)`` into the arrays used by :func:`_look_up`."""
    columns = {name: shards[name].combine_chunks() for name in shards.column_names}
    sort_indices = np.argsort(columns["shard"].to_numpy())
    filter_bytes, offsets = to_byte_buffer(columns["filter"].take(sort_indices))
    counts = np.append(
        to_byte_buffer(columns["counts"].take(sort_indices))[0].view(np.int64), 0
    )
    return {
        "first": np.array(start),
        "filter": filter_bytes,
        "bounds": offsets[
            np.searchsorted(
                columns["shard"].take(sort_indices), np.arange(start, stop + 1)
            )
        ],
        "words": to_byte_buffer(columns["words"].take(sort_indices))[0].view(np.uint64),
        "counts": counts.astype(np.min_scalar_type(counts.max())),
    }


def _lookup_result_dtype(model: LanguageModel) -> np.dtype:
    """Return the smallest structured dtype that holds an exact unigram count and a filter level."""
    max_values = {
        "exact": model.estimator.train_tokens,
        "level": len(model.code.estimates()),
    }
    return np.dtype(
        [(name, np.min_scalar_type(value)) for name, value in max_values.items()]
    )


def _look_up(
    shard_data: dict[str, np.ndarray],
    keys: np.ndarray,
    n_shards: int,
    code: LogFrequencyCode,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's exact count (unigrams only) and its Bloom filter level."""
    shard_indices = _get_shard_ids(keys, n_shards) - shard_data["first"]
    offsets = shard_data["bounds"]
    levels = code.read_levels(
        shard_data["filter"], keys, offsets[shard_indices], offsets[shard_indices + 1]
    )
    return shard_data["counts"][find_sorted_indices(shard_data["words"], keys)], levels


def _build_score_batch(
    texts: pa.RecordBatch,
    index: _NgramIndex,
    exact: np.ndarray,
    estimated: np.ndarray,
    estimator: Estimator,
) -> pa.RecordBatch:
    names = ["doc_id", *(column.split()[0] for column in _SCORES_SCHEMA.split(", "))]
    scores = estimator.scores(index, exact.astype(np.float64), estimated)
    return pa.record_batch([texts["doc_id"], *scores], names)


def _score_map_side(texts: DataFrame, model: LanguageModel, schema: str) -> DataFrame:
    n_shards = model.n_shards
    code = model.code
    estimator = model.estimator
    shards_broadcast = texts.sparkSession.sparkContext.broadcast(
        _load_shard_range(model.shards.toArrow(), 0, n_shards)
    )
    release_memory()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_size(batches, BATCH_BYTES):
            index = _NgramIndex(batch["text"], estimator.order)
            exact, levels = _look_up(shards_broadcast.value, index.keys, n_shards, code)
            yield _build_score_batch(
                batch, index, exact, code.estimates()[levels], estimator
            )

    return texts.mapInArrow(score_batches, schema)


def _score_with_shuffle(
    texts: DataFrame, model: LanguageModel, schema: str
) -> DataFrame:
    n_shards = model.n_shards
    code = model.code
    estimator = model.estimator
    message_schema = "batch long, shard long, payload binary"
    result_dtype = _lookup_result_dtype(model)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_size(batches, BATCH_BYTES):
            packed_rows = pa.ListArray.from_arrays(
                [0, len(batch)], batch.to_struct_array()
            )
            yield pa.record_batch({"rows": packed_rows, "size": [batch.nbytes]})

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_id, rows in zip(batch["batch"].to_pylist(), batch["rows"]):
                ngrams, _ = _hash_ngrams(rows.values.field("text"), estimator.order)
                keys = np.sort(np.concatenate(ngrams))
                keys = keys[find_run_offsets(keys)[:-1]]
                shard_ids, offsets = _group_by_shard(keys, n_shards)
                columns = [
                    np.full(len(shard_ids), batch_id),
                    shard_ids,
                    to_binary_array(keys, offsets),
                ]
                yield pa.record_batch(columns, ["batch", "shard", "payload"])
        release_memory()

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream lookup responses. Each shard's row must be sorted ahead of its requests."""
        for (shard_id,), group in stream_groups(batches, "shard"):
            shard_data = None
            for batch in group:
                shard_rows = pa.table(batch.filter(batch["batch"].is_null()))
                shard_data = shard_data or _load_shard_range(
                    shard_rows, shard_id, shard_id + 1
                )
                requests = batch.filter(batch["batch"].is_valid())
                keys, key_offsets = to_byte_buffer(requests["payload"])
                results = _look_up(shard_data, keys.view(np.uint64), n_shards, code)
                payloads = to_binary_array(
                    np.rec.fromarrays(results, result_dtype), key_offsets // 8
                )
                columns = [requests["batch"], requests["shard"], payloads]
                yield pa.record_batch(columns, ["batch", "shard", "payload"])
        release_memory()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_group_batches(batches, "batch"):
            batch = pa.RecordBatch.from_struct_array(group["rows"][0].values)
            results = to_byte_buffer(group["payload"][1:])[0].view(result_dtype)
            counts = results["exact"], code.estimates()[results["level"]]
            yield _build_score_batch(
                batch, _NgramIndex(batch["text"], estimator.order), *counts, estimator
            )
        release_memory()

    packed = texts.mapInArrow(
        pack_batches, f"rows array<{texts.schema.simpleString()}>, size long"
    )
    with reading_in_small_steps(texts.sparkSession):
        text_batches = stage(
            packed.withColumn("batch", F.monotonically_increasing_id()),
            LARGE_ROW_WRITE_OPTIONS,
        )
    text_bytes = text_batches.agg(F.sum("size")).first()[0] or 0
    min_tasks = (text_bytes + model.n_bytes) // _TEXT_BYTES_PER_TASK

    def run_lookup_wave(wave: int) -> DataFrame:
        requests = text_batches.filter(
            F.pmod(F.xxhash64("batch"), _WAVES) == wave
        ).mapInArrow(build_requests, message_schema)
        requests_and_shards = requests.unionByName(
            model.shards, allowMissingColumns=True
        )
        by_shard = repartition_and_sort(
            requests_and_shards, ["shard"], "batch", min_tasks=min_tasks
        )
        return _stage_and_release_shuffle(
            by_shard.mapInArrow(process_requests, message_schema)
        )

    responses = reduce(DataFrame.union, map(run_lookup_wave, range(_WAVES)))
    texts_and_responses = text_batches.unionByName(responses, allowMissingColumns=True)
    by_batch = repartition_and_sort(
        texts_and_responses, ["batch"], "shard", min_tasks=min_tasks
    )
    return by_batch.mapInArrow(score_batches, schema)
