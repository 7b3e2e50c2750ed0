"""Pack tokenised documents into as few fixed-length training sequences as possible.

The planner receives only the length histogram and returns numbered slots for each length. Spark
assigns row numbers to the chunks of each length and joins them to those slots.
"""

import math
import os
from collections import Counter
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kerbwatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    expand_runs,
    to_byte_buffer,
    to_struct_array,
)
from kerbwatch.llm.frames import (
    broadcast_if_small,
    apply_text_udf,
    cache_per_worker,
    sanitize_text,
)
from kerbwatch.llm.packing_plan import Pattern, plan_packing
from kerbwatch.llm.token_cache import ID_BYTES, TokenCache
from kerbwatch.scale.scratch import stage
from kerbwatch.scale.sizes import get_group_limit

DEFAULT_CAPACITY = 2048

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_SLOTS_SCHEMA = "length long, _from long, _until long, _each long, _first_sequence long, offset long"
_BUCKETS_PER_TASK = 8


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id``, and split into chunks of up to ``capacity``.

    Only the first chunk of a document can be partial. Null or empty text yields just the EOS
    token, duplicate rows yield duplicate chunks, and special token strings are encoded as text.

    Returns:
        ``doc_id``, the zero-based chunk index ``piece``, ``start`` within the document, ``length``,
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level(Tokenizer.from_str(tokenizer_json))
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_encoder(tokenizer_json)
    )

    def chunk_batch(texts: pa.Array) -> pa.Array:
        data, byte_offsets = to_byte_buffer(get_encoder().encode(texts))
        ids = np.insert(data.view("<u4"), byte_offsets[1:] // ID_BYTES, eos_token_id)
        token_counts = np.diff(byte_offsets) // ID_BYTES + 1
        chunk_counts = -(-token_counts // capacity)
        doc_idx, chunk_idx = expand_runs(chunk_counts)
        end = token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(end, capacity)
        chunks = to_struct_array(
            piece=chunk_idx.astype(np.int32),
            start=end - length,
            length=length,
            ids=to_binary_array(ids, sizes_to_offsets(length)),
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(chunk_counts).astype(np.int32), chunks
        )

    return docs.select(
        "doc_id", F.inline(apply_text_udf(chunk_batch, _CHUNKS_SCHEMA, sanitize_text()))
    )


def pack(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length``.

    Every row gets its own slot, including duplicates. Sequences are numbered from 0 and filled
    without gaps. All other columns are passed through, so drop ``ids`` first if only the layout is
    needed.

    Raises:
        ValueError: A length is null, or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    # Stage the row IDs so that a retried task assigns duplicate rows to the same buckets.
    row_id = F.monotonically_increasing_id().alias("_row")
    staged_df = stage(chunks.select("length", F.struct("*").alias("_piece"), row_id))
    histogram = dict(staged_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    slots_df = spark.createDataFrame(
        _build_slot_table(plan_packing(histogram, capacity)), _SLOTS_SCHEMA
    )
    return (
        _add_row_number_by_length(staged_df, histogram)
        .join(broadcast_if_small(slots_df), "length")
        .filter("_from <= _number AND _number < _until")
        .selectExpr(
            "_piece.*",
            "_first_sequence + (_number - _from) DIV _each AS sequence_id",
            "offset + (_number - _from) % _each * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _add_row_number_by_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based row number per length, salting frequent lengths to avoid skew."""
    spark = df.sparkSession
    target_buckets = _BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = min(
        get_group_limit(spark), sum(histogram.values()) // target_buckets + 1
    )
    lengths = range(max(histogram, default=0) + 1)
    bucket_counts = ", ".join(
        str(math.ceil(histogram.get(n, 1) / bucket_size)) for n in lengths
    )
    bucket = F.pmod(F.xxhash64("_row"), F.expr(f"array({bucket_counts})[length]"))
    salted_df = df.withColumn("_bucket", bucket)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("_bucket"))
    bucket_offsets_df = (
        salted_df.groupBy("length", "_bucket")
        .count()
        .select("length", "_bucket", (running_total - F.col("count")).alias("_earlier"))
    )
    bucket_window = Window.partitionBy("length", "_bucket").orderBy("_row")
    return (
        salted_df.withColumn("_within", F.row_number().over(bucket_window) - 1)
        .join(bucket_offsets_df, ["length", "_bucket"])
        .withColumn("_number", F.col("_earlier") + F.col("_within"))
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Map each length in each pattern to the range of chunk row numbers that fill its slots."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            start = assigned[length]
            assigned[length] += per_sequence * n_sequences
            slots.append(
                (length, start, assigned[length], per_sequence, sequence_id, offset)
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    column_names = [column.split()[0] for column in _SLOTS_SCHEMA.split(", ")]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _require_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_raw_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (
        is_raw_byte_level
        and only_special
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "Packing needs a byte-level tokenizer that leaves its text unchanged."
        )


def _build_encoder(tokenizer_json: str) -> TokenCache:
    # Default to single-threaded tokenisation, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level tokens use one character per byte, so string length equals size in bytes.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_sizes = np.fromiter(map(len, tokens), np.int64)

    def encode_batch(words: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast([words], **options)[0].ids

    def encode_words(words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        batches = [texts[start : start + 256] for start in range(0, len(texts), 256)]
        ids = np.fromiter(chain.from_iterable(map(encode_batch, batches)), "<u4")
        word_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        ids_per_word = to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), word_offsets)
        )
        return ids_per_word.to_numpy(zero_copy_only=False).tolist()

    return TokenCache(encode_words)
