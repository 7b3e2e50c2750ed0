"""Pipeline that turns raw documents into a packed layout of training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return the ``documents`` schema. Stages handle null and empty text, duplicate rows,
extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm import minhash_dedup, pii, quality_rules, queries, toxicity
from kerbwatch.scale.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts using a model trained on ``sf_dir`` labels. Texts with no words are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_malformed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or match no language in ``docs``."""
    return quality_rules.filter_well_formed(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each group."""
    return minhash_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = pii.redact(docs, pii.fit(pii.load_seed_examples(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2048-token sequences. Null text counts as one EOS token."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_malformed),
    ("minhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
