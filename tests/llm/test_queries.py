"""End-to-end tests of the predefined queries and the corpus pipeline on data directories."""

from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from kerbwatch.llm import queries, sql
from kerbwatch.scale.scratch import stage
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
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.faults import fail_first_attempt


def write_data_folder(data_dir: Path, docs: DataFrame, labels: list[tuple]) -> str:
    labels_df = docs.sparkSession.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, sql.BASE_QUALITY_MEASURES),
        (queries.language_model_scores, sql.ADD_ONE_SCORES),
    ],
    ids=["quality", "language model"],
)
def test_exact_columns_match_reference_sql(spark, small_sample, query, statement):
    actual = query(spark, small_sample).toArrow()
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{small_sample}/documents.parquet"))
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)


def test_token_round_trip_preserves_sample_text(spark, small_sample):
    texts = collect_by_key(
        queries.read(spark, small_sample, "documents"), "doc_id", "text"
    )
    digests = collect_by_key(
        queries.token_round_trip(spark, small_sample), "doc_id", "decoded_sha256"
    )
    assert digests == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in texts.items()
    }


def test_pii_digest_covers_only_pattern_matches(spark, tmp_path):
    # The name, IP address and email address are synthetic.
    docs = make_documents(spark, ["Dear Ida Lund, see 192.0.2.1 or a@b.example", None])
    actual = collect_sorted_by_id(
        queries.personal_data(spark, write_data_folder(tmp_path, docs, []))
    )
    pattern_spans = "email:32:43,ip:19:28"
    assert actual == [
        (
            0,
            1,
            1,
            0,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},name:5:13",
        ),
        (1, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_pipeline_stages_produce_expected_output_with_task_retries(spark, tmp_path):
    clean = {n: prose(n, 200) for n in range(200)}
    toxic = {
        n: replace_random_words(prose(n, 200), INSULTS, n) for n in range(200, 250)
    }
    malformed = dict(enumerate([*EDGE_CASE_TEXTS, *map(junk, range(900, 906))], 300))
    duplicates = {400: clean[1], 401: replace_random_words(clean[2], ["changed"])}
    # The email address is synthetic.
    with_pii = {500: f"{prose(500, 200)} kim@example.org"}
    texts = clean | toxic | malformed | duplicates | with_pii
    docs = make_documents(spark, [*texts.values(), clean[3]], [*texts, 3])
    data_dir = write_data_folder(
        tmp_path, docs, [(n, 1, int(n in toxic)) for n in range(20, 240)]
    )
    docs = with_conflicting_columns(docs, "score", "kept", "spans")

    *filters, redact, pack = (stage_fn for _, stage_fn in corpus_pipeline.STAGES)
    for filter_fn, rejected in zip(
        filters, (toxic, malformed, duplicates), strict=True
    ):
        result = stage(filter_fn(spark, fail_first_attempt(docs), data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in rejected
        }
        assert (
            result.columns == docs.columns
            and dict(row[:2] for row in result.collect()) == texts
        )
        docs = result
    docs = stage(redact(spark, docs, data_dir))

    assert collect_by_key(docs, "doc_id", "text") == clean | {
        500: f"{prose(500, 200)} <EMAIL>"
    }
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert (
        collect_by_key(
            pack(spark, fail_first_attempt(docs), data_dir), "doc_id", "piece"
        ).keys()
        == texts.keys()
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.quality_scores])
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(
        spark, write_data_folder(tmp_path, make_documents(spark, []), [])
    ).isEmpty()
