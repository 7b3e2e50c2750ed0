"""Test base quality metrics against SQL, and the divergence rules on synthetic prose and junk."""

import math
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from kerbwatch.llm import quality_rules, sql
from kerbwatch.llm.quality_rules import LanguageProfile
from tests.llm.corpus import (
    COMMON_WORDS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def references(spark) -> list[LanguageProfile]:
    rows = [
        (n, prose(n, 300, lang), lang, None, 0)
        for n in range(20)
        for lang in COMMON_WORDS
    ]
    rows += [(n, junk(n), "en", None, 0) for n in range(6)] + [
        (0, prose(0), "rare", None, 0)
    ]
    return quality_rules.fit_language_profiles(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), common_words=12
    )


def test_base_metrics_match_reference_sql(spark):
    rng = Random(1)
    repetitive = [
        "".join(rng.choices(["a ", "a ", "b\n", "<#> ", "\n"], k=n)) for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        "x " * 8,
        "x " * 9,
        f"{prose(1, 100_000)} {prose(1, 50)}",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "n_words", "KEPT")
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        expected = conn.sql(sql.BASE_QUALITY_MEASURES).to_arrow_table()
    actual = quality_rules.evaluate_quality(docs, references=[]).select(
        *expected.column_names
    )
    assert_same_rows(actual.toArrow(), expected)


def test_language_profiles_learn_common_words_despite_junk(references):
    expected = {lang: set(words) for lang, words in COMMON_WORDS.items()}
    assert {r.lang: set(r.words) for r in references} == expected
    assert all(r.characters[-2:] == [0, 0] for r in references)


def test_keeps_prose_in_known_languages_and_rejects_junk(spark, references):
    clean = [prose(n, 20 + n * n, lang) for n in range(30) for lang in COMMON_WORDS]
    keywords = " ".join(word for word in prose(7, 900).split() if len(word) > 4)
    texts = [*clean, *map(junk, range(50, 59)), keywords, prose(1, 19), None]
    rows = collect_sorted_by_id(
        quality_rules.evaluate_quality(make_documents(spark, texts), references)
    )
    assert [row.kept for row in rows] == [text in clean for text in texts]
    assert [row.nearest_lang for row in rows[40:60]] == [*COMMON_WORDS] * 10


def test_distances_match_known_values_and_length_guard_keeps_short_text(spark):
    profile = LanguageProfile("xx", [0.5, 0.5, 0, 0, 0, 0, 0], {"a": 0.5})
    texts = ["a b ", "B", " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    same, different, short = collect_sorted_by_id(
        quality_rules.evaluate_quality(make_documents(spark, texts), [profile])
    )
    assert (
        same.character_distance,
        same.word_distance,
        different.character_distance,
    ) == (0, 0, 1)
    assert different.word_distance == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )
    assert short.character_distance > 0.5 and short.kept


def test_quality_plan_has_no_python_udf_or_shuffle(
    spark, references, small_sample, capsys
):
    docs = spark.read.parquet(f"{small_sample}/documents.parquet")
    quality_rules.evaluate_quality(docs, references).filter("kept").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [prose(1)] * 6 + [None], [None] * 7), "kept", "row"
    )
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    assert quality_rules.filter_well_formed(docs).collect() == docs.collect()[:6]
    assert quality_rules.filter_well_formed(docs.limit(0)).isEmpty()
