"""Test MinHash near-duplicate clustering against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from kerbwatch.llm import minhash_dedup, queries
from kerbwatch.llm.components import find_roots
from kerbwatch.llm.shingles import SimilarityConfig
from tests.llm.brute_force import label_connected_components, words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
    with_conflicting_columns,
    replace_random_words,
)


def deduplicate_brute_force(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in map(words, texts)
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2)
        if 0
        < 9 * len(shingles_a & shingles_b)
        >= 4 * (len(shingles_a) + len(shingles_b))
    ]
    roots = label_connected_components(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in range(len(texts))
    ]


def make_near_duplicate_texts() -> list[str]:
    """Build duplicates, a chain, near-threshold variants, shared boilerplate and boundary pairs."""
    rng = Random(1)
    template = prose(1, 150)
    boilerplate = prose(2, 90)
    chain_words = prose(3, 400).split()
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [template, template.upper(), template.replace(" ", "\n ")] * 5
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 240, 12)]
    texts += [
        replace_random_words(template, [f"x{n}"] * rng.randint(1, 7), n)
        for n in range(90)
    ]
    texts += [f"{boilerplate} {prose(100 + n, rng.randint(5, 40))}" for n in range(40)]
    texts += [
        " ".join(numbered_words[a:b])
        for a, b in [(0, 43), (0, 53), (100, 142), (100, 153)]
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(any_spark):
    texts = [*EDGE_CASE_TEXTS, *make_near_duplicate_texts(), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        make_documents(any_spark, texts), "kept", "node", "signature", "text_key"
    )
    result_df = minhash_dedup.near_duplicates(docs_df, SimilarityConfig(width=4))
    assert collect_sorted_by_id(result_df) == deduplicate_brute_force(texts, 4)


def test_sample_data_duplicates_match_brute_force(spark, medium_sample):
    texts = pq.read_table(f"{medium_sample}/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    result_df = queries.text_duplicates(spark, medium_sample)
    assert collect_sorted_by_id(result_df) == deduplicate_brute_force(
        texts.to_pylist(), 4
    )


def test_long_texts_are_compared_without_truncation(spark):
    head, tail = prose(4, 300_000), prose(5, 100_000)
    texts = [
        f"{head} {tail}",
        f"{head} {prose(6, 100_000)}",
        f"{prose(7, 9000)} {head} {tail}",
    ]
    result_df = minhash_dedup.near_duplicates(make_documents(spark, texts))
    assert [row.component_id for row in collect_sorted_by_id(result_df)] == [0, 1, 0]


def test_finds_single_bridge_edge_among_pairs_just_below_threshold(spark):
    def make_variant(start: int, suffix: str) -> str:
        return " ".join(
            [*(f"w{n}" for n in range(start, start + 18_000)), *suffix.split()]
        )

    # The unsuffixed pair has Jaccard similarity of exactly 0.8; other cross-group pairs fall below.
    suffixes = ["", *(f"x{n}" for n in range(20))]
    texts = [
        make_variant(start, suffix and f"{suffix}.{start}")
        for start in (0, 2000)
        for suffix in suffixes
    ]
    result_df = minhash_dedup.near_duplicates(
        make_documents(spark, texts), SimilarityConfig(width=1)
    )
    assert {row.component_id for row in result_df.collect()} == {0}


def test_keeps_exactly_one_row_per_component(spark):
    first = prose(1)
    second = prose(2)
    third = prose(3)
    rows = [
        (1, first),
        (1, first),
        (1, second),
        (2, f"{first} too"),
        (None, second),
        (None, third),
    ]
    ids, texts = zip(*rows, (3, None), (3, None), (4, ""))
    docs_df = with_conflicting_columns(make_documents(spark, texts, ids), "row", "wins")

    deduplicated_df = minhash_dedup.drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, first), (1, second), (3, None), (4, ""), (None, third)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input(spark):
    assert minhash_dedup.near_duplicates(make_documents(spark, [])).isEmpty()
    assert minhash_dedup.drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_min_collisions_is_derived_from_allowed_false_negative_rate():
    assert SimilarityConfig().min_collisions == 36
    assert SimilarityConfig(threshold=1.0).min_collisions == 64
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(threshold=0.05)


def test_finds_roots_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((499, n) for n in range(200, 500))]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    roots_df = find_roots(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = enumerate(label_connected_components(900, edges))
    assert collect_sorted_by_id(roots_df) == [
        (node, root) for node, root in expected if node != root
    ]
