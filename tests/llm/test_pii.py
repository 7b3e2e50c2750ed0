"""Test PII patterns against reference regexes, and the tagger against brute force and unseen text.

All names, addresses, numbers and secrets in this module are synthetic test data.
"""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.strategies import lists, sampled_from

from kerbwatch.llm import crf, pii
from kerbwatch.llm.pii_patterns import find_pattern_spans
from kerbwatch.llm.pii_tagger import PiiTagger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    junk,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [*"a.@-_ +()1é", "b.c", "x@y.z", "255", "256", "0007", "1.2.3"]
FRAGMENTS += ["+49 30 555", "4111 1111", "1111 1111"]


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    weighted = (d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(text))))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


@pytest.fixture(scope="module")
def tagger(spark) -> PiiTagger:
    return pii.fit(pii.load_seed_examples(spark))


@settings(max_examples=1000)
@given(lists(sampled_from(FRAGMENTS), min_size=4, max_size=16).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    is_fixed = np.array([0, 0, 0, 1, 0, 1, 1, 0, 0], bool)
    emissions = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(*([0] if fixed else range(3) for fixed in is_fixed))))
    states = np.eye(3)[np.pad(paths, ((0, 0), (1, 1)))]
    counts = states[:, 1:-1], np.einsum("pta,ptb->pab", states[:, :-1], states[:, 1:])
    scores = (counts[0] * emissions).sum(axis=(1, 2)) + (counts[1] * transitions).sum(
        axis=(1, 2)
    )
    probs = np.exp(scores) / np.exp(scores).sum()
    chains = crf.Chains(is_fixed)

    assert (crf.viterbi(emissions, transitions, chains) == paths[scores.argmax()]).all()
    for gradient, count in zip(
        crf.gradients(emissions, transitions, chains, paths[100]), counts
    ):
        assert gradient == pytest.approx(np.tensordot(probs, count, 1) - count[100])


@pytest.mark.parametrize(
    ("before", "kind", "value", "after"),
    [
        ("It was signed by Dr. ", "name", "Ida Lund", " last week."),
        ("Hello, my name is ", "name", "Bo Ek", ", and I write."),
        ("They rent ", "address", "19 Birch Road", " from a friend."),
        ("please ring ", "phone", "718-555-0100", " at noon"),
        ("the form says ", "national_id", "000-99-0001", " here"),
        ("log in with password=", "secret", "7x7y7z7w7v7u7t7s", " today"),
        ("an ", "email", "käthe@bücher.example", " senden"),
    ],
)
def test_tagger_detects_unseen_pii_missed_by_patterns(
    tagger, before, kind, value, after
):
    text = before + value + after
    assert (kind, len(before), len(before + value)) not in find_pattern_spans(text)
    assert tagger.tag(["", text]) == [[], [(kind, len(before), len(before + value))]]


def test_redact_preserves_text_without_pii(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(100)),
        *map(junk, range(9)),
        "Version 3.1 of 2021.",
    ]
    redacted = pii.redact(make_documents(spark, texts), tagger)
    assert [row.text for row in collect_sorted_by_id(redacted)] == texts


def test_spans_use_code_point_offsets_into_full_text(spark, tagger):
    adversarial_prefix = f"😀 {'a' * 500_000} {'7' * 500_000} x {prose(1, 100_000)} "
    texts = [adversarial_prefix + "at 192.0.2.9 or kim@example.org", None]
    docs = with_conflicting_columns(
        make_documents(spark, texts * 2, [1, 2, 1, None]), "spans"
    )
    rows = collect_sorted_by_id(pii.find_spans(docs, tagger))
    matched = [
        [(s.kind, r.text[s.start : s.end]) for s in r.spans if s.by_pattern]
        for r in rows
    ]
    assert (
        matched == [[("email", "kim@example.org"), ("ip", "192.0.2.9")]] * 2 + [[]] * 2
    )


def test_overlapping_spans_merge_into_one_placeholder(spark, tagger):
    docs = make_documents(spark, ["mail kim@192.0.2.9 or pay 4111 1111 1111 1111 now"])
    assert pii.redact(docs, tagger).first().text == "mail <EMAIL> or pay <CARD> now"


def test_falls_back_to_patterns_without_valid_training_examples(spark):
    examples = [
        (None, None),
        ("a b", None),
        ("a b", [None, ("name", 2, 9), (None, 0, 1)]),
    ]
    for rows in ([], examples):
        untrained_tagger = pii.fit(spark.createDataFrame(rows, pii.EXAMPLES_SCHEMA))
        redacted = pii.redact(make_documents(spark, ["Dr. Ek a@b.c"]), untrained_tagger)
        assert redacted.first().text == "Dr. Ek <EMAIL>"
    assert pii.find_spans(make_documents(spark, []), untrained_tagger).isEmpty()
