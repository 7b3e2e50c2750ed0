"""Detect and redact PII using regex patterns with checksums and a trained tagger.

The tagger covers what patterns cannot express, such as names, addresses, secrets and local phone
numbers. It is fitted on a small labelled table and shipped to the executors; no shuffle is needed.
"""

import re
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.llm.frames import (
    apply_text_udf,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)
from kerbwatch.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from kerbwatch.llm.pii_tagger import PiiTagger

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_ANNOTATION_PATTERN = re.compile(r"\[\[(\w+)\|(.+?)\]\]")


def load_seed_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled sentences as a DataFrame with :data:`EXAMPLES_SCHEMA`."""
    lines = (
        (files("kerbwatch.llm") / "pii_examples.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    examples = [
        _parse_annotated_line(line)
        for line in lines
        if line and not line.startswith("#")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples), EXAMPLES_SCHEMA)


def fit(examples: DataFrame, max_examples: int = 5000) -> PiiTagger:
    """Fit a tagger on at most ``max_examples`` short texts in :data:`EXAMPLES_SCHEMA` format.

    Rows with null text, and spans that are incomplete or out of bounds, are ignored.
    """
    is_valid_span = "s -> s.kind != '' AND 0 <= s.start AND s.start < s.end AND s.end <= length(text)"
    rows = (
        examples.filter("text IS NOT NULL")
        .selectExpr("text", f"filter(spans, {is_valid_span}) AS spans")
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_examples)
    )
    spans = [[(s.kind, s.start, s.end) for s in row.spans or []] for row in rows]
    return PiiTagger([row.text for row in rows], spans)


def find_spans(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``spans`` column listing the PII in the full ``text``, empty for null or empty text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``by_pattern``.
    Spans are sorted by kind (email, ip, card, phone, then the others by name) and start. All
    pattern matches are included; tagger spans contained in a pattern match are dropped.
    """
    get_tagger = cache_per_worker(docs.sparkSession, lambda: tagger)

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, get_tagger()), pa.list_(_SPAN_ARROW_TYPE))

    return with_struct_fields(
        docs,
        F.struct(
            apply_text_udf(detect_batch, _SPANS_SCHEMA, sanitize_text()).alias("spans")
        ),
    )


def redact(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """
    get_tagger = cache_per_worker(docs.sparkSession, lambda: tagger)

    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = zip(texts, _detect_spans(texts, get_tagger()))
        redacted = (
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in detections
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(apply_text_udf(redact_batch, "string", sanitize_text()), "text"),
    )


def _detect_spans(texts: pa.Array, tagger: PiiTagger) -> list[list[tuple]]:
    strings = texts.to_pylist()
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    }
    spans_per_text = []
    for text, tagger_spans, is_candidate in zip(
        strings, tagger.tag(strings), candidate_mask
    ):
        pattern_spans = find_pattern_spans(text) if is_candidate else []
        spans = [(*span, True) for span in pattern_spans]
        spans += [
            (*span, False) for span in _drop_covered_spans(tagger_spans, pattern_spans)
        ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (kind_order[span[0]], span[1:]))
        )
    return spans_per_text


def _drop_covered_spans(
    tagger_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    """Drop tagger spans contained in a pattern span. ``tagger_spans`` must be sorted by start."""
    pending = sorted((span[1:] for span in pattern_spans), reverse=True)
    max_end = 0
    uncovered = []
    for kind, start, end in tagger_spans:
        while pending and pending[-1][0] <= start:
            max_end = max(max_end, pending.pop()[1])
        if max_end < end:
            uncovered.append((kind, start, end))
    return uncovered


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _parse_annotated_line(line: str) -> dict:
    """Parse a line with ``[[kind|text]]`` annotations into plain text and spans."""
    spans = []
    while match := _ANNOTATION_PATTERN.search(line):
        spans.append(
            {
                "kind": match[1],
                "start": match.start(),
                "end": match.start() + len(match[2]),
            }
        )
        line = line[: match.start()] + match[2] + line[match.end() :]
    return {"text": line, "spans": spans}
