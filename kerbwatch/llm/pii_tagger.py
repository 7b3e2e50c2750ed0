"""Tag PII with a conditional random field (CRF) over word shapes in a context window."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pandas as pd

from kerbwatch.llm import crf
from kerbwatch.llm.arrays import sizes_to_offsets, find_run_offsets
from kerbwatch.llm.learning import Adam
from kerbwatch.llm.pii_patterns import Span
from kerbwatch.llm.words import Words, distinct

# Keywords that indicate the entity type of nearby tokens. Features use the group, not the word.
CUE_WORDS = {
    "title": "mr mrs ms mx dr prof dear herr frau mme monsieur madame señor señora",
    "name": "name surname nombre nom",
    "street": "street road avenue lane drive boulevard",
    "secret": "password passwd pwd token secret key api_key apikey bearer passwort",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "card": "card visa mastercard amex karte carte tarjeta",
    "identity": "ssn security passport",
    "harmless": "version release section order invoice isbn page commit checksum",
}

_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
# Pad each text with enough newlines to keep context windows from crossing into the next text.
_TEXT_SEPARATOR = "\n" * max(_CONTEXT_OFFSETS)
_JOINERS = b"@._-+/%'"
_CLAUSE_ENDS = b".,;!?"


class PiiTagger:
    """A CRF tagger that is fitted on construction. Entity kinds are inferred from ``spans``."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], steps: int = 120
    ):
        self.kinds = [
            "",
            *sorted({kind for text_spans in spans for kind, _, _ in text_spans}),
        ]
        self._shape_of = np.array(
            [_shape_code(chr(code)) for code in range(0x10000)], np.uint8
        )
        groups = [group for group, words in CUE_WORDS.items() for _ in words.split()]
        cues = _Tokens([" ".join(CUE_WORDS.values())], self._shape_of)
        self._cue_groups = [*groups, ""]
        self._cue_hashes = cues.spelling_hashes()[: len(groups)]

        tokens = _Tokens(texts or [""], self._shape_of)
        type_ids, type_features = self._describe(tokens)
        feature_names = sorted(
            {feature for features in type_features for feature in features}
        )
        self._features = {
            feature: column for column, feature in enumerate(feature_names)
        }
        self._weights = {
            "emissions": np.zeros(
                (len(_CONTEXT_OFFSETS), len(feature_names), len(self.kinds)), np.float32
            ),
            "transitions": np.zeros((len(self.kinds), len(self.kinds)), np.float32),
        }
        self._fit(
            tokens,
            type_ids,
            self._indicators(type_features),
            self._labels(tokens, spans),
            steps,
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, sorted by start."""
        tokens = _Tokens(texts, self._shape_of)
        type_ids, type_features = self._describe(tokens)
        emissions = self._emissions(type_ids, self._indicators(type_features))
        labels = crf.viterbi(
            emissions, self._weights["transitions"], crf.Chains(tokens.is_fixed)
        )
        run_offsets = find_run_offsets(labels)
        spans_per_text: list[list[Span]] = [[] for _ in texts]
        for run in np.flatnonzero(labels[run_offsets[:-1]]):
            start = tokens.shapes.starts[run_offsets[run]]
            end = tokens.shapes.ends[run_offsets[run + 1] - 1]
            text_idx = np.searchsorted(tokens.text_bounds, start, "right") - 1
            text_offset = tokens.text_bounds[text_idx]
            kind = self.kinds[labels[run_offsets[run]]]
            spans_per_text[text_idx].append(
                (kind, int(start - text_offset), int(end - text_offset))
            )
        return spans_per_text

    def _describe(self, tokens: "_Tokens") -> tuple[np.ndarray, list[list[str]]]:
        """Return each token's type ID and each type's features. A type is a (shape, cue) pair."""
        cue_ids = pd.Index(self._cue_hashes).get_indexer(tokens.spelling_hashes())
        shapes = tokens.shapes
        type_ids, unique_idx = distinct(shapes.hashes() + cue_ids.astype(np.uint64))
        shape_bytes = (
            shapes.data[shapes.starts[i] : shapes.ends[i]].tobytes() for i in unique_idx
        )
        groups = (self._cue_groups[cue_id] for cue_id in cue_ids[unique_idx])
        return type_ids, [
            _features(shape.decode(), group)
            for shape, group in zip(shape_bytes, groups)
        ]

    def _indicators(self, type_features: list[list[str]]) -> np.ndarray:
        indicators = np.zeros((len(type_features), len(self._features)), np.float32)
        for row, features in zip(indicators, type_features):
            row[
                [self._features[name] for name in features if name in self._features]
            ] = 1
        return indicators

    def _emissions(self, type_ids: np.ndarray, indicators: np.ndarray) -> np.ndarray:
        emissions = np.zeros((len(type_ids), len(self.kinds)), np.float32)
        for offset, type_scores in zip(
            _CONTEXT_OFFSETS, indicators @ self._weights["emissions"]
        ):
            emissions += type_scores.take(np.roll(type_ids, -offset), 0)
        return emissions

    def _labels(self, tokens: "_Tokens", spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert spans to token labels. Fixed tokens and tokens outside any span get label 0."""
        labels = np.zeros(len(tokens.is_fixed), np.int64)
        for text_offset, text_spans in zip(tokens.text_bounds, spans):
            for kind, start, end in text_spans:
                token_start = np.searchsorted(
                    tokens.shapes.ends, text_offset + start, "right"
                )
                token_end = np.searchsorted(tokens.shapes.starts, text_offset + end)
                labels[token_start:token_end] = self.kinds.index(kind)
        return labels * ~tokens.is_fixed

    def _fit(
        self,
        tokens: "_Tokens",
        type_ids: np.ndarray,
        indicators: np.ndarray,
        labels: np.ndarray,
        steps: int,
    ) -> None:
        chains = crf.Chains(tokens.is_fixed)
        optimiser = Adam(self._weights, rate=0.15)
        weights = self._weights["emissions"]
        transitions = self._weights["transitions"]
        # Regularise the centre token less so that its features can outweigh its neighbours'.
        l2_penalty = np.where(np.array(_CONTEXT_OFFSETS) == 0, 0.02, 0.1)[:, None, None]
        for _ in range(steps):
            emissions = self._emissions(type_ids, indicators).astype(float)
            token_grads, transition_grads = crf.gradients(
                emissions, transitions, chains, labels
            )
            type_grads = np.zeros(
                (len(_CONTEXT_OFFSETS), len(indicators), len(self.kinds))
            )
            for offset, offset_grads in zip(_CONTEXT_OFFSETS, type_grads):
                np.add.at(offset_grads, np.roll(type_ids, -offset), token_grads)
            optimiser.step(
                {
                    "emissions": indicators.T @ type_grads + l2_penalty * weights,
                    "transitions": transition_grads + 0.05 * transitions,
                }
            )


class _Tokens:
    """Texts tokenised into words (with internal punctuation), single symbols and newlines.

    Newlines and clause-ending punctuation have a fixed label: they are never part of a span. The
    chains between them can therefore be decoded independently, regardless of text length.
    """

    def __init__(self, texts: Sequence[str], shape_lookup: np.ndarray):
        self.text_bounds = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64) + len(_TEXT_SEPARATOR)
        )
        self._codes = np.frombuffer(
            (_TEXT_SEPARATOR.join(texts) + _TEXT_SEPARATOR).encode("utf-32-le"), "<u4"
        )
        shape = shape_lookup.take(self._codes, mode="clip")
        is_word_char = (shape == ord("x")) | (shape == ord("X")) | (shape == ord("d"))
        symbols = np.flatnonzero(~is_word_char & (shape > 32))
        is_joiner = (
            np.isin(shape[symbols], list(_JOINERS))
            & is_word_char[symbols - 1]
            & is_word_char[symbols + 1]
        )
        is_word_char[
            symbols[
                is_joiner
                | (shape[symbols] == ord("+")) & (shape[symbols + 1] == ord("d"))
            ]
        ] = True
        is_token_char = shape != 32
        is_continuation = is_word_char & np.roll(is_word_char, 1)
        starts = np.flatnonzero(is_token_char & ~is_continuation)
        ends = np.flatnonzero(is_token_char & ~np.roll(is_continuation, -1)) + 1
        self.shapes = Words(
            shape, starts, ends, np.searchsorted(starts, self.text_bounds)
        )
        precedes_space = shape.take(ends, mode="clip") <= 32
        ends_clause = np.isin(shape[starts], list(_CLAUSE_ENDS)) & precedes_space
        self.is_fixed = ends_clause | (shape[starts] == ord("\n"))

    def spelling_hashes(self) -> np.ndarray:
        """Return case-insensitive token hashes. Only Latin-1 characters are distinguished."""
        lowered = np.minimum(self._codes, 255).astype(np.uint8) | 32
        return Words(
            lowered, self.shapes.starts, self.shapes.ends, self.shapes.bounds
        ).hashes()


def _shape_code(character: str) -> int:
    """Map uppercase to X, other letters to x, digits to d, and ASCII symbols to themselves."""
    if character.isspace():
        return ord(character if character == "\n" else " ")
    if character.isdecimal():
        return ord("d")
    if unicodedata.category(character)[0] in "LM":
        return ord("X" if character.isupper() else "x")
    return ord(character if " " < character < "~" else "~")


def _features(shape: str, cue: str) -> list[str]:
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    n_digits = shape.count("d")
    n_letters = shape.lower().count("x")
    length_bin = min(len(shape) // 4, 5)
    features = ["any", f"cue {cue}"] if cue else ["any"]
    if "@" in shape[1:]:
        return [*features, "address" if "." in shape.rpartition("@")[2] else "handle"]
    if n_digits and n_letters:
        digit_runs = min(len(re.findall("d+", shape)), 3)
        features += (
            f"mixed {length_bin} {shape.isalnum()}",
            f"digit runs {digit_runs} {length_bin >= 4}",
        )
        return [*features, f"capitals only {'x' not in shape} {length_bin >= 4}"]
    if n_digits:
        features += "number", f"digits {min(n_digits, 20)}"
        return [*features, f"shape {shape[:24]}", f"brief {short_shape[:9]}"]
    return [*features, f"brief {short_shape[:2]}"]
