"""Column expressions for text counts and histograms, using only built-in Spark functions."""

import string
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARACTER_CLASSES = (
    "space",
    "lower",
    "upper",
    "digit",
    "prose_mark",
    "symbol",
    "other",
)
REPEAT_WINDOW = 8

# Regexes for the classes "lower" through "symbol". Uncased letters count as lowercase.
_CLASS_PATTERNS = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
    r"[#*$%&|<>]+",
)


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value once regardless of how it is referenced."""
    names = [f"_{i}" for i in range(len(values))]
    bindings = F.array(
        F.struct(*map(lambda value, name: value.alias(name), values, names))
    )
    return F.transform(bindings, lambda row: body(*(row[name] for name in names)))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space (faster with literals than a regex)."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )


def split_words(spaced: Column) -> Column:
    return F.array_remove(F.split(spaced, " "), "")


def character_counts(spaced: Column) -> Column:
    """Count the characters in each of :data:`CHARACTER_CLASSES`.

    Each pattern scans only the characters that earlier patterns did not match.
    """

    def count_classes(
        text: Column, patterns: Sequence[str], *lengths: Column
    ) -> Column:
        if patterns:
            unmatched = F.regexp_replace(text, patterns[0], "")
            return let(
                lambda rest: count_classes(
                    rest, patterns[1:], *lengths, F.length(rest)
                ),
                unmatched,
            )
        return let(
            lambda *n: F.array(*(a - b for a, b in pairwise(n)), n[-1]), *lengths
        )

    remaining = F.regexp_replace(spaced, f"[ {string.ascii_lowercase}]+", "")
    n_non_space = F.length(F.replace(spaced, F.lit(" ")))
    return count_classes(remaining, _CLASS_PATTERNS, F.length(spaced), n_non_space)


def count_repeated_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lambda arr: F.size(arr) - F.size(F.array_distinct(arr)), lines)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of :data:`REPEAT_WINDOW` words."""
    n_windows = F.size(words) - REPEAT_WINDOW + 1

    def build_window(start: Column) -> Column:
        ngram = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("run"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["run"].isin(
                F.get(sorted_windows, i - 1)["run"], F.get(sorted_windows, i + 1)["run"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
            )
        )

    windows = F.sort_array(F.transform(F.sequence(F.lit(1), n_windows), build_window))
    # Fast path: most texts have no repeats, so skip the sort when all window hashes are distinct.
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(_window_hashes(words))) == n_windows, 0)
        .otherwise(let(count_covered_words, let(find_duplicate_starts, windows)))
        .cast("long")
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of its two halves."""

    def double_width(ngrams: Column, width: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            return F.transform(
                halves, lambda half, i: F.xxhash64(half, F.get(halves, i + width))
            )

        return let(hash_pairs, ngrams)

    return F.slice(
        reduce(double_width, (1, 2, 4), words), 1, F.size(words) - REPEAT_WINDOW + 1
    )


def word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a word-to-count map for the vocabulary words that occur in ``words``."""

    def run_length_encode(sorted_words: Column) -> Column:
        def get_run_end(word: Column, i: Column) -> Column:
            return F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1)

        def build_count_map(ends: Column) -> Column:
            counts = F.transform(
                ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
            )
            return F.map_from_arrays(
                F.transform(ends, lambda end: sorted_words[end - 1]), counts
            )

        return let(
            build_count_map,
            F.filter(
                F.transform(sorted_words, get_run_end), lambda end: end.isNotNull()
            ),
        )

    return let(
        run_length_encode,
        F.sort_array(F.filter(words, lambda word: word.isin(*vocabulary))),
    )


def jensen_shannon(p_dist: Column, q_dist: Column) -> Column:
    """Return the Jensen-Shannon distance between normalized histograms, from 0 (identical) to 1."""

    def divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (p_term + q_term) / 2

    return F.sqrt(F.greatest(total(F.zip_with(p_dist, q_dist, divergence)), F.lit(0.0)))
