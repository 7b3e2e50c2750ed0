"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das mit sich des auf für".split(),
}
INSULTS = ["blockhead", "nitwit", "dunce"]

_SYLLABLES = "ba ko li mer nu pas ri sto ve wan do fe gim hal".split()
_RARE_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "nul\0inside and\x1cseparators\x1f here",
    "ÄÖÜ äöü İß ǅ naïve 東京 😀 no break em　wide\x85next line",
    "it's we'll THEY'RE ''s <|endoftext|> 12,345.67\n\n\n  indented\r\n",
]


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate random sentences in which about 40% of the words are ``lang`` stop words."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        word = rng.choice(COMMON_WORDS[lang] if rng.random() < 0.4 else _RARE_WORDS)
        begins_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if begins_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def replace_random_words(text: str, replacements: Iterable[str], seed: int = 0) -> str:
    """Substitute each replacement for the word at a random position."""
    words, rng = text.split(" "), Random(seed)
    for replacement in replacements:
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or repetitive, depending on the seed."""
    words = prose(seed, 200).split()
    corrupted_texts = (
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word + "###" for word in words),
        " ".join(word for word in words[:9] for _ in range(20)),
    )
    return corrupted_texts[seed % len(corrupted_texts)]


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in zip(
            range(len(texts)) if ids is None else ids, texts, strict=True
        )
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with columns that an operator creates."""
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in names))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))
