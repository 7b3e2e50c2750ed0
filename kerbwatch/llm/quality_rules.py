"""Filter out documents that are too short, too repetitive, or match no language in the corpus.

Each text is described by two histograms: character classes, and common words versus all other
words. A text is kept if both are close to some language profile by Jensen-Shannon distance. Only
built-in Spark functions are used, and document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.llm import text_measures as measures
from kerbwatch.llm.frames import sanitize_text, with_struct_fields
from kerbwatch.llm.text_measures import CHARACTER_CLASSES, let, total

_NEAREST_LANGUAGE_SCHEMA = (
    "struct<excess: double, words: double, characters: double, lang: string>"
)
# Sampling n items into b bins adds about b / (5n) to the squared distance. Add a 50% margin.
_SAMPLING_NOISE_FACTOR = 0.3


@dataclass(frozen=True)
class LanguageProfile:
    """Typical relative frequencies of character classes and common words for one language."""

    lang: str
    characters: Sequence[float]
    words: Mapping[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the length, repetition and histogram distance checks.

    A distance check is skipped if its histogram is below the minimum sample size. Otherwise, the
    distance threshold is widened to account for sampling noise.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    character_distance: float = 0.17
    word_distance: float = 0.28
    min_histogram_characters: int = 100
    min_histogram_words: int = 50


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, and a ``kept`` flag.

    Null text has no words and fails. Each text is compared with every profile, so an incorrect or
    null ``lang`` is not penalized. ``references`` defaults to profiles fitted on ``docs``; if there
    are no profiles, only the base rules apply.

    Returns:
        The input with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
        ``n_repeat_words`` (words in a repeated 8-gram), ``base_failed``, ``kept``, and the
        ``nearest_lang`` with the ``character_distance`` and ``word_distance`` to it.
    """
    if references is None:
        references = fit_language_profiles(docs, limits)

    def compute_metrics(text: Column, words: Column, class_counts: Column) -> Column:
        n_words = F.size(words).cast("long")
        count_by_class = {
            name: class_counts[i] for i, name in enumerate(CHARACTER_CLASSES)
        }

        def build_result(n_repeated: Column, nearest: Column) -> Column:
            too_repetitive = 100 * n_repeated > limits.max_repeated_percent * n_words
            base_failed = (n_words < limits.min_words) | too_repetitive
            return _named_struct(
                n_words=n_words,
                word_chars=(total(class_counts) - count_by_class["space"]).cast("long"),
                n_symbols=count_by_class["symbol"].cast("long"),
                n_dup_lines=measures.count_repeated_lines(text).cast("long"),
                n_repeat_words=n_repeated,
                base_failed=base_failed,
                kept=~base_failed & F.coalesce(nearest["excess"] <= 1, F.lit(True)),
                nearest_lang=nearest["lang"],
                character_distance=nearest["characters"],
                word_distance=nearest["words"],
            )

        nearest = F.when(
            n_words > 0, _nearest_language(words, class_counts, references, limits)
        )
        return let(build_result, measures.count_repeated_words(words), nearest)

    def evaluate_text(text: Column, spaced: Column) -> Column:
        return let(
            compute_metrics,
            text,
            measures.split_words(spaced),
            measures.character_counts(spaced),
        )

    return with_struct_fields(
        docs,
        let(
            evaluate_text,
            sanitize_text(),
            measures.normalize_whitespace(sanitize_text()),
        ),
    )


def filter_well_formed(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    wrapped_df = docs.select("text", "lang", F.struct("*").alias("row"))
    return evaluate_quality(wrapped_df, limits=limits).filter("kept").select("row.*")


def fit_language_profiles(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    common_words: int = 24,
    min_documents: int = 5,
    max_languages: int = 200,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all its documents that meet the minimum length.

    Languages that are null, have fewer than ``min_documents``, or fall outside the top
    ``max_languages`` share one fallback profile, named ``""``. Character frequencies are medians
    across documents, so that low-quality outliers do not skew the profile.
    """
    lang_counts = (
        docs.groupBy("lang").count().dropna().filter(F.col("count") >= min_documents)
    )
    top_langs = [
        row.lang
        for row in lang_counts.orderBy(F.desc("count"), "lang").take(max_languages)
    ]
    texts = docs.filter(
        F.octet_length("text") >= max(limits.min_histogram_characters, 1)
    ).select(
        F.when(F.col("lang").isin(top_langs), F.col("lang"))
        .otherwise("")
        .alias("lang"),
        measures.normalize_whitespace(sanitize_text()).alias("spaced"),
    )

    def to_class_freqs(counts: Column) -> Column:
        # Round to limit the number of distinct values the exact median must hold in memory.
        rounded = (
            F.round(counts[i] / total(counts), 3) for i in range(len(CHARACTER_CLASSES))
        )
        return _named_struct(**dict(zip(CHARACTER_CLASSES, rounded)))

    class_freqs_df = with_struct_fields(
        texts, let(to_class_freqs, let(measures.character_counts, F.col("spaced")))
    )
    medians = F.array(*map(F.median, CHARACTER_CLASSES))
    lang_stats_df = class_freqs_df.groupBy("lang").agg(F.count("*"), medians)
    word_freqs = _top_word_frequencies(texts, common_words)
    return [
        LanguageProfile(
            lang,
            [freq / sum(class_freqs) for freq in class_freqs],
            word_freqs.get(lang, {}),
        )
        for lang, n_documents, class_freqs in sorted(lang_stats_df.collect())
        if n_documents >= min_documents and sum(class_freqs)
    ]


def _top_word_frequencies(texts: DataFrame, top_k: int) -> dict[str, dict[str, float]]:
    """Return each language's ``top_k`` alphabetic words, with frequencies relative to all words."""
    words = texts.select(
        "lang", F.explode(measures.split_words(F.col("spaced"))).alias("word")
    )
    alphabetic_word = F.when(F.col("word").rlike(r"^\p{L}+\z"), F.col("word"))
    counts = words.groupBy("lang", "word").count().withColumn("word", alphabetic_word)

    def rank(*partition_cols: str) -> Column:
        order = F.isnull("word"), F.desc("count"), "word"
        return F.row_number().over(
            Window.partitionBy("lang", *partition_cols).orderBy(*order)
        )

    # Keep each partition's top-k words per language and aggregate the rest under a null word.
    top_words_df = (
        counts.withColumn("part", F.spark_partition_id())
        .withColumn("word", F.when(rank("part") <= top_k, F.col("word")))
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("lang"))
        )
        .withColumn("rank", rank())
        .filter((F.col("rank") <= top_k) & F.isnotnull("word"))
    )
    freqs_by_lang: dict[str, dict[str, float]] = {}
    for row in sorted(top_words_df.collect(), key=lambda row: row.rank):
        freqs_by_lang.setdefault(row.lang, {})[row.word] = row.share
    return freqs_by_lang


def _nearest_language(
    words: Column,
    class_counts: Column,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds,
) -> Column:
    """Return the nearest language and its distances. ``excess`` > 1 means a limit is exceeded."""
    if not references:
        return F.lit(None).cast(_NEAREST_LANGUAGE_SCHEMA)
    n_words = F.size(words)
    n_characters = total(class_counts)

    def normalize_distance(distance: Column, limit: float, bins: Column) -> Column:
        # Characters within a word are correlated, so both histograms use n_words as sample size.
        return distance / F.sqrt(
            limit**2 + _SAMPLING_NOISE_FACTOR * F.size(bins) / n_words
        )

    def score_distances(
        reference: Column, char_distance: Column, word_distance: Column
    ) -> Column:
        char_ratio = normalize_distance(
            char_distance, limits.character_distance, class_counts
        )
        word_ratio = normalize_distance(
            word_distance, limits.word_distance, reference["shares"]
        )
        max_ratio = F.greatest(
            F.when(n_characters >= limits.min_histogram_characters, char_ratio),
            F.when(n_words >= limits.min_histogram_words, word_ratio),
            F.lit(0.0),
        )
        return _named_struct(
            excess=max_ratio,
            words=word_distance,
            characters=char_distance,
            lang=reference["lang"],
        )

    def to_word_freqs(counts: Column) -> Column:
        return F.transform(
            F.array_append(counts, n_words - total(counts)), lambda n: n / n_words
        )

    def find_best_match(class_freqs: Column, count_by_word: Column) -> Column:
        def get_count(word: Column) -> Column:
            return F.coalesce(F.try_element_at(count_by_word, word), F.lit(0.0))

        def compare(reference: Column) -> Column:
            word_freqs = let(to_word_freqs, F.transform(reference["words"], get_count))
            char_distance = measures.jensen_shannon(
                reference["characters"], class_freqs
            )
            word_distance = measures.jensen_shannon(reference["shares"], word_freqs)
            return let(score_distances, reference, char_distance, word_distance)

        return F.array_min(
            F.transform(F.array(*map(_profile_literal, references)), compare)
        )

    vocabulary = sorted({word for reference in references for word in reference.words})
    class_freqs = F.transform(class_counts, lambda n: n / n_characters)
    return let(find_best_match, class_freqs, measures.word_counts(words, vocabulary))


def _profile_literal(reference: LanguageProfile) -> Column:
    other_words_freq = max(0.0, 1.0 - sum(reference.words.values()))
    return _named_struct(
        lang=F.lit(reference.lang),
        characters=F.lit([*map(float, reference.characters)]),
        words=F.lit(list(reference.words)).cast("array<string>"),
        shares=F.lit([*map(float, reference.words.values()), other_words_freq]),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
