"""Quality rules that compare a document's histograms with its language profile.

Prose in a given language has stable distributions of character classes and common words. All-caps
text, markup and tables skew the former; keyword lists and menus skew the latter. Both are measured
by base-2 Jensen-Shannon distance, from 0 for identical histograms to 1 for disjoint ones.
"""

from __future__ import annotations

import string
import unicodedata
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    median,
    row_number,
    try_divide,
    xxhash64,
)

from tidemill.llm.frames import deduplicate_by_key, packed, materialize, unpack_rows
from tidemill.llm.texts import count_words, apply_row_udf, utf8

# Unicode categories or category prefixes per character class. The rest go in an extra class.
_CHAR_CLASSES = (("Ll",), ("Lu", "Lt"), ("L", "M"), ("N",), ("Z",), ("P",), ("S",))
# Lowercase letters, caseless letters and spaces, whose ratios depend on script and word length.
_PROSE_CLASSES = [0, 2, 4]
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Words are binned by rank (1, 2, 3-4, ... 17-32, the rest) so that short texts populate every bin.
_NUM_COMMON_WORDS = 32
_WORD_BINS = (_NUM_COMMON_WORDS - 1).bit_length() + 2
# A duplicated text is a heavy hitter if it exceeds one in this many documents of its language.
_HEAVY_HITTER_ONE_IN = 1000
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "reference_lang": "string",
    "class_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    To allow for sampling noise in a histogram of n words, each distance limit is widened to
    ``sqrt(limit**2 + chance / n)``. The two limits are the radii of an elliptical acceptance
    region: a document fails if one distance is large or both are moderately large.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.25
    class_chance: float = 2.0
    word_chance: float = 4.0


class LanguageProfile(NamedTuple):
    """Reference distributions for a language. ``words`` lists its most common words by rank."""

    words: list[bytes]
    class_shares: np.ndarray
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame, min_words: int = 50, min_documents: int = 10
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` from all its documents with at least ``min_words`` words.

    Common words are ranked by document frequency after deduplicating heavy hitters. To limit the
    effect of outliers, proportions count duplicates once, and character class proportions use the
    median. Any number of languages is supported. Languages with fewer than ``min_documents``
    distinct qualifying documents get no profile, as those would only be compared with themselves.
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    lang_counts = labelled_df.groupBy("lang").agg(F.count("*").alias("size"))
    lang_counts = materialize(
        lang_counts.filter(col("size") >= min_documents), "language-sizes"
    )
    if lang_counts.isEmpty():
        return {}
    labelled_df = labelled_df.join(broadcast(lang_counts), "lang")
    common_words = _find_common_words(
        _deduplicate_heavy_hitters(labelled_df), min_words
    )

    def compute_histograms(lang: str, text: bytes) -> tuple | None:
        if lang not in common_words or len(text.split(maxsplit=min_words)) < min_words:
            return None
        return _char_class_histogram(text), _word_histogram(
            Counter(_split_normalised_words(text)), common_words[lang]
        )

    def normalise_histogram(field: str, num_bins: int) -> list[Column]:
        counts = [col("profile")[field][index] for index in range(num_bins)]
        return [try_divide(count, sum(counts)) for count in counts]

    schema = "classes array<bigint>, words array<bigint>"
    histograms = apply_row_udf(
        docs.sparkSession, compute_histograms, schema, col("lang"), utf8("text")
    )
    # Rounding bounds the number of distinct values the exact median keeps in memory.
    medians = [
        median(F.round(share, 3))
        for share in normalise_histogram("classes", len(_CHAR_CLASSES) + 1)
    ]
    means = [avg(share) for share in normalise_histogram("words", _WORD_BINS)]
    profiles_df = (
        labelled_df.select("lang", histograms.alias("profile"))
        .distinct()
        .groupBy("lang")
        .agg(F.count("profile"), array(*medians), array(*means))
    )
    return {
        lang: LanguageProfile(
            common_words[lang], np.array(class_shares), np.round(word_shares, 9)
        )
        for lang, count, class_shares, word_shares in sorted(profiles_df.collect())
        if count >= min_documents
    }


def assess_quality(
    docs: DataFrame,
    profiles: dict[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add full-text quality metrics and the ``base_failed`` and ``kept`` flags, without a shuffle.

    ``base_failed`` flags texts that are too short for a reliable histogram (including null and
    empty texts) or whose words are mostly in repeated trigrams. Other texts are kept if their
    distances satisfy ``rules``. Each text is compared with the profile for its ``lang`` and the
    profile whose common words it uses most. The nearer one is used, so a null or incorrect label
    does not penalise prose in a language that has a profile.

    If ``lang`` is set but has no profile, word distributions from other languages do not apply.
    ``reference_lang`` and ``word_distance`` are then null, and ``class_distance`` compares the
    proportions of capitals, digits, punctuation and symbols with their medians across languages.
    If ``profiles`` is empty, both distances are null and only the base rules apply.

    All rows are preserved, including duplicates. Input columns are preserved unless an output
    column has the same name. Empty input gives empty output.
    """
    langs_by_word: dict[bytes, list[str]] = {}
    for name, profile in profiles.items():
        for word in profile.words:
            langs_by_word.setdefault(word, []).append(name)
    merged_shares = [
        _merge_prose_classes(profile.class_shares) for profile in profiles.values()
    ]
    fallback_shares = np.median(merged_shares, axis=0) if profiles else None

    def compute_metrics(lang: str | None, text: bytes) -> tuple:
        if profiles and lang is not None and lang not in profiles:
            class_histogram = _merge_prose_classes(_char_class_histogram(text))
            return (
                *_compute_text_metrics(text),
                None,
                jensen_shannon_distance(class_histogram, fallback_shares),
                None,
            )
        return *_compute_text_metrics(text), *_find_nearest_profile(
            text, lang, profiles, langs_by_word
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    lang = col("lang").cast("string")
    packed_df = packed(
        docs,
        found=apply_row_udf(
            docs.sparkSession, compute_metrics, schema, lang, utf8("text")
        ),
    )
    metrics = {name: col("found")[name] for name in _METRIC_TYPES}
    num_words = metrics["n_words"]

    def scale_squared_distance(metric: str, limit: float, chance: float) -> Column:
        distance = coalesce(metrics[metric], lit(0.0))
        return distance**2 / (limit**2 + chance / greatest(num_words, lit(1)))

    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * num_words
    )
    base_failed = (num_words < rules.min_words) | is_repetitive
    class_term = scale_squared_distance(
        "class_distance", rules.max_class_distance, rules.class_chance
    )
    word_term = scale_squared_distance(
        "word_distance", rules.max_word_distance, rules.word_chance
    )
    passes_rules = ~base_failed & (class_term + word_term <= 1)
    return unpack_rows(packed_df, **metrics, base_failed=base_failed, kept=passes_rules)


def drop_low_quality_documents(
    docs: DataFrame,
    profiles: dict[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    packed_df = packed(docs, lang=col("lang"), text=col("text"))
    return unpack_rows(assess_quality(packed_df, profiles, rules).filter("kept"))


def jensen_shannon_distance(left: np.ndarray, right: np.ndarray) -> float:
    """Normalise two histograms and return their distance, or the maximum (1) if either is empty."""
    if not left.any() or not right.any():
        return 1.0
    probs = np.stack([left / left.sum(), right / right.sum()])
    ratios = np.divide(
        2 * probs, probs.sum(axis=0), out=np.ones_like(probs), where=probs > 0
    )
    return max(0.0, float((probs * np.log2(ratios)).sum()) / 2) ** 0.5


def _deduplicate_heavy_hitters(labelled_df: DataFrame) -> DataFrame:
    """Keep one row per heavily duplicated text so it cannot dominate the common-word ranking.

    Each language has fewer than `_HEAVY_HITTER_ONE_IN` heavy hitters, which bounds the broadcast of
    their hashes. Other texts are not shuffled. ``size`` is the document count of a row's language.
    """
    hashed_df = labelled_df.withColumn("hash", xxhash64("lang", "text"))
    hash_counts = hashed_df.groupBy("size", "hash").count()
    heavy_hitters = hash_counts.filter(
        col("count") > greatest(col("size") / _HEAVY_HITTER_ONE_IN, lit(1))
    )
    heavy_hitters = broadcast(materialize(heavy_hitters.select("hash"), "floods"))
    deduplicated_df = deduplicate_by_key(
        hashed_df.join(heavy_hitters, "hash", "left_semi"), "hash"
    )
    return hashed_df.join(heavy_hitters, "hash", "left_anti").unionByName(
        deduplicated_df
    )


def _find_common_words(
    labelled_df: DataFrame, min_words: int
) -> dict[str, list[bytes]]:
    def get_distinct_words(text: bytes) -> set[bytes]:
        return (
            set(_split_normalised_words(text))
            if len(text.split(maxsplit=min_words)) >= min_words
            else set()
        )

    rank = row_number().over(Window.partitionBy("group").orderBy(desc("n"), "word"))
    ranked_df = count_words(labelled_df, get_distinct_words, col("lang")).withColumn(
        "rank", rank
    )
    top_words = ranked_df.filter(col("rank") <= _NUM_COMMON_WORDS).select(
        "group", "rank", "word"
    )
    common_words: dict[str, list[bytes]] = {}
    for lang, _, word in sorted(top_words.collect()):
        common_words.setdefault(lang, []).append(bytes(word))
    return common_words


def _find_nearest_profile(
    text: bytes,
    lang: str | None,
    profiles: dict[str, LanguageProfile],
    langs_by_word: dict[bytes, list[str]],
) -> tuple:
    """Return the language, class distance and word distance of the nearest candidate profile.

    ``langs_by_word`` maps each word to the languages in which it is common.
    """
    if not profiles:
        return None, None, None
    counts = Counter(_split_normalised_words(text))
    class_histogram = _char_class_histogram(text)
    match_counts = dict.fromkeys(profiles, 0)
    for word in counts.keys() & langs_by_word.keys():
        for name in langs_by_word[word]:
            match_counts[name] += counts[word]

    def compute_distances(name: str) -> tuple[str, float, float]:
        profile = profiles[name]
        class_distance = jensen_shannon_distance(class_histogram, profile.class_shares)
        word_histogram = _word_histogram(counts, profile.words)
        return (
            name,
            class_distance,
            jensen_shannon_distance(word_histogram, profile.word_shares),
        )

    candidates = sorted(
        {lang, max(match_counts, key=match_counts.get)} & profiles.keys()
    )
    return min(
        map(compute_distances, candidates), key=lambda result: result[1] + result[2]
    )


def _compute_text_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        num_repeated_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )


def _split_normalised_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_PUNCTUATION_TO_SPACE).split()


def _word_histogram(counts: Counter, common_words: list[bytes]) -> np.ndarray:
    histogram = [0] * _WORD_BINS
    for rank, word in enumerate(common_words):
        histogram[rank.bit_length()] += counts.get(word, 0)
    histogram[-1] = counts.total() - sum(histogram)
    return np.array(histogram)


class _CharClassCache(dict):
    """Lazily populated mapping from code point to character class index."""

    def __missing__(self, point: int) -> int:
        category = unicodedata.category(chr(point))
        if chr(point) in string.whitespace:
            category = "Z"
        elif chr(point) in _SYMBOLS.decode():
            category = "S"
        matches = (
            index
            for index, prefixes in enumerate(_CHAR_CLASSES)
            if category.startswith(prefixes)
        )
        return self.setdefault(point, next(matches, len(_CHAR_CLASSES)))


_CHAR_CLASS_CACHE = _CharClassCache()


def _char_class_histogram(text: bytes) -> np.ndarray:
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    unique_points, counts = np.unique(code_points, return_counts=True)
    histogram = [0] * (len(_CHAR_CLASSES) + 1)
    for point, count in zip(unique_points.tolist(), counts.tolist()):
        histogram[_CHAR_CLASS_CACHE[point]] += count
    return np.array(histogram)


def _merge_prose_classes(histogram: np.ndarray) -> np.ndarray:
    """Merge `_PROSE_CLASSES` into one bin so that histograms are comparable across scripts."""
    return np.append(
        np.delete(histogram, _PROSE_CLASSES), histogram[_PROSE_CLASSES].sum()
    )
