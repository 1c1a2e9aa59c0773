"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. With c
phrases for n bytes and a reference of m bytes, c log2(m) / n estimates the cross entropy. The
language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    substring,
    xxhash64,
)

from tidemill.llm.frames import packed, unpack_rows
from tidemill.llm.suffix_automaton import Lanes, build_transition_tables
from tidemill.llm.texts import apply_batch_udf, utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
MAX_MODEL_BYTES = 512 << 20

_EXCERPTS_PER_DOCUMENT = 8
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACE = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


def sample_references(
    labelled_docs: DataFrame, excerpts: int = 512, excerpt_chars: int = 96
) -> dict[str, bytes]:
    """Build a reference text for each ``lang`` from at most ``excerpts`` sampled excerpts.

    Each document contributes a few candidate excerpts. These are hashed into buckets, and each
    bucket keeps the one with the minimum hash, so sampling is deterministic, duplicates count once,
    and a large language is spread across all its buckets. Using many short excerpts limits the
    influence of outlier documents. Rows with no label or no letters are ignored. Raises
    ``ValueError`` if there are more than `MAX_LANGUAGES` labels.
    """
    span = _EXCERPTS_PER_DOCUMENT * excerpt_chars
    excerpt = col("excerpt")
    start = pmod(F.hash("text"), greatest(F.length("text") - span, lit(0)) + 1)
    passage = substring("text", start + 1, lit(span))
    candidates = regexp_extract_all(passage, lit(f"(?s).{{1,{excerpt_chars}}}"), 0)
    min_hash_excerpt = F.min(struct(xxhash64(excerpt), excerpt))["excerpt"]
    sample = (
        labelled_docs.select("lang", explode(candidates).alias("excerpt"))
        .filter(col("lang").isNotNull() & excerpt.rlike(r"\p{L}"))
        .groupBy("lang", pmod(F.hash(excerpt), lit(excerpts)).alias("slot"))
        .agg(utf8(min_hash_excerpt))
    )
    samples_by_lang: dict[str, list[bytes]] = {}
    for lang, _, data in sample.orderBy("lang", "slot").take(
        MAX_LANGUAGES * excerpts + 1
    ):
        samples_by_lang.setdefault(lang, []).append(data)
    if len(samples_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    references = {
        lang: normalise_text(b" ".join(texts))
        for lang, texts in samples_by_lang.items()
    }
    return {lang: reference for lang, reference in references.items() if reference}


def identify_languages(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and a confidence ``score`` from 0 to 1.

    Each full text is classified independently, without a shuffle. The score is the predicted
    language's share of the entropy-based weights, and approaches 1 as the margin and text length
    grow. Ties are broken by language name. Text that is null or has no letters is `UNDETERMINED`
    with score 0, as is all text if ``references`` is empty. All rows, including duplicates, and all
    columns are preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    Empty input returns no rows.
    """
    languages = sorted(references)
    phrase_bits = np.array([math.log2(len(references[lang])) for lang in languages])
    automata, model_bytes = [], 0
    for lang in languages:
        automata.append(build_transition_tables(references[lang]))
        model_bytes += automata[-1][1].nbytes
        if model_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                "the automata are too large to broadcast; sample fewer excerpts"
            )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)

    def predict(batch: list[bytes]) -> list[tuple[str, float]]:
        texts = [normalise_text(data) if languages else b"" for data in batch]
        bits = _count_phrases(texts, broadcast_automata.value) * phrase_bits
        return [
            _predict_language(languages, row, len(text))
            for row, text in zip(bits, texts)
        ]

    prediction = apply_batch_udf(
        docs.sparkSession, predict, "lang string, score double", utf8("text")
    )
    rows = packed(docs, found=prediction)
    return unpack_rows(rows, lang_pred=col("found.lang"), score=col("found.score"))


def normalise_text(data: bytes) -> bytes:
    """Lowercase text and collapse runs of ASCII non-letters into single spaces.

    Returns empty bytes if the text has no letters.
    """
    text = data.decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split(), b""]
    )


def _count_phrases(
    texts: list[bytes], automata: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    lanes = Lanes(texts)
    counts = np.zeros((len(texts), len(automata)))
    for lang_idx, tables in enumerate(automata):
        counts[:, lang_idx] = lanes.count_phrases(*tables)
    return counts


def _predict_language(
    languages: list[str], bits: np.ndarray, length: int
) -> tuple[str, float]:
    if not length:
        return UNDETERMINED, 0.0
    # Noise in a text's bit cost grows roughly as sqrt(length), so normalise the margins by that.
    odds = np.exp2((bits.min() - bits) / math.sqrt(length))
    return languages[bits.argmin()], 1 / odds.sum()
