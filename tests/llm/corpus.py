"""Small test corpora. All languages and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemill.llm.tables import DOCUMENTS_SCHEMA, PAGES_SCHEMA
from tidemill.operators.frames import create_small_df

SYLLABLES = {
    "north": "ka ri to mu sen la vi ko na ter".split(),
    "south": "é bra que dos ñi ul pe zão ar mi".split(),
    "east": "да ро ми ск ве ну ол ти ар же".split(),
}
LONG_TEXT = " ".join(f"w{i % 5003}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÄÖÜ İ ß no break\x1cspaces\x85here",
    "a b c a b c\n\na b c a b c\r\na b c a b c\n \n \n",
    "#*$%&|<> 1234 ... \x00 😀",
    "日本語のテキスト。空白はありません。",
    "x" * 100_000,
    LONG_TEXT,
]


@cache
def _build_vocabulary(lang: str) -> list[str]:
    rng = random.Random(lang)
    candidates = (
        "".join(rng.choices(SYLLABLES[lang], k=1 + min(3, n // 8))) for n in range(1500)
    )
    return list(dict.fromkeys(candidates))


def generate_prose(lang: str, n_words: int, seed: int) -> str:
    """Generate sentences with Zipf-like word frequencies, as in natural language."""
    vocabulary = _build_vocabulary(lang)
    weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]
    sampled_words = random.Random(seed).choices(vocabulary, weights, k=n_words)
    sentences = (
        " ".join(sampled_words[start : start + 11]) for start in range(0, n_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_clean_rows(count: int, min_words: int = 150) -> list[tuple]:
    languages = [list(SYLLABLES)[i % 3] for i in range(count)]
    return [
        document(i, generate_prose(lang, min_words + i % 40, i), lang, f"s{i % 4}")
        for i, lang in enumerate(languages)
    ]


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with edge-case texts, nulls in each column, duplicate rows/ids and extreme ids."""
    text = generate_prose("north", 120, -1)
    return [
        *(
            document(first_id + i, edge_case)
            for i, edge_case in enumerate(EDGE_CASE_TEXTS)
        ),
        (None, None, None, None, None),
        document(None, generate_prose("north", 90, 7001)),
        document(None, text),
        document(first_id + 50, generate_prose("south", 90, 7002), None, None),
        *[document(first_id + 51, text)] * 3,
        document(first_id + 51, generate_prose("east", 90, 7003), "east"),
        document(-(2**63), generate_prose("north", 70, 7004)),
        document(2**63 - 1, generate_prose("north", 70, 7005)),
    ]


def document(doc_id, text, lang="north", source="s0") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def pages(spark, rows, num_partitions: int = 3) -> DataFrame:
    return create_small_df(spark, rows, PAGES_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "row digest serial place salt group range running key size weight point shard slot kept "
        "n_words found fingerprint root first winner group_size host path rule verdict payload "
        "content ids score lang_pred draw queue start Target taken a.b"
    )
    return df.select("*", *(lit(name).alias(name) for name in column_names.split()))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
