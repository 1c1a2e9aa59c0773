"""Byte-level BPE tokenization implemented as a tree reduction over token sequences.

Joining two encodings yields the encoding of their concatenated texts. The operation is associative,
with the empty sequence as its identity, so a text can be split recursively into short leaves that
are encoded separately and then joined.

A join re-encodes only a window around the split point. The window expands in both directions until
it reaches a *stable boundary*: a position where `PATTERN` ends a pre-token regardless of context.
The pattern has no lookbehind and merges never cross pre-tokens, so tokens beyond a stable boundary
cannot change.
"""

from __future__ import annotations

import base64
import os
import string
import unicodedata
from functools import cached_property
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tidemill.llm.texts import apply_row_udf, utf8

# The pre-tokenization pattern that the published rank files expect.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_LENGTH = 256

# Stable boundary flags: whitespace after non-whitespace, and punctuation after a letter or digit.
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_REGEX_INPUT_LENGTH = 1 << 16


class TreeCodec:
    """BPE codec backed by a rank table. Uses tiktoken to encode leaves and join windows."""

    def __init__(self, ranks: dict[bytes, int], leaf_length: int = LEAF_LENGTH) -> None:
        if leaf_length < 1:
            raise ValueError("a leaf cannot be empty")
        self._ranks = ranks
        self._leaf_length = leaf_length
        self._closes = bytearray(max(ranks.values()) + 1)
        self._opens = bytearray(len(self._closes))
        for token, rank in ranks.items():
            self._closes[rank], self._opens[rank] = _get_boundary_flags(token)

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, leaf_length: int = LEAF_LENGTH
    ) -> TreeCodec:
        """Load a ``.tiktoken`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        pairs = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, leaf_length
        )

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_length:
            return self._merged(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Combine two token sequences into the encoding of their concatenated texts."""
        if not left or not right:
            return left or right
        start, stop = len(left) - 1, 1
        while (
            start > 0 and not self._closes[left[start - 1]] & self._opens[left[start]]
        ):
            start -= 1
        while (
            stop < len(right)
            and not self._closes[right[stop - 1]] & self._opens[right[stop]]
        ):
            stop += 1
        window = self._by_pattern.decode_bytes(left[start:] + right[:stop]).decode()
        return left[:start] + self._merged(window) + right[stop:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_length:
            return self._by_pattern.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _merged(self, text: str) -> list[int]:
        if len(text) <= _MAX_REGEX_INPUT_LENGTH:
            return self._by_pattern.encode_ordinary(text)
        pieces = regex.findall(PATTERN, text)
        return [
            rank
            for piece in pieces
            for rank in self._as_one_piece.encode_ordinary(piece)
        ]

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(PATTERN)

    @cached_property
    def _as_one_piece(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode_texts(docs: DataFrame, codec: TreeCodec) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each full text, without a shuffle.

    Null or empty text yields an empty array, invalid UTF-8 is replaced with U+FFFD, and special
    tokens are encoded as ordinary text. All rows, including duplicates, and all columns are
    preserved, except that an existing ``ids`` column is overwritten. Empty input returns no rows.
    """

    def encode(data: bytes) -> list[int]:
        return codec.encode(data.decode(errors="replace"))

    return docs.withColumn(
        "ids", apply_row_udf(docs.sparkSession, encode, "array<int>", utf8("text"))
    )


def decode_ids(df: DataFrame, codec: TreeCodec) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    Null is treated as an empty array. Unknown token IDs raise an error.
    """
    ids = coalesce("ids", array().cast("array<int>"))
    decoded = apply_row_udf(
        df.sparkSession, lambda tokens: codec.decode(tokens.tolist()), "binary", ids
    )
    return df.withColumn("decoded", decoded)


def _get_boundary_flags(token: bytes) -> tuple[int, int]:
    """Return flags for the stable boundaries allowed after and before a token, in that order.

    A partial UTF-8 sequence could belong to any character, so it allows no boundary.
    """
    text = token.decode(errors="replace") or _REPLACEMENT_CHAR
    first, last = text[0], text[-1]
    end_flags = _BEFORE_SPACE * (last != _REPLACEMENT_CHAR and not last.isspace())
    end_flags |= _BEFORE_PUNCTUATION * (unicodedata.category(last)[0] in "LN")
    start_flags = _BEFORE_SPACE * (first in string.whitespace)
    start_flags |= _BEFORE_PUNCTUATION * (unicodedata.category(first)[0] == "P")
    return end_flags, start_flags
