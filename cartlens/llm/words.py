"""Word tokenization and hashing for UTF-8 text in Spark columns and NumPy arrays."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from cartlens.llm.arrays import RaggedArray, RangeHashes, Runs, find_runs, mix64

WHITE_SPACE = " \t\n\v\f\r"


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


NOT_SPACE = ~byte_lookup_table(WHITE_SPACE)
LETTER_OR_DIGIT = byte_lookup_table(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
BYTE_CODES = mix64(np.arange(1, 257))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim. Returns an empty string for null."""
    return trim(regexp_replace(coalesce(text, lit("")), f"[{WHITE_SPACE}]+", " "))


def split_words(texts: RaggedArray, is_word_byte: np.ndarray = NOT_SPACE) -> Runs:
    """Return the byte ranges of the words in each text."""
    return find_runs(is_word_byte.take(texts.values), texts.offsets)


def hash_words(texts: RaggedArray, words: Runs) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return RangeHashes(BYTE_CODES.take(texts.values)).between(words.starts, words.ends)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, preserving byte offsets."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first byte of each UTF-8 code point."""
    return data & 0xC0 != 0x80
