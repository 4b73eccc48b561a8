"""Column expressions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    translate,
    when,
)

# One or more characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# One or more digits, lowercase ASCII letters or non-ASCII characters.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def null_to_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Uses ``lower`` for pure ASCII text, where it is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, pattern: str = WHITESPACE_TOKEN_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def sha256(value: Column | str) -> Column:
    return sha2(value, 256)
