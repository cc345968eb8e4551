"""Column expressions for text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    split,
    translate,
)

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Return the text as non-null, valid UTF-8 so that Python can decode it."""
    return make_valid_utf8(coalesce_empty(text))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    return regexp_count(coalesce_empty(text), lit(f"{_NOT_SPACE}+")).cast("long")


def first_words(text: Column | str, count: Column) -> Column:
    """Truncate the text to its first ``count`` words, preserving the original whitespace."""
    words = split(text, f"(?<={_NOT_SPACE})(?={_SPACE})")
    return array_join(F.slice(words, 1, count.cast("int")), "")
