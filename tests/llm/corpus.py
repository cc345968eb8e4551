"""Small test corpora. All texts, URLs and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from marginwise.schemas import INTEGER, TEXT, make_schema
from marginwise.session import create_small_dataframe

DOCUMENTS_SCHEMA = make_schema(doc_id=INTEGER, text=TEXT, source=TEXT)
PAGES_SCHEMA = make_schema(page_id=INTEGER, url=TEXT, html=TEXT)

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "component count digest document epoch fingerprint hits host identity kept key measures name "
    "number own part path range row size taken target tie votes with.dot"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 60, per_line: int = 30) -> str:
    """Generate deterministic text from synthetic words, with one sentence per line."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "o", "mil", "sha", "ké", "vor", "in", "u", "del"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = [
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


LONG_TEXT = prose(99, 70_000)

# Covers nulls in every column, empty, blank and long texts, duplicate IDs and rows, and special
# characters.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (None, prose(1), "b"),
    (None, prose(2), "b"),
    (None, None, None),
    (4, prose(1), "a"),
    (5, prose(3), "É"),
    (5, prose(3), "É"),
    (5, prose(4), None),
    (6, LONG_TEXT, "b"),
    (7, LONG_TEXT + " end", "b"),
    (-(2**63), "Two Words", "a"),
    (2**63 - 1, "Two Words", "a"),
    (8, "İ ẞ\xa0日本語\u2028😀 \0 <s>  <|endoftext|> it's   #1 |\n\n", "a"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text[, source]) plus conflicting columns."""
    return _with_conflicting_columns(
        create_small_dataframe(
            spark, [(*row, None)[:3] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (page_id, url[, html]) plus conflicting columns."""
    return _with_conflicting_columns(
        create_small_dataframe(spark, [(*row, None)[:3] for row in rows], PAGES_SCHEMA)
    )


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS
    }
    return df.repartition(3).withColumns(extra_columns)
