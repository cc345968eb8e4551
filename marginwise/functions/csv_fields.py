"""SQL expressions for parsing CSV records into typed values.

Fields are comma-delimited. A field that starts with a double quote extends to its closing quote and
may contain commas, line breaks and doubled quotes; all other quotes and backslashes are literal.
These expressions are needed because Spark's CSV reader supports only one null marker and cannot
distinguish a short record (valid) from one with extra fields or an unclosed quote (malformed).

The helpers accept and return SQL strings, since building the equivalent ``Column`` objects takes
seconds for a wide file.
"""

from __future__ import annotations

import re
from enum import IntFlag

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
)

from marginwise.functions.text import WHITE_SPACE
from marginwise.schemas import INTEGER, REAL, TEXT

# Missing-value markers used by spreadsheets and statistics tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

EXTRA_FIELDS = "extra_fields"
UNCLOSED_QUOTE = "unclosed_quote"
NOT_UTF8 = "not_utf8"

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DIGITS = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"{_DIGITS} *+\z"
_NUMBER = rf"{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


class ValueKind(IntFlag):
    """The inferred type of a field value. Flags are combined per column with bitwise OR."""

    INTEGER = 1
    NUMBER = 2
    BOOLEAN = 4
    TEXT = 8

    def column_type(self) -> DataType:
        """Return the narrowest type covering all set flags; an all-null column is numeric."""
        if self == ValueKind.INTEGER:
            return INTEGER
        if self in ValueKind.INTEGER | ValueKind.NUMBER:
            return REAL
        return BooleanType() if self == ValueKind.BOOLEAN else TEXT


def is_blank(record: str) -> str:
    is_whitespace = _matches(record, rf"\A[{WHITE_SPACE}]*+\z")
    return f"(NOT contains({record}, ',') AND {is_whitespace})"


def opens_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return _has_quote_and_matches(line, rf"\A{_UNCLOSED_RECORD}\z")


def stays_in_quoted_field(line: str) -> str:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    ends_in_quoted_field = _matches(
        line, rf'\A{_QUOTED_TEXT}(?:",{_UNCLOSED_RECORD})?\z'
    )
    return f"(NOT {_has_quote_and_matches(line)} OR {ends_in_quoted_field})"


def quote_ends_field(line: str) -> str:
    """Check whether a line's first unescaped quote ends a field; null if there is none."""
    prefix_pattern = rf'\A{_QUOTED_TEXT}"'
    at_field_end = _matches(line, rf"{prefix_pattern}(?:,|\r?\z)")
    return f"if({_has_quote_and_matches(line, prefix_pattern)}, {at_field_end}, NULL)"


def parse_record(record: str) -> list[str] | None:
    """Parse a single record, such as a header, in Python using the ``split_fields`` rules.

    Return None if the record has an unclosed quote.
    """
    if re.fullmatch(_UNCLOSED_RECORD, record):
        return None
    raw_fields = re.findall(rf'(?:"({_QUOTED_TEXT})")?([^,]*+),', record + ",")
    return [
        quoted_text.replace('""', '"') + suffix for quoted_text, suffix in raw_fields
    ]


def record_error(record: str, num_columns: int) -> str:
    """Return a record's parse error code for a header of ``num_columns`` fields; null if valid."""
    comma_count_ok = f"substring_index({record}, ',', {num_columns}) = {record}"
    field_count_ok = _matches(
        record, rf"\A(?:{_FIELD},){{0,{num_columns - 1}}}+{_FIELD}\z"
    )
    return f"""CASE
        WHEN NOT ({comma_count_ok} AND NOT {_has_quote_and_matches(record)} OR {field_count_ok})
            THEN if({opens_quote(record)}, '{UNCLOSED_QUOTE}', '{EXTRA_FIELDS}')
        WHEN NOT is_valid_utf8({record}) THEN '{NOT_UTF8}'
    END"""


def split_fields(record: str) -> str:
    """Split a well-formed record into an array of unquoted fields."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    quoted_text, suffix = (
        f"regexp_extract(field, r'{quoted_pattern}', {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted_text}, '""', '"') || {suffix}, field)"""
    raw_fields = f"regexp_extract_all({record} || ',', r'({_FIELD}),')"
    fields = f"transform({raw_fields}, field -> {unquoted})"
    return f"if({_has_quote_and_matches(record)}, {fields}, split({record}, ','))"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"if({text} IN ({markers}), NULL, {text})"


def typed(text: str, kind: DataType) -> str:
    """Cast a string to the given type; invalid values, such as ``12 cs``, become null."""
    cast_expr = f"try_cast({text} AS {kind.simpleString()})"
    if isinstance(kind, DecimalType):
        # Check the magnitude first, since a decimal cast would expand every digit of 1e-999999999.
        magnitude = f"abs(try_cast({text} AS double))"
        return f"""CASE
            WHEN {_matches(text, _PLAIN_NUMBER)} THEN {cast_expr}
            WHEN NOT {_matches(text, _NUMBER)} THEN NULL
            WHEN {magnitude} < 1e-{kind.scale + 1} THEN cast(0 AS {kind.simpleString()})
            WHEN {magnitude} <= 1e{kind.precision} THEN {cast_expr}
        END"""
    if isinstance(kind, IntegralType | FractionalType):
        pattern = _INTEGER if isinstance(kind, IntegralType) else _NUMBER
        return f"if({_matches(text, pattern)}, {cast_expr}, NULL)"
    return cast_expr


def infer_value_kind(text: str) -> str:
    """Infer a field's ``ValueKind`` as an integer, or 0 if the field is null.

    Regex matching dominates the cost, so most values are tested against only one pattern.
    """
    has_integer_format = " AND ".join(
        f"NOT contains({text}, '{char}')" for char in ".eE"
    )
    is_integer = f"{has_integer_format} AND try_cast({text} AS bigint) IS NOT NULL"
    is_boolean = (
        f"octet_length({text}) <= length('false') AND {_matches(text, _BOOLEAN)}"
    )
    return f"""CASE
        WHEN {text} IS NULL THEN 0
        WHEN {_matches(text, _NUMBER)}
            THEN if({is_integer}, {ValueKind.INTEGER.value}, {ValueKind.NUMBER.value})
        WHEN {is_boolean} THEN {ValueKind.BOOLEAN.value}
        ELSE {ValueKind.TEXT.value}
    END"""


def _matches(text: str, pattern: str) -> str:
    return f"regexp_like({text}, r'{pattern}')"


def _has_quote_and_matches(text: str, pattern: str | None = None) -> str:
    """Check that the text contains a quote (a cheap prefilter) and matches ``pattern``, if given."""
    has_quote = f"""contains({text}, '"')"""
    return f"({has_quote} AND {_matches(text, pattern)})" if pattern else has_quote
