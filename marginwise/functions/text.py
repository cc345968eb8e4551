"""String helpers for identifier quoting, whitespace trimming and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, format_number, lit, replace

# All Unicode whitespace characters, plus the separators U+001C to U+001F.
# U+3000 (ideographic space) is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))
UNICODE_WHITE_SPACE = "".join(
    char for char in WHITE_SPACE if not "\x1c" <= char <= "\x1f"
)


def quote_identifier(name: str) -> str:
    """Backtick-quote a table or column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(characters))


def format_money(amount: Column | str, places: int = 0) -> Column:
    """Format an amount as currency with half-even rounding, e.g. ``$1,234`` or ``$-1,234.50``."""
    return concat(lit("$"), format_number(amount, places))


def format_percent(value: Column | str) -> Column:
    """Format a value as a percentage, e.g. ``37.5%``."""
    return _format_with_unit(value, 1, "%")


def format_multiple(value: Column | str) -> Column:
    """Format a value as a multiple, e.g. ``0.83x``."""
    return _format_with_unit(value, 2, "x")


def _format_with_unit(value: Column | str, places: int, unit: str) -> Column:
    return concat(replace(format_number(value, places), lit(",")), lit(unit))
