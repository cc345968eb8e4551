"""Profile a database's tables: their sizes, columns and sample rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwise.errors import InputError
from marginwise.functions.text import quote_identifier
from marginwise.operators import explore
from marginwise.operators.joins import union_all
from marginwise.sources.database import Database

PREVIEW_TABLE = "table_previews"


def profile_database(
    database: Database, preview_rows: int = 5, only: Collection[str] | None = None
) -> DataFrame:
    """Return each table's size and columns, and write sample rows to ``PREVIEW_TABLE``."""
    return explore.table_profile(_write_table_previews(database, preview_rows, only))


def catalog_database(database: Database, preview_rows: int = 5) -> DataFrame:
    """Like ``profile_database``, but return one row per column, with its missing value count.

    Tables loaded from CSV are profiled using the columns of the source file's header.
    """
    return union_all(
        explore.column_profile(name, *_resolve_source_columns(database, name, df))
        for name, df in _write_table_previews(database, preview_rows).items()
    )


def _write_table_previews(
    database: Database, preview_rows: int, only: Collection[str] | None = None
) -> dict[str, DataFrame]:
    table_names = [name for name in database.tables() if only is None or name in only]
    tables = database.read_many(name for name in table_names if name != PREVIEW_TABLE)
    if not tables:
        raise InputError(f"There are no tables in {database.location}")
    database.replace(PREVIEW_TABLE, explore.table_previews(tables, preview_rows))
    return tables


def _resolve_source_columns(
    database: Database, name: str, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the columns to profile and their names, using the source CSV header if available.

    The header is considered stale once the table has been modified after the load.
    """
    version = database.table(name).version() if database.owns(name) else None
    if (
        version is None
        or version.number != version.epoch
        or "header" not in version.note
    ):
        return df, df.columns
    positions = version.note["positions"]
    ordered_cols = sorted(positions, key=positions.get)
    return (
        df.select([F.col(quote_identifier(col)) for col in ordered_cols]),
        version.note["header"],
    )
