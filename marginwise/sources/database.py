"""A database backed by a directory of Parquet tables, with no metastore required."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any, Literal
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from marginwise.errors import InputError, MissingInputError
from marginwise.functions.text import quote_identifier
from marginwise.schemas import (
    RAW_ALIASES,
    RAW_SCHEMAS,
    SUMMARY_INPUTS,
    RawTables,
    canonical_table_name,
)
from marginwise.session import run_concurrently
from marginwise.sources import files
from marginwise.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_TABLE_PARTITION_COLUMN = "db_table"


def external_table_path(directory: str, name: str) -> str:
    """Return the path of a table in a directory populated by an external system."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def build_column_casts(name: str, df: DataFrame) -> dict[str, Column]:
    """Build a cast to the declared type for each raw table column stored as a different type."""
    stored_types = {field.name: field.dataType for field in df.schema}
    return {
        field.name: col(field.name).try_cast(field.dataType)
        for field in RAW_SCHEMAS[canonical_table_name(name)]
        if stored_types.get(field.name, field.dataType) != field.dataType
    }


class Database:
    """A set of tables stored at ``<location>/db_table=<name>``. Supports one writer at a time.

    Each managed table is a ``StoredTable``, so writes are atomic even if the job fails midway.

    External tables may also be provided as ``<location>/<name>.parquet``. An optional second
    directory or database, ``raw``, serves as a fallback for external and raw tables. External and
    fallback tables are read-only, and a managed table with the same name takes precedence.
    """

    def __init__(
        self, spark: SparkSession, location: str, raw: str | Database | None = None
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._lender = Database(spark, raw) if isinstance(raw, str) else raw

    @property
    def raw_location(self) -> str:
        """The landing directory for raw tables."""
        return self._lender.raw_location if self._lender else self.location

    def table(self, name: str) -> StoredTable:
        """Return a handle to the managed table with this name."""
        return StoredTable(
            self.spark,
            f"{self.location}/{_TABLE_PARTITION_COLUMN}={_to_folder_name(name)}",
        )

    def owns(self, name: str) -> bool:
        """Return whether the table exists as a managed table in this database."""
        return self.table(name).exists()

    def exists(self, name: str) -> bool:
        return self._find([name]) is not None

    def tables(self) -> list[str]:
        """Return all table names in sorted order."""
        names = set(self._lender.tables() if self._lender else ())
        if files.exists(self.spark, self.location):
            entries = files.list_folder(self.spark, self.location)
            names |= {_to_table_name(entry.name) for entry in entries}
        return sorted(filter(self.exists, names))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self._read([name])

    def read_many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        readers = {name: partial(self.read, name) for name in names}
        return dict(
            zip(readers, run_concurrently(self.spark, readers.values()), strict=True)
        )

    def raw_as_stored(self, name: str) -> DataFrame:
        """Read a raw table stored under its name or an alias, without casting."""
        return self._read(_name_and_aliases(name))

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, casting known columns to their declared types and parsing dates.

        Values that cannot be cast become null. Ingestion and validation report them.
        """
        df = self.raw_as_stored(name)
        casts = build_column_casts(name, df)
        return df.withColumns(casts) if casts else df

    def missing_raw_tables(self) -> list[str]:
        return sorted(
            name for name in RAW_SCHEMAS if self._find(_name_and_aliases(name)) is None
        )

    def raw_tables(
        self, required_columns: Mapping[str, Sequence[str]] = SUMMARY_INPUTS
    ) -> RawTables:
        """Read the four raw tables, or raise an error listing all missing tables or columns."""
        readers = [partial(self.raw, name) for name in RawTables._fields]
        try:
            raw = RawTables(*run_concurrently(self.spark, readers))
        except MissingInputError:
            raise MissingInputError(
                "Missing raw tables", self.missing_raw_tables()
            ) from None
        if missing_columns := [
            f"{name}.{column}"
            for name, df in raw.by_name().items()
            for column in set(required_columns[name]) - set(df.columns)
        ]:
            raise MissingInputError("Missing columns", missing_columns)
        return raw

    def stored_name(self, name: str) -> str | None:
        """Return the name or alias under which this database has written the table, if any."""
        return next(filter(self.owns, _name_and_aliases(name)), None)

    def name_to_extend(self, name: str) -> str:
        """The name under which to add rows to a table. One outside the database takes none."""
        managed_name = self.stored_name(name)
        if managed_name is None and self._find(_name_and_aliases(name)):
            raise InputError(
                f"Cannot append to {name}, which lies outside the database"
            )
        return name if managed_name is None else managed_name

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, even if empty, and return the stored result."""
        table = self.table(name)
        table.commit(table.stage(rows))
        return table.read()

    def load(
        self, name: str, rows: DataFrame, mode: Literal["replace", "append"]
    ) -> None:
        """Overwrite or append to a table. Do nothing if ``rows`` is empty."""
        if mode not in ("replace", "append"):
            raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
        if rows.isEmpty():
            log.info("No rows for %s; the table stays as it is", name)
        elif mode == "append" and self._find(_name_and_aliases(name)):
            self._append(self.name_to_extend(name), rows)
        else:
            self.replace(name, rows)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    ) -> DataFrame:
        """Run Spark SQL, registering referenced tables as temporary views as the jobs read them.

        Parameters are bound to ``:name`` or ``?`` markers, never interpolated into the SQL text.
        """

        def register_view(name: str) -> None:
            df = (
                self.raw(name)
                if canonical_table_name(name) in RAW_SCHEMAS
                else self.read(name)
            )
            df.createOrReplaceTempView(quote_identifier(name))

        search_text = f"{statement} {parameters}".replace("``", "`").lower()
        names = {
            alias
            for name in self.tables()
            for alias in (name, canonical_table_name(name))
        }
        run_concurrently(
            self.spark,
            [
                partial(register_view, n)
                for n in names
                if n and n.lower() in search_text
            ],
        )
        if isinstance(parameters, Mapping):
            return self.spark.sql(statement, args=dict(parameters))
        return self.spark.sql(statement, args=list(parameters or ()))

    def _find(
        self, names: Sequence[str], lending: bool = False
    ) -> StoredTable | str | None:
        """Return the first match among managed tables, then external tables, then the fallback."""
        for name in names:
            if self.owns(name) and (
                not lending or canonical_table_name(name) in RAW_SCHEMAS
            ):
                return self.table(name)
        for name in names:
            if files.exists(self.spark, external_table_path(self.location, name)):
                return external_table_path(self.location, name)
        return self._lender._find(names, lending=True) if self._lender else None

    def _read(self, names: Sequence[str]) -> DataFrame:
        table_or_path = self._find(names)
        if table_or_path is None:
            raise MissingInputError("Missing tables", names[:1])
        if isinstance(table_or_path, StoredTable):
            return table_or_path.read()
        return self.spark.read.parquet(files.escape_glob(table_or_path))

    def _append(self, name: str, rows: DataFrame) -> None:
        existing_df = self.read(name)
        if sorted(existing_df.dtypes) != sorted(rows.dtypes):
            raise InputError(
                f"Cannot append {rows.dtypes} to {name}, which holds {existing_df.dtypes}"
            )
        self.table(name).add(rows)


def _name_and_aliases(table_name: str) -> list[str]:
    return [
        table_name,
        *[alias for alias, canonical in RAW_ALIASES.items() if canonical == table_name],
    ]


def _to_folder_name(table_name: str) -> str:
    """Reversibly encode a table name using only characters that Spark does not escape in paths."""
    return quote(table_name, safe="").replace("%", "@") or "@"


def _to_table_name(entry_name: str) -> str:
    partition_column, _, encoded_name = entry_name.partition("=")
    if partition_column != _TABLE_PARTITION_COLUMN:
        return entry_name.removesuffix(".parquet")
    return "" if encoded_name == "@" else unquote(encoded_name.replace("@", "%"))
