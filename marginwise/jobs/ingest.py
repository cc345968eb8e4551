"""Load a folder of CSV extracts into raw tables."""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import chain
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from marginwise.errors import ExtractError
from marginwise.schemas import (
    DATE,
    EXTRACT_SCHEMAS,
    INTEGER,
    RAW_DATES,
    TEXT,
    canonical_table_name,
    make_schema,
)
from marginwise.session import run_concurrently, create_small_dataframe
from marginwise.sources import csv_extract
from marginwise.sources.database import Database
from marginwise.sources.files import FileEntry

log = logging.getLogger(__name__)

REPORT_SCHEMA = make_schema(
    file_name=TEXT, table_name=TEXT, status=TEXT, row_count=INTEGER, table_rows=INTEGER
)


class IngestResult(NamedTuple):
    status: Literal["loaded", "empty", "failed"]
    row_count: int = 0


def ingest_folder(database: Database, folder: str) -> DataFrame:
    """Overwrite one table per CSV file in ``folder`` and return a per-file status report.

    The status is 'loaded', 'empty' (header only) or 'failed' (no header, or any malformed record).
    Only loaded files modify a table. If several files map to the same table, the last loaded one
    in name order is used. ``table_rows`` is the table's row count after the run, or null if the
    table does not exist.

    A Spark or storage error does not mark a file as failed. It leaves the affected table unchanged
    and is raised after the other tables finish.
    """
    start_time = time.monotonic()
    files_by_table = group_extracts_by_table(database.spark, folder)
    reports = run_concurrently(
        database.spark,
        [partial(_ingest_table, database, *item) for item in files_by_table.items()],
    )
    log.info("Ingested %s in %.1f s", folder, time.monotonic() - start_time)
    return create_small_dataframe(
        database.spark, sorted(chain(*reports)), REPORT_SCHEMA
    )


def group_extracts_by_table(
    spark: SparkSession, folder: str
) -> dict[str, list[FileEntry]]:
    """Group CSV extracts by target table, in descending file name order.

    This order ensures that each table is written at most once, and never from a superseded file.
    """
    files_by_table = defaultdict(list)
    for entry in reversed(csv_extract.list_extracts(spark, folder)):
        files_by_table[csv_extract.table_name(entry.name)].append(entry)
    if not files_by_table:
        log.warning("There are no CSV files in %s", folder)
    return files_by_table


def ingest_file(
    database: Database,
    file: FileEntry,
    write: bool = True,
    note: Mapping[str, Any] | None = None,
) -> IngestResult:
    """Validate an entire file and, if it is loadable and ``write`` is set, overwrite its table.

    The commit metadata records the file name and header, plus any entries in ``note``.
    """
    table_name = csv_extract.table_name(file.name)
    table, date_col = database.table(table_name), RAW_DATES.get(
        canonical_table_name(table_name)
    )
    staged, bad_date_metrics = None, {}

    def stage(df: DataFrame) -> None:
        nonlocal staged, bad_date_metrics
        if not date_col:
            staged = table.stage(df)
            return
        observation, bad_date = Observation(), when(
            col(date_col).try_cast(DATE).isNull(), col(date_col)
        )
        staged = table.stage(
            df.observe(
                observation,
                count(bad_date).alias("count"),
                F.min(bad_date).alias(date_col),
            )
        )
        bad_date_metrics = observation.get

    declared_schema = EXTRACT_SCHEMAS.get(canonical_table_name(table_name))
    try:
        extract = csv_extract.read_extract(
            database.spark, file.path, declared_schema, stage if write else None
        )
        if extract.flaws:
            raise ExtractError(f"some records cannot be read: {extract.flaws}")
    except ExtractError as error:
        log.error("%s failed: %s", file.name, error)
        return IngestResult("failed")

    if write and extract.is_loadable:
        layout = extract.layout
        metadata = {
            "file_name": file.name,
            "header": layout.header,
            "positions": layout.positions,
        }
        table.commit(staged, note={**metadata, **(note or {})})
    if bad_date_metrics.get("count"):
        message = "%s has %d values of %s that are kept as text but read as no date, such as %r"
        log.warning(
            message,
            file.name,
            bad_date_metrics["count"],
            date_col,
            bad_date_metrics[date_col],
        )
    result = IngestResult("loaded" if extract.row_count else "empty", extract.row_count)
    log.info("%s is %s: %d rows for %s", file.name, *result, table_name)
    return result


def count_table_rows(database: Database, table: str) -> int | None:
    return database.read(table).count() if database.exists(table) else None


def _ingest_table(
    database: Database, table: str, entries: list[FileEntry]
) -> list[tuple]:
    """Write the last file by name while validating the others, since it nearly always loads."""
    tasks = [
        partial(ingest_file, database, entry, entry is entries[0]) for entry in entries
    ]
    results = dict(zip(entries, run_concurrently(database.spark, tasks), strict=True))
    last_loaded = next(
        (entry for entry in entries if results[entry].status == "loaded"), None
    )
    if last_loaded not in (None, entries[0]):
        results[last_loaded] = ingest_file(database, last_loaded)
    row_count = (
        results[last_loaded].row_count
        if last_loaded
        else count_table_rows(database, table)
    )
    return [
        (entry.name, table, *result, row_count) for entry, result in results.items()
    ]
