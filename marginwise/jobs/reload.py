"""Reload only the tables whose CSV extracts have changed, and track each file's history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import BooleanType

from marginwise.jobs.ingest import (
    group_extracts_by_table,
    ingest_file,
    count_table_rows,
)
from marginwise.schemas import INTEGER, TEXT, make_schema
from marginwise.session import run_concurrently, create_small_dataframe
from marginwise.sources.csv_records import checksum
from marginwise.sources.database import Database
from marginwise.sources.files import FileEntry

HISTORY_TABLE = "extract_history"
HISTORY_SCHEMA = make_schema(
    run=INTEGER,
    file_name=TEXT,
    table_name=TEXT,
    status=TEXT,
    byte_count=INTEGER,
    checksum=TEXT,
    change=TEXT,
    version=INTEGER,
    written=BooleanType(),
    table_rows=INTEGER,
)


def reload_changed_extracts(database: Database, folder: str) -> DataFrame:
    """Produce the same tables as ``ingest_folder``, writing only those that are stale.

    Files are classified as 'new', 'changed' or 'same' by content checksum, never by modification
    time, and each change increments the file's ``version``. A table's commit metadata records its
    source file and version. The run's report is returned, and is appended to ``HISTORY_TABLE`` as
    the final step so that an interrupted run is safe to retry.
    """
    spark = database.spark
    history = database.table(HISTORY_TABLE)
    files_by_table = group_extracts_by_table(spark, folder)
    if not history.exists():
        database.replace(
            HISTORY_TABLE, create_small_dataframe(spark, [], HISTORY_SCHEMA)
        )
    file_names = [entry.name for entry in chain(*files_by_table.values())]
    history_df = history.read().filter(col("file_name").isin(file_names))
    latest_df = history_df.groupBy("file_name").agg(max_by(struct("*"), "run"))
    latest_by_file = dict(latest_df.collect())
    run_id = history.version().additions + 1

    reports = run_concurrently(
        spark,
        [
            partial(_reload_table, database, latest_by_file, *item)
            for item in files_by_table.items()
        ],
    )
    report_df = create_small_dataframe(
        spark, [(run_id, *row) for row in sorted(chain(*reports))], HISTORY_SCHEMA
    )
    history.add(report_df.coalesce(1))
    return report_df


def _reload_table(
    database: Database, known: Mapping[str, Row], table: str, entries: list[FileEntry]
) -> list[tuple]:
    table_metadata = (
        database.table(table).version().note if database.owns(table) else {}
    )
    report_rows, source_found = [], False
    for entry in entries:
        digest = checksum(database.spark, entry)
        previous = known.get(entry.name)
        change = (
            "new"
            if previous is None
            else "same" if previous.checksum == digest else "changed"
        )
        version = (previous.version if previous else 0) + (change != "same")
        file_metadata = {
            "file_name": entry.name,
            "version": version,
            "checksum": digest,
        }

        status = previous.status if change == "same" else None
        needs_write = (
            not source_found and not file_metadata.items() <= table_metadata.items()
        )
        if status is None or (status == "loaded" and needs_write):
            status = ingest_file(database, entry, needs_write, file_metadata).status
        written = status == "loaded" and needs_write
        source_found |= status == "loaded"
        report_rows.append(
            (entry.name, table, status, entry.size, digest, change, version, written)
        )
    row_count = count_table_rows(database, table)
    return [(*row, row_count) for row in report_rows]
