"""Export the summary to CSV, and load it from the stored table or an export."""

from __future__ import annotations

from fnmatch import fnmatch
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marginwise.errors import InputError, MissingInputError
from marginwise.functions.csv_fields import null_if_missing
from marginwise.schemas import SUMMARY_SCHEMA, SUMMARY_TABLE
from marginwise.session import create_small_dataframe
from marginwise.sources import files
from marginwise.sources.csv_extract import read_extract, read_header
from marginwise.sources.database import Database

# Cap the part file size: names may contain line breaks, so each file is read by a single task.
ROWS_PER_EXPORT_FILE = 1_000_000

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_MARKERS = ("_SUCCESS", "_temporary")


class LoadedSummary(NamedTuple):
    rows: DataFrame
    source: Literal["table", "csv", "none"]


def write_summary_csv(summary_df: DataFrame, path: str) -> None:
    """Export the summary as a directory of CSV files, each with a header row.

    Overwrites a previous export at ``path``. Raises without writing if anything else is there.
    """
    spark = summary_df.sparkSession
    if files.exists(spark, path) and not _is_export_path(spark, path):
        raise InputError(f"{path} holds something other than an earlier export")
    summary_df.select(SUMMARY_SCHEMA.names).write.options(**_DIALECT).options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_EXPORT_FILE,
    ).csv(path, mode="overwrite")


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export directory, or a single CSV file with the summary's columns.

    CSV cannot distinguish an empty name or one like ``N/A`` from a missing one; all read as null.
    """
    if files.is_file(spark, path):
        return (
            read_extract(spark, path, SUMMARY_SCHEMA)
            .rows()
            .select(SUMMARY_SCHEMA.names)
        )
    summary_df = spark.read.options(**_DIALECT).csv(
        files.escape_glob(path),
        SUMMARY_SCHEMA,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return summary_df.withColumn("vendor_name", expr(null_if_missing("vendor_name")))


def stored_summary(database: Database) -> DataFrame:
    """Read the summary table, excluding internal columns used by merge and streaming jobs."""
    if not database.exists(SUMMARY_TABLE):
        raise MissingInputError(
            "Publish the summary first; missing tables", [SUMMARY_TABLE]
        )
    return database.read(SUMMARY_TABLE).select(SUMMARY_SCHEMA.names)


def load_summary(database: Database, fallback_csv: str | None = None) -> LoadedSummary:
    """Load the summary table if it exists, even when it is empty.

    Otherwise fall back to the CSV export, then to an empty DataFrame.
    """
    spark = database.spark
    if database.exists(SUMMARY_TABLE):
        return LoadedSummary(stored_summary(database), "table")
    if fallback_csv and files.is_complete(spark, fallback_csv):
        return LoadedSummary(read_summary_csv(spark, fallback_csv), "csv")
    return LoadedSummary(create_small_dataframe(spark, [], SUMMARY_SCHEMA), "none")


def _is_export_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains only complete or partial ``write_summary_csv`` output."""
    if files.is_file(spark, path):
        return False
    parts = [
        entry
        for entry in files.list_folder(spark, path)
        if entry.name not in _WRITE_MARKERS
    ]
    if not all(part.is_file and fnmatch(part.name, "part-*.csv") for part in parts):
        return False
    return not parts or read_header(spark, parts[0].path) == SUMMARY_SCHEMA.names
