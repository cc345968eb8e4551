"""Build the summary from the raw tables and publish its variants."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginwise.errors import MissingInputError
from marginwise.jobs.ingest import ingest_folder
from marginwise.operators import summary
from marginwise.schemas import SUMMARY_TABLE, canonical_table_name
from marginwise.session import run_concurrently, materialize
from marginwise.sources import csv_extract, files, summary_store
from marginwise.sources.database import Database

log = logging.getLogger(__name__)

UNGUARDED_TABLE = f"{SUMMARY_TABLE}_unguarded"
TYPED_TABLE = f"{SUMMARY_TABLE}_typed"
REJECTED_TABLE = f"{SUMMARY_TABLE}_rejected"


def publish_summary(database: Database) -> DataFrame:
    """Overwrite the summary table with a new snapshot and return the stored result.

    Missing raw tables or columns are reported before anything is written.
    """
    return _publish_table(
        database, SUMMARY_TABLE, summary.build_summary(database.raw_tables())
    )


def publish_unguarded_summary(database: Database) -> DataFrame:
    """Write the exploratory summary, which has no division-by-zero guards, to a separate table."""
    summary_df = summary.build_summary(database.raw_tables(), guarded=False)
    return _publish_table(database, UNGUARDED_TABLE, summary_df)


def publish_typed_summary(database: Database) -> DataFrame:
    """Write the summary with fixed-width types and one row per vendor and brand.

    Parquet does not enforce key or length constraints, so rows are validated first. Invalid rows
    are written unchanged to ``REJECTED_TABLE`` with their reasons; values are never truncated.
    """
    summary_df = materialize(summary.build_summary(database.raw_tables()))
    checked_df = summary.with_rejection_reason(summary_df)
    is_valid = col("reason") == ""
    valid_df = summary.with_declared_types(checked_df.filter(is_valid))
    published_df, _ = run_concurrently(
        database.spark,
        [
            lambda: _publish_table(database, TYPED_TABLE, valid_df),
            lambda: _publish_table(
                database, REJECTED_TABLE, checked_df.filter(~is_valid)
            ),
        ],
    )
    return published_df


def export_summary(database: Database, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` with the stored summary, then read it back."""
    summary_store.write_summary_csv(summary_store.stored_summary(database), path)
    log.info("Exported %s to %s", SUMMARY_TABLE, path)
    return summary_store.read_summary_csv(database.spark, path)


def refresh_summary(database: Database, folder: str) -> DataFrame:
    """Publish the summary, first ingesting the extracts in ``folder`` if a raw table is missing.

    Ingestion is skipped once all raw tables exist, even if files have changed, so a run interrupted
    after ingestion resumes at the summary step. Use ``ingest_folder`` to load new extracts.
    """
    if missing_tables := database.missing_raw_tables():
        spark = database.spark
        extracts = (
            csv_extract.list_extracts(spark, folder)
            if files.exists(spark, folder)
            else []
        )
        available = {
            canonical_table_name(csv_extract.table_name(entry.name))
            for entry in extracts
        }
        if missing_extracts := set(missing_tables) - available:
            raise MissingInputError(
                f"No CSV file in {folder} for the raw tables", missing_extracts
            )
        ingest_folder(database, folder)
        if missing_tables := database.missing_raw_tables():
            raise MissingInputError(
                "Raw tables still missing after ingestion", missing_tables
            )
    return publish_summary(database)


def _publish_table(database: Database, table_name: str, df: DataFrame) -> DataFrame:
    published_df = database.replace(table_name, df)
    if log.isEnabledFor(logging.INFO):
        log.info("Published %d rows as %s", published_df.count(), table_name)
    return published_df
