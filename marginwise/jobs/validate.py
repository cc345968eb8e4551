"""Validate the raw tables before the summary is built."""

from __future__ import annotations

import logging
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marginwise.operators import quality
from marginwise.schemas import INTEGER, TEXT, make_schema
from marginwise.session import run_concurrently, create_small_dataframe
from marginwise.sources.database import Database, build_column_casts

log = logging.getLogger(__name__)

REPORT_SCHEMA = make_schema(table_name=TEXT, status=TEXT, row_count=INTEGER)


def quarantine_table_name(raw_table: str) -> str:
    return f"{raw_table}_quarantine"


def unconverted_table_name(raw_table: str) -> str:
    return f"{raw_table}_unconverted"


def validate_raw_tables(database: Database) -> DataFrame:
    """Copy each raw table's invalid rows to its quarantine table and return row counts by status.

    Raw tables are not modified. Each is scanned once: failures are counted from the quarantine
    table, and the total row count comes from the Parquet footers. If a table already has a
    ``status`` column, it is preserved and the validation result is named ``check_status``.

    Unparseable dates such as ``03/01/2025`` do not fail validation, but are read as null and
    excluded from date-based analyses. Their counts are written to the table named by
    ``unconverted_table_name``, and a warning is logged.
    """
    tables = database.raw_tables(quality.CHECKED_COLUMNS).by_name()
    reports = run_concurrently(
        database.spark,
        [partial(_validate_table, database, *item) for item in tables.items()],
    )
    return create_small_dataframe(database.spark, chain(*reports), REPORT_SCHEMA)


def _validate_table(
    database: Database, name: str, table: DataFrame
) -> list[tuple[str, str, int]]:
    _report_cast_failures(database, name)
    status_col = "status"
    while status_col in map(str.lower, table.columns):
        status_col = f"check_{status_col}"
    invalid_df = table.withColumn(status_col, quality.validation_status(name)).filter(
        col(status_col) != quality.OK
    )
    quarantined_df = database.replace(quarantine_table_name(name), invalid_df)
    counts = dict(quarantined_df.groupBy(status_col).count().collect())
    counts[quality.OK] = table.count() - sum(counts.values())
    log.info("Checked %s: %s", name, counts)
    return [(name, status, count) for status, count in sorted(counts.items()) if count]


def _report_cast_failures(database: Database, name: str) -> None:
    raw_df = database.raw_as_stored(name)
    failure_cols = [
        when(cast_expr.isNull(), col(column).cast(TEXT)).alias(column)
        for column, cast_expr in build_column_casts(name, raw_df).items()
    ]
    if not failure_cols:
        return
    failures_df = (
        raw_df.select(failure_cols).unpivot([], None, "column_name", "value").dropna()
    )
    counts_df = failures_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
    (total,) = (
        database.replace(unconverted_table_name(name), counts_df)
        .agg(F.sum("row_count"))
        .first()
    )
    if total:
        log.warning(
            "%d values of %s read as null; see %s",
            total,
            name,
            unconverted_table_name(name),
        )
