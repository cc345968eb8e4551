"""Shared helpers for loading inputs and formatting results in the built-in queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from marginwise.jobs.publish import publish_summary
from marginwise.operators.summary import build_summary
from marginwise.schemas import SUMMARY_TABLE, RawTables
from marginwise.session import run_concurrently, materialize, new_scratch_path
from marginwise.sources.database import Database
from marginwise.sources.summary_store import stored_summary

# A directory of tables, or a database that may also read from another database.
Source = str | Database


def open_database(spark: SparkSession, data_dir: Source) -> Database:
    return data_dir if isinstance(data_dir, Database) else Database(spark, data_dir)


def create_scratch_database(
    spark: SparkSession, data_dir: Source | None = None
) -> Database:
    """Create a database in the shared directory that reads its raw tables from ``data_dir``."""
    return Database(spark, new_scratch_path(spark, "database"), data_dir)


def create_published_database(spark: SparkSession, data_dir: Source) -> Database:
    """Create a scratch database and publish the summary to it."""
    database = create_scratch_database(spark, data_dir)
    publish_summary(database)
    return database


def raw_table(spark: SparkSession, data_dir: Source, name: str) -> DataFrame:
    return open_database(spark, data_dir).raw(name)


def read_selected_raw_tables(
    spark: SparkSession, data_dir: Source, *names: str
) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(raw_table, spark, data_dir, name) for name in names]
    )


def raw_tables(spark: SparkSession, data_dir: Source) -> RawTables:
    return open_database(spark, data_dir).raw_tables()


def lazy_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the published summary if it exists, otherwise a lazy plan that builds it.

    Spark prunes joins from the plan when their columns are unused.
    """
    database = open_database(spark, data_dir)
    if database.exists(SUMMARY_TABLE):
        return stored_summary(database)
    return build_summary(database.raw_tables())


def summary_snapshot(spark: SparkSession, data_dir: Source, *columns: str) -> DataFrame:
    """Select summary columns for reuse, materializing them if the summary is not published."""
    df = lazy_summary(spark, data_dir).select(*columns)
    return (
        df if open_database(spark, data_dir).exists(SUMMARY_TABLE) else materialize(df)
    )


def cast_decimals_to_double(df: DataFrame, *exclude_cols: str) -> DataFrame:
    """Cast all decimal columns to double, except those in ``exclude_cols``."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name in decimal_cols
            if name not in exclude_cols
        }
    )
