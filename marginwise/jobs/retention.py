"""Move expired rows from the growing raw tables to their archive tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, trunc

from marginwise.functions.arithmetic import money_sum, coalesce_zero
from marginwise.operators.joins import union_all
from marginwise.schemas import DATE, RAW_DATES
from marginwise.session import run_concurrently
from marginwise.sources.database import Database, build_column_casts
from marginwise.sources.stored_table import Batch, StoredTable

log = logging.getLogger(__name__)

ARCHIVE_MONTH = "archive_month"
_TRIM_BATCH_KEY = "retention"
_MEASURE_COLUMNS = {
    "purchases": ("quantity", "dollars"),
    "store_sales": ("sales_quantity", "sales_dollars"),
    "vendor_invoice": ("quantity", "dollars"),
}


def archive_table_name(raw_table: str) -> str:
    return f"{raw_table}_archive"


def apply_retention(database: Database, cutoff: date) -> DataFrame:
    """Archive rows dated before ``cutoff`` and return each table's monthly live and archive totals.

    Rows without a business date fall back to their load date; rows with neither stay live.
    Archived rows are unchanged except for an added ``ARCHIVE_MONTH`` column, which their files are
    sorted by to enable data skipping. Externally supplied tables are never modified: their live
    rows are written to a managed table that shadows the original.
    """
    tasks = [
        partial(_apply_table_retention, database, name, cutoff) for name in RAW_DATES
    ]
    return union_all(run_concurrently(database.spark, tasks))


def _apply_table_retention(database: Database, name: str, cutoff: date) -> DataFrame:
    """Append expired rows to the archive, then delete them from the live table.

    The archive's commit metadata records the live table's state at the last append. If that state
    is unchanged, the previous run stopped before the delete, so its append is rolled back first.
    """
    df = database.raw_as_stored(name)
    archive = database.table(archive_table_name(name))
    live_table = database.table(database.stored_name(name) or name)
    live_state = _get_table_state(live_table)
    is_expired = coalesce(_retention_date(name, df) < cutoff, lit(False))
    expired_df = df.filter(is_expired).select(
        "*", _retention_month(name, df).alias(ARCHIVE_MONTH)
    )
    if not archive.exists():
        archive.commit(archive.stage(expired_df.limit(0)))
    elif archive.version().note == live_state:
        archive.take_back_addition()

    if not expired_df.isEmpty():
        sorted_df = expired_df.hint("rebalance", ARCHIVE_MONTH).sortWithinPartitions(
            ARCHIVE_MONTH
        )
        archive.add(sorted_df, note=live_state)
        if live_table.exists():
            live_table.rewrite(
                df.filter(~is_expired), Batch(_TRIM_BATCH_KEY, live_state["trims"] + 1)
            )
        else:
            live_table.commit(live_table.stage(df.filter(~is_expired)))
        df = live_table.read()
        log.info("Moved the rows of %s before %s to its archive", name, cutoff)
    return union_all(
        [
            _compute_monthly_totals(name, "live", df),
            _compute_monthly_totals(name, "archive", archive.read()),
        ]
    )


def _get_table_state(table: StoredTable) -> dict[str, int]:
    if not table.exists():
        return {"epoch": 0, "trims": 0}
    version = table.version()
    return {"epoch": version.epoch, "trims": version.batches.get(_TRIM_BATCH_KEY, 0)}


def _retention_date(name: str, df: DataFrame) -> Column:
    date_cols = [col for col in (RAW_DATES[name], "loaded_at") if col in df.columns]
    return coalesce(
        *[F.col(col).try_cast(DATE) for col in date_cols], lit(None).cast(DATE)
    )


def _retention_month(name: str, df: DataFrame) -> Column:
    return trunc(_retention_date(name, df), "month")


def _compute_monthly_totals(name: str, zone: str, df: DataFrame) -> DataFrame:
    quantity_col, dollars_col = _MEASURE_COLUMNS[name]
    label_cols = [lit(name).alias("table_name"), lit(zone).alias("zone")]
    return (
        df.withColumns(build_column_casts(name, df))
        .groupBy(*label_cols, _retention_month(name, df).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            coalesce_zero(F.sum(quantity_col)).alias("total_quantity"),
            coalesce_zero(money_sum(dollars_col)).alias("total_dollars"),
        )
    )
