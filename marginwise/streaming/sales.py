"""Tables maintained incrementally from the sales line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when
from pyspark.sql.streaming import StreamingQuery

from marginwise.functions.arithmetic import all_not_null, money_sum, coalesce_zero
from marginwise.operators import summary
from marginwise.operators.joins import sum_by_key
from marginwise.schemas import (
    DATE,
    INTEGER,
    MONEY_TOTAL,
    PAIR_KEY,
    RAW_SCHEMAS,
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
    RawTables,
    make_schema,
)
from marginwise.session import create_small_dataframe
from marginwise.sources.database import Database
from marginwise.sources.merge_table import MergeTable
from marginwise.streaming.runner import start_merge_query

_DAILY_KEY = ["sales_date", "vendor_no"]
_DAILY_SCHEMA = make_schema(
    vendor_no=INTEGER,
    sales_date=DATE,
    line_count=INTEGER,
    sales_quantity=INTEGER,
    sales_dollars=MONEY_TOTAL,
    late_lines=INTEGER,
    late_dollars=MONEY_TOTAL,
)


def live_summary(database: Database) -> MergeTable:
    """Return the summary table maintained by ``keep_summary_current``."""
    return MergeTable(database, SUMMARY_TABLE, SUMMARY_SCHEMA, PAIR_KEY)


def daily_vendor_sales(database: Database) -> MergeTable:
    """Return the table maintained by ``keep_daily_sales_current``."""
    return MergeTable(database, "daily_vendor_sales", _DAILY_SCHEMA, _DAILY_KEY)


def keep_summary_current(
    database: Database, sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add incoming sales to the summary totals by vendor and brand, and recompute the KPIs.

    On the first run, the summary is initialized with no sales from the database's purchases,
    price list and invoices. Sales with no matching summary row are ignored.
    """
    table = live_summary(database)
    if not table.exists():
        static_tables = {
            name: database.raw(name) for name in RAW_SCHEMAS if name != "store_sales"
        }
        empty_sales = create_small_dataframe(
            database.spark, [], RAW_SCHEMAS["store_sales"]
        )
        table.create(
            summary.build_summary(RawTables(store_sales=empty_sales, **static_tables))
        )
    return start_merge_query(
        sales, table, _aggregate_batch_sales, _merge_sales_totals, interval
    )


def keep_daily_sales_current(
    database: Database,
    sales: DataFrame,
    late_after_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily sales totals per vendor, updating earlier days as late data arrives.

    Rows loaded more than ``late_after_days`` after their sales date are also counted separately,
    which indicates how complete the totals for recent days are likely to be.
    """
    is_late = datediff(col("loaded_at").cast("date"), "sales_date") > late_after_days

    def aggregate_daily_sales(batch: DataFrame) -> DataFrame:
        lines = batch.withColumn("late_dollars", when(is_late, col("sales_dollars")))
        return lines.groupBy(_DAILY_KEY).agg(
            count("*").alias("line_count"),
            coalesce_zero(F.sum("sales_quantity")).alias("sales_quantity"),
            coalesce_zero(money_sum("sales_dollars")).alias("sales_dollars"),
            count_if(is_late).alias("late_lines"),
            coalesce_zero(money_sum("late_dollars")).alias("late_dollars"),
        )

    return start_merge_query(
        sales.filter(all_not_null(*_DAILY_KEY)),
        daily_vendor_sales(database),
        aggregate_daily_sales,
        lambda stored, changes: sum_by_key([stored, changes], _DAILY_KEY),
        interval,
    )


def _aggregate_batch_sales(batch: DataFrame) -> DataFrame:
    return summary.sales_by_vendor_brand(batch).select(
        col("vendor_no").alias("vendor_number"),
        "brand",
        struct(*summary.SALES_TOTALS).alias("new"),
    )


def _merge_sales_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    totals = {
        name: col(name) + coalesce_zero(f"new.{name}") for name in summary.SALES_TOTALS
    }
    return summary.with_kpis(stored.join(new, PAIR_KEY, "left").withColumns(totals))
