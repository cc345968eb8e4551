"""Building, publishing and querying the vendor and brand summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marginwise.jobs import incremental, price_changes, publish
from marginwise.operators import summary
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    create_published_database,
    raw_table,
    raw_tables,
    create_scratch_database,
    read_selected_raw_tables,
)

# Aggregate sales before the join to limit skew: a hot product is reduced to one row per store.
LOSS_MAKING_SALES_BY_STORE = """
WITH sold AS (
    SELECT vendor_no, brand, store, count(*) AS line_count, sum(sales_dollars) AS sales_dollars
    FROM store_sales
    GROUP BY vendor_no, brand, store
)
SELECT store,
       sum(line_count) AS line_count,
       count(DISTINCT brand) AS brands,
       sum(sales_dollars) AS sales_dollars
FROM sold
WHERE (vendor_no, brand) IN (
    SELECT vendor_number, brand
    FROM vendor_sales_summary
    WHERE profit_margin < :max_margin AND vendor_name <> :unknown_name
)
GROUP BY store
"""


def freight_by_vendor(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the total freight billed by each vendor."""
    return cast_decimals_to_double(
        summary.freight_by_vendor(raw_table(spark, data_dir, "vendor_invoice"))
    )


def sales_by_vendor_brand(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate units, revenue, prices and excise tax by vendor and brand."""
    return cast_decimals_to_double(
        summary.sales_by_vendor_brand(raw_table(spark, data_dir, "store_sales"))
    )


def purchase_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate purchases of price-listed products by vendor, name and brand (summary step 1)."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "purchase_prices")
    return cast_decimals_to_double(summary.purchase_summary(*tables))


def vendor_brand_join(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join purchases to sales and freight, preserving nulls (summary step 2)."""
    return cast_decimals_to_double(summary.join_raw_tables(raw_tables(spark, data_dir)))


def summary_clean(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fill nulls and trim names (summary step 3)."""
    return cast_decimals_to_double(
        summary.clean_summary(summary.join_raw_tables(raw_tables(spark, data_dir)))
    )


def summary_kpis(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Add profit and ratio columns without writing the result (summary step 4)."""
    return cast_decimals_to_double(summary.build_summary(raw_tables(spark, data_dir)))


def vendor_sales_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish the summary and read it back."""
    return cast_decimals_to_double(
        publish.publish_summary(create_scratch_database(spark, data_dir))
    )


def summary_kpis_unguarded(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish and return the exploratory summary, where division by zero gives infinity or null."""
    return cast_decimals_to_double(
        publish.publish_unguarded_summary(create_scratch_database(spark, data_dir))
    )


def summary_typed_table(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish and return the summary rows that satisfy the declared types and key constraint."""
    return publish.publish_typed_summary(create_scratch_database(spark, data_dir))


def summary_csv_export(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Export the summary to CSV and read it back."""
    database = create_published_database(spark, data_dir)
    return cast_decimals_to_double(
        publish.export_summary(database, f"{database.location}/export")
    )


def summary_incremental_merge(
    spark: SparkSession, data_dir: Source, cutoff: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Build the summary as of ``cutoff``, then incrementally merge the rows loaded since."""
    database = create_scratch_database(spark, data_dir)
    base, new_rows = incremental.split_raw_tables(database.raw_tables(), cutoff)
    incremental_summary = incremental.IncrementalSummary(database)
    incremental_summary.store_base(base)
    return cast_decimals_to_double(
        incremental_summary.merge(f"since-{cutoff.isoformat()}", new_rows)
    )


def summary_price_list_merge(
    spark: SparkSession, data_dir: Source, cutoff: datetime = datetime(2026, 1, 16)
) -> DataFrame:
    """Merge price-list changes into the summary in two batches, split at load time ``cutoff``."""
    database = create_scratch_database(spark, data_dir)
    before_cutoff_df, since_cutoff_df = incremental.split_by_load_time(
        database.read("price_list_changes"), cutoff
    )
    price_changes.merge_price_changes(
        database, before_cutoff_df, f"before-{cutoff.isoformat()}"
    )
    merged_df = price_changes.merge_price_changes(
        database, since_cutoff_df, f"since-{cutoff.isoformat()}"
    )
    return cast_decimals_to_double(merged_df)


def sql_query(
    spark: SparkSession,
    data_dir: Source,
    max_margin: float = 0.0,
    unknown_name: str = "0",
) -> DataFrame:
    """Run a parameterised SQL query that aggregates sales of loss-making products by store."""
    parameters = {"max_margin": max_margin, "unknown_name": unknown_name}
    database = create_published_database(spark, data_dir)
    return cast_decimals_to_double(database.sql(LOSS_MAKING_SALES_BY_STORE, parameters))
