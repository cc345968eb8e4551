"""Profiling, validation and reconciliation queries for the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginwise.jobs.profile import profile_database
from marginwise.jobs.retention import apply_retention
from marginwise.jobs.validate import validate_raw_tables
from marginwise.operators import explore, quality, reconciliation, summary
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    lazy_summary,
    raw_table,
    raw_tables,
    create_scratch_database,
    read_selected_raw_tables,
    summary_snapshot,
)
from marginwise.schemas import RAW_ALIASES, RAW_SCHEMAS
from marginwise.session import materialize

DEFAULT_VENDOR = 4466


def table_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the row count and columns of each raw table, and store a preview of each."""
    return profile_database(
        create_scratch_database(spark, data_dir), only=[*RAW_SCHEMAS, *RAW_ALIASES]
    )


def null_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count nulls per column in the raw tables and in the summary before and after cleaning."""
    raw = raw_tables(spark, data_dir)
    joined_df = materialize(summary.join_raw_tables(raw))
    summaries = {
        "summary_before_cleaning": joined_df,
        "summary_kpis_unguarded": summary.with_kpis(
            summary.clean_summary(joined_df), guarded=False
        ),
    }
    return explore.null_profile(raw.by_name() | summaries)


def approx_raw_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the range, approximate distinct count and quantiles of each measure column."""
    return explore.approx_raw_profile(raw_tables(spark, data_dir))


def approx_vendor_reach(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the number of distinct brands, stores and placements per vendor."""
    return explore.approx_vendor_reach(raw_table(spark, data_dir, "store_sales"))


def vendor_rows(
    spark: SparkSession,
    data_dir: Source,
    vendor: int = DEFAULT_VENDOR,
    limit: int = 500,
) -> DataFrame:
    """Return a limited number of one vendor's rows from each raw table."""
    return cast_decimals_to_double(
        explore.vendor_trail(raw_tables(spark, data_dir), vendor, limit)
    )


def vendor_purchases_by_price(
    spark: SparkSession, data_dir: Source, vendor: int = DEFAULT_VENDOR
) -> DataFrame:
    """Aggregate one vendor's units and spend by brand and unit price."""
    purchases_df = raw_table(spark, data_dir, "purchases")
    return cast_decimals_to_double(
        explore.vendor_purchases_by_price(purchases_df, vendor), "purchase_price"
    )


def vendor_sales_by_brand(
    spark: SparkSession, data_dir: Source, vendor: int = DEFAULT_VENDOR
) -> DataFrame:
    """Aggregate one vendor's sales by brand."""
    sales_df = raw_table(spark, data_dir, "store_sales")
    return cast_decimals_to_double(explore.vendor_sales_by_brand(sales_df, vendor))


def purchase_summary_by_brand(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return purchase totals joined to the price list on brand only."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "purchase_prices")
    return cast_decimals_to_double(explore.purchase_summary_by_brand(*tables))


def raw_validation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count raw rows by their first failed check and quarantine the invalid rows."""
    return validate_raw_tables(create_scratch_database(spark, data_dir))


def raw_retention(
    spark: SparkSession, data_dir: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Archive rows dated before ``cutoff`` and summarise live and archived rows by month."""
    return cast_decimals_to_double(
        apply_retention(create_scratch_database(spark, data_dir), cutoff)
    )


def raw_key_violations(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find duplicate keys in the price list and the invoices."""
    tables = read_selected_raw_tables(
        spark, data_dir, "purchase_prices", "vendor_invoice"
    )
    return quality.find_key_violations(*tables)


def summary_checks(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count invalid or potentially misleading summary rows per data quality check."""
    return cast_decimals_to_double(
        quality.summary_checks(summary_snapshot(spark, data_dir, "*"))
    )


def summary_reconciliation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Break down differences between each vendor's summary and raw spend and sales by cause."""
    raw = raw_tables(spark, data_dir)
    return cast_decimals_to_double(
        reconciliation.reconcile_summary(raw, lazy_summary(spark, data_dir))
    )


def invoice_reconciliation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Reconcile each order's purchase lines against its invoices."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "vendor_invoice")
    return cast_decimals_to_double(reconciliation.reconcile_invoices(*tables))
