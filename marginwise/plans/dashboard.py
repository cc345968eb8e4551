"""Queries for dashboard panels and tables, using the default or a custom filter selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwise.jobs.dashboard import export_selection, snapshot_dashboard
from marginwise.operators import dashboard, performance
from marginwise.operators.dashboard import Selection
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    lazy_summary,
    create_published_database,
    summary_snapshot,
)
from marginwise.session import materialize
from marginwise.sources.summary_store import stored_summary

_DEFAULT_SELECTION = Selection()
_LEADERS_MIN_MARGIN = 20


def distinct_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the vendor names and brands available as filter options."""
    return dashboard.filter_options(lazy_summary(spark, data_dir))


def summary_filter(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Apply the default selection and two based on the top ten vendors and brands by sales."""
    summary = summary_snapshot(spark, data_dir, "*")
    top_vendors, top_brands = (
        _collect_top_sellers(summary, column) for column in ("vendor_name", "brand")
    )
    selections = {
        "default": Selection(),
        "vendors": Selection(top_vendors, min_margin=_LEADERS_MIN_MARGIN),
        "vendors_and_brands": Selection(top_vendors, top_brands, min_margin=0),
    }
    return cast_decimals_to_double(dashboard.apply_selections(summary, selections))


def kpi_totals(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return the KPI card values: sales, profit, spend and mean margin."""
    return cast_decimals_to_double(
        dashboard.kpi_totals(_load_filtered_summary(spark, data_dir, selection))
    )


def vendor_rollup(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return totals, margin and turnover per vendor."""
    return cast_decimals_to_double(
        dashboard.vendor_rollup(_load_filtered_summary(spark, data_dir, selection))
    )


def brand_rollup(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return totals and mean margin per brand."""
    return cast_decimals_to_double(
        dashboard.brand_rollup(_load_filtered_summary(spark, data_dir, selection))
    )


def vendor_leaderboard(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return the top twelve vendors by sales."""
    vendors = dashboard.vendor_rollup(
        _load_filtered_summary(spark, data_dir, selection)
    )
    return cast_decimals_to_double(dashboard.vendor_leaderboard(vendors))


def brand_mix(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return the top fifteen brands by sales and their combined total."""
    brands = dashboard.brand_rollup(_load_filtered_summary(spark, data_dir, selection))
    return cast_decimals_to_double(
        dashboard.brand_mix(brands.drop("total_purchase_dollars", "avg_margin"))
    )


def top_brands_by_profit(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return the top ten brands by gross profit."""
    brands = dashboard.brand_rollup(_load_filtered_summary(spark, data_dir, selection))
    return cast_decimals_to_double(dashboard.top_brands_by_profit(brands))


def vendor_drilldown(
    spark: SparkSession,
    data_dir: Source,
    selection: Selection = _DEFAULT_SELECTION,
    vendor_name: str | None = None,
) -> DataFrame:
    """Return the brands and KPIs for ``vendor_name``, defaulting to the top vendor by sales."""
    filtered = materialize(_load_filtered_summary(spark, data_dir, selection))
    return cast_decimals_to_double(
        dashboard.vendor_drilldown(
            filtered, dashboard.vendor_rollup(filtered), vendor_name
        )
    )


def audit_report(
    spark: SparkSession, data_dir: Source, selection: Selection = _DEFAULT_SELECTION
) -> DataFrame:
    """Return all selected rows, ranked by sales and formatted for display."""
    summary = summary_snapshot(spark, data_dir, "*")
    return dashboard.audit_report(dashboard.apply_selection(summary, selection))


def dashboard_snapshot(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Write a dashboard snapshot and return the entries for all panels."""
    return cast_decimals_to_double(
        snapshot_dashboard(create_published_database(spark, data_dir))
    )


def dashboard_selection_export(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Export KPIs, a drill-down and the audit table as text for the top ten vendors' high-margin rows."""
    database = create_published_database(spark, data_dir)
    summary = stored_summary(database)
    selection = Selection(
        _collect_top_sellers(summary, "vendor_name"), min_margin=_LEADERS_MIN_MARGIN
    )
    (drilldown_vendor,) = (
        dashboard.apply_selection(summary, selection).agg(F.max("vendor_name")).first()
    )
    return export_selection(database, selection, drilldown_vendor)


def _collect_top_sellers(summary: DataFrame, column: str) -> list:
    return [row[column] for row in performance.sales_leaders(summary, column).collect()]


def _load_filtered_summary(
    spark: SparkSession, data_dir: Source, selection: Selection
) -> DataFrame:
    return dashboard.apply_selection(lazy_summary(spark, data_dir), selection)
