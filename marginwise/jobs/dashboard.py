"""Write the dashboard data for a filter selection to ``dashboard_<name>`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marginwise.errors import MissingInputError
from marginwise.operators import dashboard
from marginwise.operators.dashboard import Selection
from marginwise.operators.joins import union_all
from marginwise.schemas import SUMMARY_TABLE
from marginwise.session import run_concurrently, materialize
from marginwise.sources.database import Database
from marginwise.sources.summary_store import load_summary

log = logging.getLogger(__name__)

DRILLDOWN_BRANDS = 15

_SPEND_COLUMN = "total_purchase_dollars"
_DISPLAY_COLUMNS = (
    "rank",
    "vendor_number",
    "vendor_name",
    "brand",
    _SPEND_COLUMN,
    "total_sales_dollars",
    "gross_profit",
    "profit_margin",
    "stock_turnover",
)


def snapshot_dashboard(
    database: Database,
    selection: Selection | None = None,
    drill_into: str | None = None,
    fallback_csv: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard tables and return the ranked panel rows.

    Writes ``filter_options``, the filtered ``rows``, the full ``vendor_rollup`` and
    ``brand_rollup``, the KPI ``cards``, ``vendor_cards`` and ``panels``. The last two drill down
    into the vendor named ``drill_into``, defaulting to the top vendor by sales. A selection that
    matches no rows writes empty tables so that no stale data is shown.
    """
    summary_df = _summary(database, fallback_csv)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return database.replace(f"dashboard_{name}", df)

    def write_selection_tables() -> DataFrame:
        filtered_df = write_table(
            "rows", dashboard.apply_selection(summary_df, selection)
        )
        vendors_df, brands_df, cards_df = run_concurrently(
            database.spark,
            [
                lambda: write_table(
                    "vendor_rollup", dashboard.vendor_rollup(filtered_df)
                ),
                lambda: write_table(
                    "brand_rollup", dashboard.brand_rollup(filtered_df)
                ),
                lambda: write_table("cards", _build_kpi_cards(filtered_df)),
            ],
        )
        vendor_cards_df = write_table(
            "vendor_cards", dashboard.vendor_cards(vendors_df, drill_into)
        )
        _warn_if_empty(cards_df, vendor_cards_df, selection, drill_into)
        return write_table(
            "panels",
            _build_panels(
                filtered_df, vendors_df, brands_df, cards_df, vendor_cards_df
            ),
        )

    panels_df, _ = run_concurrently(
        database.spark,
        [
            write_selection_tables,
            lambda: write_table("filter_options", dashboard.filter_options(summary_df)),
        ],
    )
    return panels_df


def export_selection(
    database: Database,
    selection: Selection | None = None,
    drill_into: str | None = None,
    fallback_csv: str | None = None,
) -> DataFrame:
    """Overwrite the display-formatted tables for a selection and return all panel rows.

    Writes the full ``audit`` table and the ``display`` panels: the KPI 'cards', the 'vendor_cards'
    and full 'drilldown' for ``drill_into``, and the main 'audit' columns.
    """
    filtered_df = dashboard.apply_selection(_summary(database, fallback_csv), selection)
    audit_df, cards_df, vendor_cards_df = run_concurrently(
        database.spark,
        [
            lambda: database.replace(
                "dashboard_audit", dashboard.audit_report(filtered_df)
            ),
            lambda: materialize(
                _build_kpi_cards(filtered_df).withColumnRenamed(
                    "avg_margin", "profit_margin"
                )
            ),
            lambda: materialize(
                dashboard.vendor_cards(dashboard.vendor_rollup(filtered_df), drill_into)
            ),
        ],
    )
    _warn_if_empty(cards_df, vendor_cards_df, selection, drill_into)
    first_rank = lit(1).cast("long")
    metric_dfs = {
        "cards": cards_df.withColumn("rank", first_rank),
        "vendor_cards": vendor_cards_df.withColumn("rank", first_rank).drop(
            "vendor_number", _SPEND_COLUMN
        ),
        "drilldown": dashboard.vendor_drilldown(filtered_df, vendor_cards_df),
    }
    formatted_dfs = {
        name: dashboard.format_for_display(df) for name, df in metric_dfs.items()
    }
    panels_df = union_all(
        df.select(
            lit(name).alias("panel"), *filter(_DISPLAY_COLUMNS.__contains__, df.columns)
        )
        for name, df in (formatted_dfs | {"audit": audit_df}).items()
    )
    return database.replace(
        "dashboard_display", panels_df.select("panel", *_DISPLAY_COLUMNS)
    )


def _summary(database: Database, fallback_csv: str | None) -> DataFrame:
    summary_df, source = load_summary(database, fallback_csv)
    if source == "none":
        raise MissingInputError(
            "Neither a table nor a CSV export exists for", [SUMMARY_TABLE]
        )
    log.info("Reading the summary from its %s", source)
    return summary_df


def _build_kpi_cards(df: DataFrame) -> DataFrame:
    return dashboard.kpi_totals(df).filter(col("row_count") > 0)


def _warn_if_empty(
    cards_df: DataFrame,
    vendor_cards_df: DataFrame,
    selection: Selection | None,
    drill_into: str | None,
) -> None:
    if not vendor_cards_df.isEmpty():
        return
    if cards_df.isEmpty():
        log.warning("No summary rows match %s", selection or Selection())
    else:
        log.warning("No selected row has the vendor name %r", drill_into)


def _build_panels(
    filtered_df: DataFrame,
    vendors_df: DataFrame,
    brands_df: DataFrame,
    cards_df: DataFrame,
    vendor_cards_df: DataFrame,
) -> DataFrame:
    def build_panel(
        name: str, df: DataFrame, label_col: Column, margin_col: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("panel"),
            col("rank").cast("long"),
            label_col.cast("string").alias("label"),
            "total_sales_dollars",
            "gross_profit",
            col(margin_col).alias("margin"),
        )

    brand_col = col("brand")
    vendor_col = col("vendor_name")
    totals_df = cards_df.withColumn("rank", lit(1))
    drilldown_df = dashboard.vendor_drilldown(
        filtered_df, vendor_cards_df, k=DRILLDOWN_BRANDS
    )
    return union_all(
        [
            build_panel("totals", totals_df, lit("All"), "avg_margin"),
            build_panel(
                "top_vendors",
                dashboard.vendor_leaderboard(vendors_df),
                vendor_col,
                "profit_margin",
            ),
            build_panel(
                "brand_mix", dashboard.brand_mix(brands_df), brand_col, "avg_margin"
            ),
            build_panel(
                "brand_profit",
                dashboard.top_brands_by_profit(brands_df),
                brand_col,
                "avg_margin",
            ),
            build_panel("drilldown", drilldown_df, brand_col, "profit_margin"),
        ]
    )
