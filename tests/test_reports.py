"""Tests for the jobs that write report tables and dashboard panels."""

import pytest

from marginwise.errors import MissingInputError
from marginwise.jobs.dashboard import export_selection, snapshot_dashboard
from marginwise.jobs.report import answer_business_questions, report_table_name
from marginwise.operators.dashboard import Selection
from marginwise.schemas import SUMMARY_TABLE
from marginwise.sources.summary_store import write_summary_csv
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("job", [answer_business_questions, snapshot_dashboard])
def test_missing_summary_raises(shop, job):
    with pytest.raises(MissingInputError, match=SUMMARY_TABLE):
        job(shop)


def test_rerun_overwrites_all_report_tables(shop, shop_summary):
    shop.replace(SUMMARY_TABLE, shop_summary.filter("vendor_number = 4"))
    assert answer_business_questions(shop).first().top_vendor_name == "Cedar"

    shop.replace(SUMMARY_TABLE, shop_summary)
    kpis_df = answer_business_questions(shop).drop("correlation", "change_per_doubling")
    assert_rows_equal(
        kpis_df,
        [(7, 4, "Alder", 10, 1000, 100, 3, 1, None, None, 1, 415, 87.5 / 3, -200 / 3)],
    )
    row_counts = {
        "quality_snapshot": 2,
        "top_vendors": 4,
        "top_brands": 4,
        "spend_pareto": 4,
        "spend_concentration": 1,
        "promotion_candidates": 1,
        "promotion_thresholds": 1,
        "purchase_sample": 8,
        "scatter_points": 10,
        "price_fit": 1,
        "price_curve": 200,
        "quantity_bands": 3,
        "optimal_band": 0,
        "low_turnover_vendors": 1,
        "locked_capital": 3,
        "vendor_tiers": 4,
        "tier_distribution": 200,
        "tier_intervals": 2,
    }
    assert {
        name: shop.read(report_table_name(name)).count() for name in row_counts
    } == row_counts


def test_dashboard_applies_selection_and_clears_stale_rows(
    database, shop_summary, tmp_path, caplog
):
    csv_path = str(tmp_path / "export")
    write_summary_csv(shop_summary, csv_path)

    def get_row_counts():
        names = ("filter_options", "rows", "vendor_rollup", "brand_rollup", "panels")
        return [database.read(f"dashboard_{name}").count() for name in names]

    panels_df = snapshot_dashboard(
        database, Selection(["Alder", "Birch"]), "Birch", csv_path
    )
    assert_rows_equal(
        panels_df.filter("panel IN ('totals', 'drilldown')"),
        [("totals", 1, "All", 960, 280, 87.5 / 3), ("drilldown", 1, "20", 160, 80, 50)],
    )
    assert get_row_counts() == [11, 3, 2, 3, 10]
    assert database.read("dashboard_cards").first().total_purchase_dollars == 680
    assert database.read("dashboard_vendor_cards").first().stock_turnover == 1.25

    snapshot_dashboard(database, Selection(brands=[999]), fallback_csv=csv_path)
    assert get_row_counts() == [11, 0, 0, 0, 0]
    assert "No summary rows match" in caplog.text


def test_export_selection_formats_values_for_display(database, shop_summary, caplog):
    database.replace(SUMMARY_TABLE, shop_summary)
    selection = Selection(["Alder", "Birch"], min_margin=37.5)
    birch = (2, "Birch", 20, "$80", "$160", "$80", "50.0%", "1.25x")
    common_rows = [
        ("cards", 1, None, None, None, "$580", "$960", "$380", "43.8%", None),
        ("audit", 1, 1, "Alder", 10, "$500", "$800", "$300", "37.5%", "0.83x"),
        ("audit", 2, *birch),
    ]
    vendor_rows = [
        ("vendor_cards", 1, None, "Birch", None, None, *birch[4:]),
        ("drilldown", 1, *birch),
    ]
    assert_rows_equal(
        export_selection(database, selection, "Birch"), common_rows + vendor_rows
    )
    assert database.read("dashboard_audit").columns == ["rank", *shop_summary.columns]
    assert_rows_equal(export_selection(database, selection, "Cedar"), common_rows)
    assert "'Cedar'" in caplog.text
    assert export_selection(database, Selection(brands=[999])).isEmpty()
