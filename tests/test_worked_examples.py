"""Small synthetic test cases with manually calculated results, covering ties and boundary values."""

import math
from datetime import date

import pytest

from marginwise.jobs.validate import (
    quarantine_table_name,
    unconverted_table_name,
    validate_raw_tables,
)
from marginwise.models.demand import forecast_brand_demand
from marginwise.models.robust_fit import robust_price_fit
from marginwise.models.unit_price import fit_unit_prices
from marginwise.operators import (
    dashboard,
    explore,
    inventory,
    performance,
    pricing,
    quality,
    reconciliation,
    trends,
    vendors,
)
from marginwise.plans import streams
from tests.comparison import assert_rows_equal
from tests.tables import make_df, rows, write_raw_tables


@pytest.fixture
def table(spark):
    return lambda name, columns, *values: make_df(spark, name, rows(columns, *values))


@pytest.fixture
def summary(table):
    return table(
        "summary",
        "vendor_number vendor_name brand total_sales_dollars total_purchase_dollars gross_profit "
        "profit_margin total_purchase_quantity total_sales_quantity",
        (1, "ash", 9, 100, 50, 50, 50.0, 10, 10),
        (2, "Ash", 10, 100, 80, 20, 20.0, 8, 4),
        (3, "Ash", 10, 300, 270, 30, 10.0, 27, 23),
        (4, "", 11, 100, 200, -100, -100.0, 10, 4),
        (5, "0", 9, 10, 30, -20, -200.0, 0, 1),
    )


def test_vendor_profit_report_ranks_by_profit_then_name_code_point(summary):
    assert_rows_equal(
        performance.vendor_profit_report(summary),
        [(1, "Ash", 400, 50, 15), (2, "ash", 100, 50, 50), (3, "0", 10, -20, -200)]
        + [(4, "", 100, -100, -100)],
    )


def test_filter_options_rank_brands_numerically(summary):
    assert_rows_equal(
        dashboard.filter_options(summary),
        [
            ("brand", value, rank)
            for rank, value in enumerate(["9", "10", "11"], start=1)
        ]
        + [
            ("vendor_name", value, rank)
            for rank, value in enumerate(["", "0", "Ash", "ash"], 1)
        ],
    )


def test_brand_panels_include_margin_of_exactly_minus_100(summary):
    brands_df = dashboard.brand_rollup(dashboard.apply_selection(summary))
    assert_rows_equal(
        brands_df,
        [(9, 100, 50, 50, 50), (10, 400, 350, 50, 15), (11, 100, 200, -100, -100)],
    )
    mix_df = dashboard.brand_mix(brands_df, k=2).select(
        "rank", "brand", "mix_total_sales"
    )
    assert_rows_equal(mix_df, [(1, 10, 500), (2, 9, 500)])
    assert_rows_equal(
        dashboard.top_brands_by_profit(brands_df),
        [(1, 10, 50, 400, 15), (2, 9, 50, 100, 50), (3, 11, -100, 100, -100)],
    )


def test_leaderboard_breaks_ties_by_vendor_number(summary):
    assert_rows_equal(
        dashboard.vendor_leaderboard(
            dashboard.vendor_rollup(dashboard.apply_selection(summary)), k=3
        ),
        [
            (1, 3, "Ash", 300, 30, 10),
            (2, 1, "ash", 100, 50, 50),
            (3, 2, "Ash", 100, 20, 20),
        ],
    )


def test_locked_capital_cumulative_share_excludes_later_tied_rows(summary):
    pareto_df = inventory.locked_capital_pareto(summary).drop(
        "unsold_qty", "avg_unit_cost"
    )
    assert_rows_equal(
        pareto_df,
        [(1, 4, "", 120, 60, 60, 200), (2, 2, "Ash", 40, 20, 80, 200)]
        + [(3, 3, "Ash", 40, 20, 100, 200)],
    )


def test_scorecard_includes_vendor_with_null_turnover(summary):
    # Both sales quartiles are 100. Vendor 2 is below the purchase threshold for the turnover check.
    assert_rows_equal(
        vendors.vendor_scorecard(summary),
        [
            (1, "ash", 100, 50, 50, 50, 4, 50 / 6.3, 1, False, 0, True, True),
            (2, "Ash", 100, 80, 20, 20, 3, 80 / 6.3, 0.5, False, 40, True, True),
            (3, "Ash", 300, 270, 30, 10, 1, 270 / 6.3, 23 / 27, False, 40, True, False),
            (4, "", 100, 200, -100, -100, 2, 200 / 6.3, 0.4, True, 120, True, True),
            (5, "0", 10, 30, -20, -200, 5, 30 / 6.3, None, False, 0, False, True),
        ],
    )


def test_slow_moving_brands_include_quartile_boundary_and_exclude_break_even(table):
    summary_df = table(
        "summary",
        "brand total_purchase_quantity total_sales_quantity total_purchase_dollars "
        "total_sales_dollars",
        *[(1, 10, 1, 0, 5), (2, 5, 1, 10, 10), (2, 5, 1, 10, 10), (3, 10, 3, 20, 20)],
        *[(4, 10, 9, 20, 19.99), (5, 10, 20, 20, 90), (6, 0, 0, 20, 0)],
    )
    assert_rows_equal(
        inventory.slow_moving_brands(summary_df),
        [
            (1, 10, 1, 0, 5, 0.1, 0, True, False),
            (2, 10, 2, 20, 20, 0.2, 1, True, False),
            (4, 10, 9, 20, 19.99, 0.9, 0.9995, False, True),
        ],
    )


def test_audit_report_ranks_by_unrounded_sales_and_preserves_negative_zero(table):
    columns = "brand total_sales_dollars gross_profit purchase_price profit_margin stock_turnover"
    summary_rows = [
        (1, 2.5, -0.3, 1234.5, -0.04, 1234.567),
        (2, 2.51, -1233.5, 0.0, 37.46, 5 / 6),
    ]
    audit_df = dashboard.audit_report(table("summary", columns, *summary_rows))
    assert_rows_equal(
        audit_df.select("rank", *columns.split()),
        [
            (1, 2, "$3", "$-1,234", "$0.00", "37.5%", "0.83x"),
            (2, 1, "$2", "$-0", "$1,234.50", "-0.0%", "1234.57x"),
        ],
    )


def test_aggregates_purchases_by_price_and_by_brand(table):
    purchases_df = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        *[(1, 7, 2, 3, 6), (1, 7, 2, 3, 6), (1, 7, 0, -1, None), (1, 7, None, 9, 9)],
        *[(1, None, 2, 9, 9), (1, 8, 4, None, None), (None, 7, 5, None, 5)],
    )
    assert_rows_equal(
        explore.vendor_purchases_by_price(purchases_df, 1),
        [(7, 2, 6, 12), (7, 0, -1, 0), (8, 4, 0, 0)],
    )
    price_rows = [
        (2, 7, 9, "750"),
        (2, 7, 9, "750"),
        (3, 7, 8, "999"),
        (1, None, 1, "1"),
    ]
    prices_df = table(
        "purchase_prices", "vendor_number brand price volume", *price_rows
    )
    assert_rows_equal(
        explore.purchase_summary_by_brand(purchases_df, prices_df),
        [(1, None, 7, 2, "750", 9, 18, 36), (None, None, 7, 5, "750", 9, None, 15)],
    )


def test_price_fit_recovers_two_dollar_discount_per_doubling(table):
    columns = "vendor_number brand quantity purchase_price"
    discount_rows = [(1, 1, 1, 10), (1, 1, 3, 8), (1, 1, 7, 6), (1, 1, 0, 99)]
    histogram_df = pricing.quantity_histogram(
        table("purchases", columns, *discount_rows)
    )
    # The 99th percentile is interpolated 98% of the way from 3 to 7.
    assert_rows_equal(
        pricing.fit_curve(histogram_df, pricing.histogram_fit(histogram_df), points=3),
        [
            (point, q, 12 - 2 * math.log2(1 + q))
            for point, q in enumerate([1, 3.96, 6.92])
        ],
    )
    edge_case_rows = [
        (1, 2, 1, 0.1),
        (1, 2, 6, 0.1),
        (1, 3, 6, 1),
        (1, 3, 6, 2),
        (None, 1, 2, 1),
    ]
    assert_rows_equal(
        pricing.bulk_discount_by_brand(
            table("purchases", columns, *discount_rows, *edge_case_rows)
        ),
        [(1, 1, 3, 8, -2 / math.log(2), -2), (1, 2, 2, 0.1, 0, 0)],
    )


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [(6, 1), (6, 2)],
        [(1, 0.1), (6, 0.1), (6, 0.1), (9, 0.1)],
        [(1, 9), (1, 4), (7, 2.5)],
    ],
    ids=["none", "one quantity", "one price", "varied"],
)
def test_histogram_fit_matches_row_level_fit(table, lines):
    purchases_df = table("purchases", "quantity purchase_price", *lines)
    fit_df = pricing.histogram_fit(pricing.quantity_histogram(purchases_df))
    assert_rows_equal(fit_df, pricing.price_fit(purchases_df))


def test_monthly_trend_respects_month_boundaries_and_accumulates_turnover(table):
    purchase_rows = [
        ("2025-01-31", 1, 10, 10),
        ("2025-03-01", 1, -10, -10),
        ("2025-02-01", 0, 5, 0),
    ]
    sales_rows = [("2025-01-01", 4, 9), ("2025-02-28", 1, None), (None, 50, 50)]
    trend_df = vendors.monthly_trend(
        table(
            "purchases",
            "vendor_number purchase_date purchase_price quantity dollars",
            *[(1, *row) for row in purchase_rows],
        ),
        table(
            "store_sales",
            "vendor_no sales_date sales_quantity sales_dollars",
            *[(1, *row) for row in sales_rows],
        ),
        table(
            "vendor_invoice",
            "vendor_number invoice_date freight",
            *[(2, "2025-01-05", 3)] * 2,
        ),
    )
    assert_rows_equal(
        trend_df,
        [
            (1, date(2025, 1, 1), 10, 10, 4, 9, 0, -1, 0.4),
            (1, date(2025, 2, 1), 0, 0, 1, 0, 0, 0, 0.5),
            (1, date(2025, 3, 1), -10, -10, 0, 0, 0, 10, 0),
            (2, date(2025, 1, 1), 0, 0, 0, 0, 6, 0, 0),
        ],
    )


def test_reconciles_invoices_and_detects_duplicate_keys(table):
    columns = "vendor_number po_number quantity dollars"
    purchase_rows = [
        (1, 1, 2, 5),
        (1, 1, 2, 5),
        (1, 2, 1, 5),
        (1, 3, 2, 2),
        (1, 4, None, None),
    ]
    invoice_rows = [
        (1, 1, 4, 10),
        (1, 2, 1, 5.01),
        (1, 3, 1, 1),
        (1, 3, 1, 1),
        (1, 5, 1, None),
    ]
    invoices_df = table(
        "vendor_invoice", columns, *invoice_rows, (1, 5, 1, 0), *[(1, None, 1, 1)] * 2
    )
    assert_rows_equal(
        reconciliation.reconcile_invoices(
            table("purchases", columns, *purchase_rows), invoices_df
        ),
        [
            (1, 1, 2, 4, 10, 1, 4, 10, "matched"),
            (1, 2, 1, 1, 5, 1, 1, 5.01, "mismatch"),
            (1, 3, 1, 2, 2, 2, 2, 2, "several_invoices"),
            (1, 4, 1, 0, 0, 0, 0, 0, "no_invoice"),
            (1, 5, 0, 0, 0, 2, 2, 0, "no_lines"),
        ],
    )
    price_rows = [
        (1, 7, None, "750"),
        (1, 7, None, "50"),
        (1, 7, 2, "750"),
        (2, 7, 2, "750"),
    ]
    prices_df = table(
        "purchase_prices", "vendor_number brand price volume", *price_rows
    )
    assert_rows_equal(
        quality.find_key_violations(prices_df, invoices_df),
        [("purchase_prices", 1, 7, 3, 2), ("vendor_invoice", 1, 3, 2, 1)]
        + [("vendor_invoice", 1, 5, 2, 2)],
    )


def test_sale_is_late_when_loaded_more_than_seven_days_after_sales_date(
    spark, tmp_path
):
    arrivals = [
        ("2025-03-08 23:59:59", 1),
        ("2025-03-09", 2),
        (None, 4),
        ("2026-01-01", None),
    ]
    sales_rows = rows(
        "vendor_no sales_date loaded_at sales_dollars",
        *[(1, "2025-03-01", *arrival) for arrival in arrivals],
        (1, None, "2025-03-02", 8),
    )
    input_dir = write_raw_tables(tmp_path, {"store_sales": sales_rows})
    daily_sales_df = streams.stream_daily_vendor_sales(spark, input_dir)
    assert_rows_equal(daily_sales_df, [(1, date(2025, 3, 1), 4, 0, 7, 2, 2)])


def test_invoice_upsert_keeps_entire_latest_row_and_ranks_nulls_lowest(spark, tmp_path):
    invoice_rows = rows(
        "vendor_number po_number loaded_at invoice_date dollars freight quantity",
        (1, 1, "2025-01-02", None, None, 1, None),
        (1, 1, "2025-01-01", "2025-01-01", 9, 9, 9),
        (1, 1, None, "2025-12-31", 99, 99, 99),
        (1, 2, None, None, 99, 99, 99),
        (1, 2, None, "2025-01-01", None, 9, 9),
        (1, 2, None, "2025-01-01", -5, None, 9),
        *[(1, 2, None, "2025-01-01", -5, 0, 1)] * 2,
    )
    input_dir = write_raw_tables(tmp_path, {"vendor_invoice": invoice_rows})
    assert_rows_equal(
        streams.stream_invoice_upsert(spark, input_dir),
        [(1, 1, None, None, None, 1, 3), (1, 2, date(2025, 1, 1), 1, -5, 0, 5)],
    )


def test_invoice_match_window_is_0_to_30_days_inclusive(spark, tmp_path):
    dollars_by_date = {
        "2025-02-28": 1,
        "2025-03-01": 2,
        "2025-03-31": 4,
        "2025-04-02": 8,
        None: 16,
    }
    raw_tables = {
        "purchases": rows(
            "vendor_number po_number purchase_date dollars",
            *[(1, 1, *row) for row in dollars_by_date.items()],
            (2, 1, "2025-03-31", None),
        ),
        "vendor_invoice": rows(
            "vendor_number po_number invoice_date",
            (1, 1, "2025-03-31"),
            (1, 1, "2025-04-01"),
        ),
    }
    assert_rows_equal(
        streams.stream_invoice_match(spark, write_raw_tables(tmp_path, raw_tables)),
        [(1, 1, 4, 2, 9, date(2025, 3, 31)), (2, 1, 1, 0, 0, None)],
    )


def test_promotion_spans_days_without_sales_and_uses_28_day_baseline(table):
    sales_rows = [("01-01", 10, 99), ("01-02", 10, 2), ("01-30", 9, 4), ("02-10", 8, 8)]
    sales_rows += [
        ("02-11", 9, 1),
        ("02-11", 10, 1),
        ("04-01", 9.99, 1),
        ("04-02", 10, -1),
    ]
    sales_df = table(
        "store_sales",
        "vendor_no brand sales_date sales_price sales_quantity",
        *[
            (1, brand, f"2025-{day}", *sale)
            for day, *sale in sales_rows
            for brand in (7, 8)
        ],
    )
    price_rows = [(1, 7, 10), (1, 7, 12), (1, 8, 0)]
    prices_df = table("purchase_prices", "vendor_number brand price", *price_rows)
    assert_rows_equal(
        trends.promotion_lift(sales_df, prices_df),
        [
            (1, 7, date(2025, 1, 30), date(2025, 2, 10), 10, 2, 12, 20, 2, 3),
            (1, 7, date(2025, 4, 1), date(2025, 4, 1), 10, 1, 1, 0.01, None, None),
        ],
    )


def test_profit_bridge_decomposes_profit_change(table):
    purchase_rows = [
        (7, "2024-01-01", 12, 24),
        (7, "2025-12-31", 30, 90),
        (8, "2025-01-01", 1, 7),
    ]
    sales_rows = [
        (7, "2024-12-31", 10, 50),
        (7, "2025-01-01", 20, 120),
        (7, "2026-01-01", 9, 9),
    ]
    bridge_df = trends.profit_bridge(
        table(
            "purchases",
            "vendor_number purchase_price brand purchase_date quantity dollars",
            *[(1, 1, *row) for row in purchase_rows],
        ),
        table(
            "store_sales",
            "vendor_no brand sales_date sales_quantity sales_dollars",
            *[(1, *row) for row in sales_rows],
        ),
        2025,
    )
    assert_rows_equal(
        bridge_df, [(1, 26, 23, 10 * 3, 20 * 1, 20 * -1, 2 * 2 - 10 * 3, -7)]
    )


def test_validation_preserves_status_column_and_reports_unparseable_dates(
    spark, shop, caplog
):
    invoice_values = "(1L, 1L, 1L, 1.00, -1.00, '03/01/2025', 'approved')"
    columns = (
        "vendor_number, po_number, quantity, dollars, freight, invoice_date, Status"
    )
    shop.replace(
        "vendor_invoice", spark.sql(f"VALUES {invoice_values} AS invoices({columns})")
    )
    validate_raw_tables(shop)
    quarantined_df = shop.read(quarantine_table_name("vendor_invoice"))
    assert_rows_equal(
        quarantined_df.select("Status", "check_status"), [("approved", "bad_price")]
    )
    assert_rows_equal(
        shop.read(unconverted_table_name("vendor_invoice")),
        [("invoice_date", "03/01/2025", 1)],
    )
    assert "1 values of vendor_invoice read as null" in caplog.text


def test_forecast_seasonality_is_robust_to_quantity_and_date_outliers(table):
    baseline_rows = [
        (1, date(2024, month, 9), 2)
        for month in [*range(1, 13), 12]
        for _ in range(300)
    ]
    outlier_rows = [(2, date(2024, 6, 9), 10_000_000), (2, date(1999, 12, 9), 1)]
    sales_df = table(
        "store_sales", "brand sales_date sales_quantity", *baseline_rows, *outlier_rows
    )
    forecast_df = forecast_brand_demand(sales_df, date(2025, 1, 1), months=12).filter(
        "brand = 1"
    )
    units_by_month = {
        row.month_start.month: row.forecast_units for row in forecast_df.collect()
    }
    assert units_by_month[12] / units_by_month[11] == pytest.approx(2, rel=0.1)
    assert units_by_month[6] / units_by_month[5] == pytest.approx(1, rel=0.1)


def test_case_price_outlier_is_downweighted_but_not_dropped(table):
    columns = "vendor_number brand quantity purchase_price"
    purchases_df = table("purchases", columns, *[(1, 1, 6, 10)] * 3, (1, 1, 6, 120))
    model = fit_unit_prices(purchases_df, table("purchase_prices", "brand"))
    assert 10.0001 < model.predict(purchases_df).first().predicted_price < 10.1


def test_robust_fit_raises_when_not_converged(table):
    purchases_df = table(
        "purchases", "quantity purchase_price", (1, 90), (3, 8), (7, 6), (9, 5)
    )
    with pytest.raises(RuntimeError, match="still improving"):
        robust_price_fit(purchases_df, max_passes=1)
