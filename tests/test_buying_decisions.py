"""Check realized margins, sourcing, replenishment and tier gaps against hand-computed values."""

import math
from datetime import date

import pytest

from marginwise.operators import costs, inventory, tiers
from marginwise.schemas import REAL, TEXT, make_schema
from marginwise.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.tables import make_df, rows


def test_realized_margin_charges_only_sold_units_and_counts_sales_once(shop_summary):
    result = costs.realized_margin(shop_summary)
    assert_rows_equal(
        result.select(
            "vendor_number", "gross_profit", "stock_change", "realized_profit"
        ),
        [
            (1, 200, 100 + 500 / 6, 800 - 2500 / 6),
            (2, 80, -20, 60),
            (3, 10, 0, 10),
            (4, 30, 30, 60),
            (5, -160, 180, 20),
        ],
    )


def test_sourcing_weights_prices_by_quantity_and_breaks_ties_by_vendor_number(spark):
    purchases = rows(
        "brand vendor_number purchase_price quantity",
        (1, 7, 10, 1),
        (1, 7, 5, 29),
        (1, 8, 4, 10),
        (1, 9, 0, 50),
        (1, None, 1, 50),
        (2, 6, 0.1, 3),
        (2, 5, 0.1, 3),
        (3, 5, 2, -1),
    )
    assert_rows_equal(
        costs.brand_sourcing(make_df(spark, "purchases", purchases)),
        [(1, 2, 40, 195, 7, 75, 8, 4, 35), (2, 2, 6, 0.6, 5, 50, 5, 0.1, 0)],
    )


def test_replenishment_at_window_and_threshold_boundaries(spark):
    purchases = rows(
        "vendor_number brand purchase_price quantity purchase_date",
        *[(1, brand, 2, 30, "2025-01-01") for brand in range(1, 8)],
        (1, 1, 2, 500, "2025-07-01"),
    )
    sales = rows(
        "vendor_no brand sales_quantity sales_date",
        (1, 1, 40, "2025-06-30"),
        (1, 2, 20, "2025-06-21"),
        (1, 3, 10, "2025-06-21"),
        (1, 4, 5, "2025-06-25"),
        (1, 5, 10, "2025-06-20"),
        (1, 5, -2, "2025-06-29"),
        (1, 6, 30, "2025-02-01"),
        (1, 7, 30, "2025-07-01"),
        (1, 7, 30, None),
    )
    review_df = inventory.replenishment_review(
        make_df(spark, "purchases", purchases),
        make_df(spark, "store_sales", sales),
        date(2025, 6, 30),
        recent_days=10,
        min_cover=5,
        max_cover=20,
    )
    assert_rows_equal(
        review_df.select("brand", "unsold_qty", "days_of_cover", "action"),
        [
            (1, 0, 0, "reorder"),
            (2, 10, 5, "ok"),
            (3, 20, 20, "ok"),
            (4, 25, 50, "overstocked"),
            (5, 22, None, "dead_stock"),
            (6, 0, None, "inactive"),
            (7, 30, None, "dead_stock"),
        ],
    )


def compute_margin_gap(spark, top, low):
    margins = [
        (tier, x)
        for tier, values in zip(tiers.TIERS, (top, low), strict=True)
        for x in values
    ]
    df = create_small_dataframe(
        spark, margins, make_schema(tier=TEXT, profit_margin=REAL)
    )
    return tiers.margin_gap(df).first()


@pytest.mark.parametrize(
    "top, low, gap, variance, degrees, t, differs",
    [
        ([4, 5, 6], [1, 2, 3, None], 3, 2 / 3, 4, 2.776445, True),
        ([10, 20, 30], [-40, 0, 40, 80], 0, 700, 3, 3.182446, False),
        ([0.1] * 7, [30, 32], -30.9, 1, 1, 12.706205, True),
    ],
)
def test_margin_gap_matches_welch_t_test(
    spark, top, low, gap, variance, degrees, t, differs
):
    result = compute_margin_gap(spark, top, low)
    half_width = t * math.sqrt(variance)
    assert (result.degrees_of_freedom, result.differs) == (degrees, differs)
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (gap - half_width, gap + half_width)
    )


@pytest.mark.parametrize(
    "top, low", [([], []), ([1, 2], []), ([1, 2], [3]), ([1, 1], [3, 3])]
)
def test_margin_gap_significance_is_null_for_too_few_samples_or_zero_variance(
    spark, top, low
):
    result = compute_margin_gap(spark, top, low)
    assert (result.standard_error, result.ci_low, result.differs) == (None, None, None)
