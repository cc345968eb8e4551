"""Test the summary analyses against hand-calculated results for the sample shop data."""

import math
from datetime import date

import numpy as np
import pytest

from marginwise.operators import (
    concentration,
    costs,
    dashboard,
    inventory,
    performance,
    tiers,
)
from marginwise.operators.bootstrap import bootstrap_intervals
from marginwise.operators.dashboard import Selection
from marginwise.operators.tiers import LOW_TIER, TOP_TIER
from marginwise.operators.vendors import identity_groups
from marginwise.schemas import INTEGER, REAL, TEXT, make_schema
from marginwise.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.tables import make_df, rows

MARGINS_SCHEMA = make_schema(
    tier=TEXT, vendor_number=INTEGER, brand=INTEGER, profit_margin=REAL
)


def make_margins_df(spark, margins_by_tier):
    records = [
        (tier, 1, 1, float(margin))
        for tier, margins in margins_by_tier.items()
        for margin in margins
    ]
    return create_small_dataframe(spark, records, MARGINS_SCHEMA)


def test_default_selection_excludes_large_losses_but_keeps_unsold_pairs(shop_summary):
    totals = dashboard.kpi_totals(dashboard.apply_selection(shop_summary))
    assert_rows_equal(totals, [(5, 1120, 320, 800, 41.5)])


@pytest.mark.parametrize(
    "selection, brands",
    [
        (Selection(vendor_names=["Alder", "alder"]), [10, 11]),
        (Selection(brands=[11, 20, 50]), [11, 20]),
        (Selection(["Alder", "Cedar"], [11, 40], min_margin=20), [40]),
    ],
)
def test_selection_filters_by_vendor_brand_and_margin(shop_summary, selection, brands):
    assert_rows_equal(
        dashboard.apply_selection(shop_summary, selection).select("brand"), zip(brands)
    )


def test_vendor_rollup_counts_freight_once_and_computes_ratios_from_totals(
    shop_summary,
):
    alder_df = dashboard.vendor_rollup(shop_summary).filter("vendor_number = 1")
    assert_rows_equal(
        alder_df, [(1, "Alder", 800, 600, 50, 80, 12, 200, 200, 25, 0.625)]
    )


def test_drilldown_handles_known_and_unknown_vendor_names(shop_summary):
    vendors = dashboard.vendor_rollup(shop_summary)
    dogwood_df = dashboard.vendor_drilldown(shop_summary, vendors, "Dogwood")
    assert_rows_equal(
        dogwood_df.select("rank", "brand", "vendor_sales"), [(1, 50, 80), (2, 50, 80)]
    )
    assert dashboard.vendor_drilldown(shop_summary, vendors, "Nobody").isEmpty()


def test_concentration_includes_next_vendor_when_share_equals_target(shop_summary):
    pareto = concentration.spend_pareto(shop_summary)
    shares = pareto.select("rank", "vendor_number", "cumulative_pct")
    assert_rows_equal(shares, [(1, 1, 60), (2, 5, 80), (3, 4, 92), (4, 2, 100)])
    assert_rows_equal(
        concentration.spend_concentration(pareto), [(4, 1000, 60, 92, 100, 100, 3, 92)]
    )
    full_spend_df = concentration.spend_concentration(pareto, tops=[2], target_pct=100)
    assert_rows_equal(full_spend_df, [(4, 1000, 80, 4, 100)])


def test_promotion_candidates(shop_summary):
    candidates = performance.promotion_candidates(shop_summary)
    assert_rows_equal(candidates, [(1, 30, "0", 10, 100, 10, 2, 115, 62.5, 1)])


def test_low_turnover_only_considers_vendors_with_sufficient_volume(shop_summary):
    low_turnover_df = inventory.low_turnover_vendors(shop_summary)
    assert_rows_equal(low_turnover_df, [(1, 5, "Dogwood", 20, 4, 0.2, 20, 0.51875, 1)])


def test_locked_capital_values_unsold_units_at_vendor_average_price(shop_summary):
    assert_rows_equal(
        inventory.locked_capital(shop_summary),
        [
            (1, "Alder", 30, 7.5, 225),
            (4, "Cedar", 5, 6, 30),
            (5, "Dogwood", 16, 10, 160),
        ],
    )


def test_stock_aging_uses_fifo(spark):
    purchases = rows(
        "vendor_number brand purchase_date quantity purchase_price",
        (1, 7, "2024-01-01", 10, 1),
        (1, 7, "2025-10-01", 10, 2),
        (1, 7, "2025-10-01", 30, 4),
        (1, 7, "2025-10-02", 5, 9),
        (1, 7, "2026-01-01", 99, 9),
        (1, 8, "2024-12-30", 2, 5),
    )
    sales = rows(
        "vendor_no brand sales_date sales_quantity",
        (1, 7, "2023-01-01", 30),
        (1, 7, "2026-01-01", 99),
        (1, 8, "2025-01-01", -4),
    )
    aging = inventory.unsold_stock_aging(
        make_df(spark, "purchases", purchases),
        make_df(spark, "store_sales", sales),
        date(2025, 12, 31),
    )
    assert_rows_equal(
        aging, [(1, "0-90", 5, 45, 1), (1, "91-180", 20, 70, 1), (1, "366+", 2, 10, 1)]
    )


def test_freight_is_allocated_in_proportion_to_spend(shop_summary):
    alder_df = costs.landed_margin(shop_summary).filter("vendor_number = 1")
    assert_rows_equal(
        alder_df,
        [(1, "Alder", 10, 300, 10, 285, 35.625), (1, "Alder", 11, -100, 2, -102, 0)],
    )


def test_price_variance_uses_lowest_list_price(shop_raw):
    variance = costs.purchase_price_variance(
        shop_raw.purchases, shop_raw.purchase_prices
    )
    assert_rows_equal(
        variance.filter("brand IN (10, 40)"),
        [(1, 10, 9, 2, 60, 1, -40), (4, 40, 5, 1, 10, 1, 10)],
    )


def test_identity_groups_link_vendors_transitively_and_ignore_placeholder_names(spark):
    vendors = [(4, "Elm"), (3, " ELM\xa0"), (3, "Fir"), (9, "fir")]
    vendors += [(5, "N/A"), (6, "n/a"), (7, "E lm")]
    purchases = rows(
        "vendor_number vendor_name dollars", *[(*vendor, 1) for vendor in vendors]
    )
    assert_rows_equal(
        identity_groups(make_df(spark, "purchases", purchases)),
        [
            (3, 3, 3, 2, 4),
            (4, 3, 3, 1, 4),
            (9, 3, 3, 1, 4),
            *[(n, n, 1, 1, 1) for n in (5, 6, 7)],
        ],
    )


def test_vendor_tiers_and_margin_confidence_intervals(shop_summary):
    members = tiers.vendor_tiers(shop_summary)
    assert_rows_equal(
        members.select("tier", "vendor_number", "cutoff"),
        [(TOP_TIER, 1, 160), (TOP_TIER, 2, 160), (LOW_TIER, 3, 80), (LOW_TIER, 5, 80)],
    )
    intervals = tiers.margin_intervals(
        members, tiers.tier_margins(shop_summary, members)
    )
    assert {row.tier: row[1:] for row in intervals.collect()} == {
        TOP_TIER: pytest.approx((2, 3, 29.1667, -35.4726, 93.8060), abs=1e-4),
        LOW_TIER: pytest.approx((2, 3, -66.6667, -425.2211, 291.8877), abs=1e-4),
    }


def test_single_vendor_is_in_both_tiers_with_zero_width_interval_and_null_density(
    shop_summary,
):
    single_vendor_df = shop_summary.filter("vendor_number = 4")
    members = tiers.vendor_tiers(single_vendor_df)
    margins = tiers.tier_margins(single_vendor_df, members)
    assert_rows_equal(
        tiers.margin_intervals(members, margins),
        [(tier, 1, 1, 20, 20, 20) for tier in tiers.TIERS],
    )
    curve = tiers.margin_distribution(margins)
    assert_rows_equal(
        curve, [(tier, 0, None, None, 20, 20, 20) for tier in tiers.TIERS]
    )


def test_margin_intervals_include_empty_tiers(shop_summary):
    members = tiers.vendor_tiers(shop_summary.limit(0))
    intervals = tiers.margin_intervals(
        members, tiers.tier_margins(shop_summary, members)
    )
    assert_rows_equal(
        intervals, [(tier, 0, 0, None, None, None) for tier in tiers.TIERS]
    )


def test_density_integrates_to_approximately_one(spark):
    margins = make_margins_df(
        spark, {TOP_TIER: np.random.default_rng(0).normal(30, 8, 500)}
    )
    curve = sorted(
        tiers.margin_distribution(margins).select("margin", "density").collect()
    )
    grid, density = zip(*curve, strict=True)
    assert math.isclose(np.trapezoid(density, grid), 1, abs_tol=1e-3)


@pytest.mark.parametrize("block_size", [7, 8192])
def test_bootstrap_matches_numpy_resampling(spark, block_size):
    rng = np.random.default_rng(1)
    margins_by_tier = {
        TOP_TIER: 40 - rng.lognormal(2, 1.5, 150),
        LOW_TIER: rng.normal(10, 30, 30),
    }
    intervals = bootstrap_intervals(
        make_margins_df(spark, margins_by_tier), block_size=block_size
    ).collect()
    assert len(intervals) == 2
    for tier, observations, mean, ci_low, ci_high in intervals:
        values = margins_by_tier[tier]
        resampled_means = rng.choice(values, (40_000, len(values))).mean(axis=1)
        assert (observations, mean) == (len(values), pytest.approx(values.mean()))
        assert 0.01 < np.mean(resampled_means < ci_low) < 0.045
        assert 0.01 < np.mean(resampled_means > ci_high) < 0.045


def test_bootstrap_depends_on_seed_but_not_partitioning_or_row_order(
    spark, many_partitions
):
    values = [*range(40), *[0] * 20]

    def compute_bounds(margins, seed):
        margins_df = make_margins_df(spark, {TOP_TIER: margins, LOW_TIER: [0.1] * 3})
        intervals = bootstrap_intervals(
            margins_df.repartition(margins[1] + 1), seed=seed, block_size=16
        )
        return {row.tier: (row.ci_low, row.ci_high) for row in intervals.collect()}

    baseline = compute_bounds(values, 42)
    assert baseline == compute_bounds(values[::-1], 42) != compute_bounds(values, 43)
    assert baseline[LOW_TIER] == (0.1, 0.1)


@pytest.mark.parametrize("points", [3, 100])
def test_long_tailed_density_matches_exact_kde(spark, points):
    values = np.append(np.random.default_rng(0).normal(30, 5, 3000), [-4000, -9000])
    curve = tiers.margin_distribution(
        make_margins_df(spark, {TOP_TIER: values}), points
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, points
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    expected = zip(range(points), grid.tolist(), density.tolist(), strict=True)
    assert_rows_equal(curve.select("point", "margin", "density"), expected)
