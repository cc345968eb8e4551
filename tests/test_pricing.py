"""Tests for the bulk pricing analyses, using NumPy and pandas as references."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from marginwise.models.robust_fit import robust_price_fit
from marginwise.operators import pricing
from marginwise.plans.common import raw_table
from tests.comparison import assert_rows_equal
from tests.tables import make_df, rows

INVALID_LINES = [(0, 5), (-6, 5), (6, 0), (None, 5), (6, None)]


def purchases(spark, lines):
    return make_df(
        spark, "purchases", rows("quantity purchase_price", *lines, *INVALID_LINES)
    )


def generate_random_lines(seed, size, spread=2.0):
    rng = np.random.default_rng(seed)
    quantity = np.where(rng.random(size) < 0.5, 12, rng.integers(1, 200, size))
    price = (
        np.abs(30 - 3 * np.log1p(quantity) + spread * rng.standard_t(1.5, size)) + 0.01
    )
    return quantity.tolist(), price.round(2).tolist()


def test_fit_matches_numpy(spark):
    quantity, price = generate_random_lines(0, 400)
    slope, intercept = np.polyfit(np.log1p(quantity), price, 1)
    assert_rows_equal(
        pricing.price_fit(purchases(spark, zip(quantity, price, strict=True))),
        [
            (
                400,
                np.corrcoef(quantity, price)[0, 1],
                slope,
                intercept,
                slope * np.log(2),
            )
        ],
    )


def test_fit_handles_constant_quantity_or_price(spark):
    constant_quantity_df = purchases(spark, [(7, price) for price in range(1, 40)])
    assert_rows_equal(
        pricing.price_fit(constant_quantity_df), [(39, None, None, None, None)]
    )
    constant_price_df = purchases(spark, [(quantity, 0.1) for quantity in range(1, 40)])
    assert_rows_equal(pricing.price_fit(constant_price_df), [(39, None, 0, 0.1, 0)])


def test_bands_match_pandas(spark, many_partitions):
    quantity, price = generate_random_lines(1, 403)
    lines = pd.DataFrame({"quantity": quantity, "price": price})
    band_ids, edges = pd.qcut(
        lines.quantity, 10, labels=False, retbins=True, duplicates="drop"
    )
    bands = lines.groupby(band_ids).agg(
        {"quantity": ["mean", "min", "max"], "price": ["mean", "size"]}
    )
    expected = [(n + 1, *edges[n : n + 2], *stats) for n, *stats in bands.itertuples()]
    histogram = pricing.quantity_histogram(
        purchases(spark, zip(quantity, price, strict=True))
    )
    assert_rows_equal(pricing.quantity_bands(histogram), expected)


def test_constant_quantity_produces_one_band(spark):
    histogram = pricing.quantity_histogram(purchases(spark, [(6, 1), (6, 3)]))
    assert_rows_equal(pricing.quantity_bands(histogram), [(1, 6, 6, 6, 6, 6, 2, 2)])


def test_optimal_band_requires_min_lines_and_share(shop_raw):
    bands = pricing.quantity_bands(pricing.quantity_histogram(shop_raw.purchases))
    fit = pricing.price_fit(shop_raw.purchases)
    assert_rows_equal(bands.select("band", "line_count"), [(1, 5), (3, 2), (5, 1)])
    assert pricing.optimal_band(bands, fit).isEmpty()
    assert pricing.optimal_band(bands, fit, min_lines=1).first()[:6] == (
        3,
        20,
        20,
        4.5,
        2,
        8,
    )
    assert (
        pricing.optimal_band(bands, fit, min_lines=1, min_share=0.5).first().band == 1
    )


def test_oversized_sample_returns_all_valid_lines(spark):
    lines = [(1, 1), (1, 1), (2, 3)]
    sample = pricing.sample_lines(purchases(spark, lines)).select(
        "quantity", "purchase_price"
    )
    assert_rows_equal(sample, lines)


def test_duplicate_lines_are_sampled_uniformly(spark, many_partitions):
    lines = (
        [(1, 1)] * 6000
        + [(2, 1)] * 1000
        + [(quantity, 1) for quantity in range(3, 3003)]
    )

    def count_sampled_quantities(df, seed=42):
        return Counter(
            row.quantity for row in pricing.sample_lines(df, 2000, seed).collect()
        )

    counts = count_sampled_quantities(purchases(spark, lines))
    assert counts.total() == 2000
    assert (counts[1], counts[2]) == (
        pytest.approx(1200, abs=70),
        pytest.approx(200, abs=45),
    )
    assert all(count == 1 for quantity, count in counts.items() if quantity > 2)
    assert counts == count_sampled_quantities(
        purchases(spark, lines[::-1]).repartition(3)
    )
    assert counts != count_sampled_quantities(purchases(spark, lines), seed=43)


def test_sample_is_unchanged_when_prefilter_keeps_too_few_lines(spark, monkeypatch):
    df = purchases(spark, [(quantity % 300 + 1, 1) for quantity in range(1000)])
    expected = pricing.sample_lines(df, 50).collect()
    original_fn = pricing._shortest_waits
    monkeypatch.setattr(
        pricing, "_shortest_waits", lambda *a: original_fn(*a[:-1], a[-1] / 100)
    )
    assert_rows_equal(pricing.sample_lines(df, 50), expected)


def test_sample_matches_population_distribution(spark, data_root):
    df = raw_table(spark, str(data_root / "sf0.1"), "purchases")
    columns = ["quantity", "purchase_price", "purchase_date"]
    sample = pricing.sample_lines(df).select(columns).toPandas()
    population = pricing.filter_valid_lines(df).select(columns).toArrow().to_pandas()
    assert len(sample) == 10_000
    for column in columns:
        shares = [pdf[column].value_counts() / len(pdf) for pdf in (sample, population)]
        assert (
            shares[0].sub(shares[1], fill_value=0).sort_index().cumsum().abs().max()
            < 0.02
        )


def huber_loss(x, y, intercept, slope):
    abs_residual = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residual <= 5, abs_residual**2 / 2, 5 * (abs_residual - 2.5)
    ).mean()


def minimize_convex(objective, low=-1e7, high=1e7):
    """Return the minimum value of a convex function using ternary search."""
    for _ in range(90):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


@pytest.mark.parametrize("size, spread", [(300, 2), (300, 5000), (7, 5000), (3, 0)])
def test_robust_fit_minimizes_huber_loss(spark, size, spread):
    quantity, price = generate_random_lines(2, size, spread)
    x, y = np.log1p(quantity), np.array(price)
    fit = robust_price_fit(purchases(spark, zip(quantity, price, strict=True))).first()
    min_loss = minimize_convex(
        lambda slope: minimize_convex(
            lambda intercept: huber_loss(x, y, intercept, slope)
        )
    )
    assert fit.line_count == size
    assert fit.mean_loss == pytest.approx(huber_loss(x, y, fit.intercept, fit.slope))
    assert fit.mean_loss == pytest.approx(min_loss, rel=1e-8)


def test_robust_fit_requires_two_distinct_quantities(spark):
    assert_rows_equal(
        robust_price_fit(purchases(spark, [(6, 1), (6, 2)])),
        [(2, None, None, None, None)],
    )
