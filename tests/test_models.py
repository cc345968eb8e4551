"""Tests for model accuracy on holdout months, data leakage and sparse training data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from marginwise.models import demand, freight, segments, unit_price
from marginwise.plans.common import lazy_summary, raw_tables
from tests.comparison import assert_rows_equal
from tests.tables import make_df, rows

SPLIT_DATE = date(2025, 10, 1)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return raw_tables(spark, str(data_root / "sf0.01"))


def inflate_from_split_date(df, date_col, value_col):
    value = col(value_col)
    inflated = when(col(date_col) >= SPLIT_DATE, value * 7).otherwise(value)
    return df.withColumn(value_col, inflated.cast(df.schema[value_col].dataType))


def test_unit_price_model_beats_mean_baseline_without_leakage(raw):
    predictions_df = unit_price.backtest_unit_prices(
        raw.purchases, raw.purchase_prices, SPLIT_DATE
    )
    result = predictions_df.toPandas()
    errors = [
        (result.line_count * (prediction - result.observed_price).abs()).sum()
        for prediction in (result.predicted_price, np.average(result.observed_price))
    ]
    assert (result.predicted_price > 0).all() and np.isfinite(
        result.predicted_price
    ).all()
    assert errors[0] < 0.15 * errors[1]

    inflated_df = inflate_from_split_date(
        raw.purchases, "purchase_date", "purchase_price"
    )
    rerun_df = unit_price.backtest_unit_prices(
        inflated_df, raw.purchase_prices, SPLIT_DATE
    )
    assert_rows_equal(
        rerun_df.drop("observed_price"), predictions_df.drop("observed_price")
    )


def test_unit_price_model_handles_discounts_outliers_and_unseen_keys(spark):
    lines = [
        (1, 7, q, round(10 * max(q / 8, 1) ** -0.1, 2))
        for q in (1, 2, 4, 8, 32, 64, 128)
    ]
    history = rows(
        "vendor_number brand quantity purchase_price", *lines * 30, (1, 7, 8, 120)
    )
    price_list = rows("vendor_number brand purchase_price", (2, 8, 50), (2, 8, 50))
    model = unit_price.fit_unit_prices(
        make_df(spark, "purchases", history),
        make_df(spark, "purchase_prices", price_list),
    )
    expected = {
        (1, 7, 3): 10,
        (1, 7, 256): 10 * 32**-0.1,
        (2, 8, 1): 50,  # in the price list but never purchased
        (3, 7, 1): 10,  # a known brand from a new vendor
        (2, 9, 1): 50,  # a new brand from a known vendor
        (3, 9, 1): math.sqrt(9 * 50),
    }
    orders_df = make_df(
        spark, "purchases", rows("vendor_number brand quantity", *expected)
    )
    predicted = model.predict(
        orders_df.select("vendor_number", "brand", "quantity")
    ).collect()
    assert {row[:3]: row.predicted_price for row in predicted} == pytest.approx(
        expected, rel=0.02
    )


def test_freight_model_beats_mean_baseline_without_leakage(raw):
    flagged_df = freight.flag_overcharges(raw.vendor_invoice, SPLIT_DATE)
    result = flagged_df.toPandas()
    actual_freight = result.freight.astype(float)
    assert (result.expected_freight >= 0).all()
    assert (actual_freight - result.expected_freight).abs().sum() < 0.3 * (
        (actual_freight - actual_freight.mean()).abs().sum()
    )
    assert result.overcharged.equals(actual_freight > 3 * result.expected_freight)

    inflated_df = inflate_from_split_date(raw.vendor_invoice, "invoice_date", "freight")
    rerun_df = freight.flag_overcharges(inflated_df, SPLIT_DATE)
    assert_rows_equal(
        rerun_df.drop("freight", "overcharged"),
        flagged_df.drop("freight", "overcharged"),
    )


def test_freight_model_is_robust_to_historical_overcharges(spark):
    columns = "vendor_number invoice_date quantity dollars freight"
    normal_rows = [
        (vendor, "2025-01-01", dollars // 10, dollars, 3 + dollars * vendor // 100)
        for vendor in (1, 2)
        for dollars in range(100, 4000, 100)
    ]
    holdout_rows = [(1, SPLIT_DATE, 100, 1000, 14), (2, SPLIT_DATE, 100, 1000, 90)]
    invoices = rows(
        columns, *normal_rows, (2, "2025-01-01", 100, 1000, 5000), *holdout_rows
    )
    flagged_df = freight.flag_overcharges(
        make_df(spark, "vendor_invoice", invoices), SPLIT_DATE
    )
    assert sorted(
        flagged_df.select("vendor_number", "expected_freight", "overcharged").collect()
    ) == [
        (1, pytest.approx(13, rel=0.05), False),
        (2, pytest.approx(23, rel=0.05), True),
    ]


@pytest.mark.parametrize(
    "earlier, expected", [([], None), ([0], 0), ([8], 8), ([8, 8, 8], 8)]
)
def test_freight_model_handles_sparse_history(spark, earlier, expected):
    invoices = rows(
        "vendor_number invoice_date quantity dollars freight",
        *[(1, "2025-01-01", 10, 100, charge) for charge in earlier],
        (2, SPLIT_DATE, 10, 100, 0),
    )
    flagged_df = freight.flag_overcharges(
        make_df(spark, "vendor_invoice", invoices), SPLIT_DATE
    )
    assert_rows_equal(
        flagged_df.select("expected_freight", "overcharged"), [(expected, False)]
    )


def test_demand_forecast_beats_last_month_baseline_without_leakage(raw):
    forecast_df = demand.forecast_brand_demand(raw.store_sales, SPLIT_DATE)
    baseline_df = (
        raw.store_sales.where(trunc("sales_date", "month") == date(2025, 9, 1))
        .groupBy("brand")
        .agg(F.sum("sales_quantity").alias("repeated"))
    )
    result = (
        forecast_df.join(baseline_df, "brand", "left").fillna(0, "repeated").toPandas()
    )
    errors = [
        (result[c] - result.actual_units).abs().sum()
        for c in ("forecast_units", "repeated")
    ]
    assert (result.groupby("brand").size() == 3).all() and (
        result.forecast_units >= 0
    ).all()
    assert errors[0] < 0.9 * errors[1]

    inflated_df = inflate_from_split_date(
        raw.store_sales, "sales_date", "sales_quantity"
    )
    rerun_df = demand.forecast_brand_demand(inflated_df, SPLIT_DATE)
    assert_rows_equal(rerun_df.drop("actual_units"), forecast_df.drop("actual_units"))


def test_demand_forecast_is_seasonal_and_zero_for_inactive_brands(spark):
    months = [date(2024 + n // 12, n % 12 + 1, 5) for n in range(21)]
    seasonal = [(1, month, 20 if month.month == 12 else 10) for month in months] * 20
    discontinued = [(2, month, 1) for month in months[:15]] * 10
    edge_cases = [
        (3, months[-1], -5),
        (4, date(1900, 1, 1), 1),
        (5, SPLIT_DATE, 9),
        (None, months[0], 1),
    ]
    sales = rows(
        "brand sales_date sales_quantity", *seasonal, *discontinued, *edge_cases
    )
    forecast = demand.forecast_brand_demand(
        make_df(spark, "store_sales", sales), SPLIT_DATE
    ).toPandas()
    units = (
        forecast.sort_values("month_start").groupby("brand").forecast_units.agg(list)
    )
    assert list(units.index) == [1, 2, 3, 4]
    assert (
        units[1][0] == pytest.approx(200, rel=0.1) and units[1][2] > 1.6 * units[1][0]
    )
    assert [*units[2], *units[3], *units[4]] == pytest.approx([0] * 9, abs=0.05)


def test_segments_are_compact_and_numbered_by_descending_sales(spark, data_root):
    vendors = segments.vendor_segments(
        lazy_summary(spark, str(data_root / "sf0.01"))
    ).toPandas()
    features = vendors[segments.FEATURES]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(vendors.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.log_sales.is_monotonic_decreasing
    )
    assert (distances.argmin(axis=1) + 1 == vendors.segment).mean() >= 0.99
    assert distances.min(axis=1).sum() < 0.6 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_segments_with_few_distinct_vendors(spark, distinct):
    sales = [10] * 50 + [10**n for n in range(1, distinct + 1)]
    summary = rows(
        "vendor_number total_sales_dollars gross_profit "
        "total_purchase_quantity total_sales_quantity",
        *[
            (vendor_number, dollars, 0, 1, 1)
            for vendor_number, dollars in enumerate(sales)
        ],
    )
    segments_df = segments.vendor_segments(make_df(spark, "summary", summary))
    assert_rows_equal(
        segments_df.select("log_sales", "segment").distinct(),
        [(math.log(10**n), distinct - n + 1) for n in range(1, distinct + 1)],
    )
