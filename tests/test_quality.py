"""Tests for validation, reconciliation and sketch-based profiling."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from marginwise.jobs.validate import quarantine_table_name, validate_raw_tables
from marginwise.operators import explore, performance, quality, reconciliation
from marginwise.operators.summary import build_summary
from marginwise.plans.common import cast_decimals_to_double, raw_tables
from marginwise.schemas import REAL, TEXT, make_schema
from marginwise.session import materialize, create_small_dataframe
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return raw_tables(spark, str(data_root / "sf0.01"))


def is_near_quantile(value, values, probability):
    tolerance = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    return low <= value <= high


def test_invalid_rows_are_quarantined_with_all_columns(shop):
    assert_rows_equal(
        validate_raw_tables(shop),
        [
            ("purchases", "ok", 9),
            ("purchases", "bad_price", 1),
            ("purchase_prices", "ok", 7),
            ("purchase_prices", "bad_price", 1),
            ("purchase_prices", "missing_value", 1),
            ("store_sales", "ok", 7),
            ("vendor_invoice", "ok", 3),
            ("vendor_invoice", "missing_key", 1),
        ],
    )
    zero_price_row = shop.read("purchases").where("brand = 12").first()
    assert_rows_equal(
        shop.read(quarantine_table_name("purchases")), [(*zero_price_row, "bad_price")]
    )
    assert shop.read("purchases").count() == 10


def test_reconciliation_explains_every_difference(shop_raw, shop_summary):
    assert_rows_equal(
        reconciliation.reconcile_summary(shop_raw, shop_summary),
        [
            (1, 600, 0, 0, 0, 600, 800, 0, 0, 800),
            (2, 110, 0, 30, 0, 80, 160, 0, 0, 160),
            (3, 0, 0, 0, 0, 0, 10, 0, 0, 10),
            (4, 60, 0, 0, 60, 120, 150, 0, 0, 150),
            (5, 200, 0, 0, 0, 200, 40, 0, 40, 80),
            (9, 0, 0, 0, 0, 0, 7, 7, 0, 0),
        ],
    )


def test_only_null_and_nan_count_as_missing(spark):
    values = [(None, None), (math.nan, ""), (math.inf, "N/A"), (0.0, "x")]
    df = create_small_dataframe(spark, values, make_schema(**{"a.b": REAL, "c": TEXT}))
    assert_rows_equal(
        explore.null_profile({"t": df}), [("t", "a.b", 4, 2), ("t", "c", 4, 1)]
    )


def test_vendor_trail_limits_rows_per_table(shop_raw):
    assert_rows_equal(
        explore.vendor_trail(shop_raw, vendor=4),
        [
            ("purchases", 4, 40, None, 10, 6, 60, None),
            ("purchase_prices", 4, 40, None, None, 9, None, None),
            ("purchase_prices", 4, 40, None, None, 11, None, None),
            ("store_sales", 4, 40, None, 15, 10, 150, None),
            ("vendor_invoice", 4, None, 400, 10, None, 60, 3),
        ],
    )
    counts = Counter(
        row.table_name for row in explore.vendor_trail(shop_raw, 1, 3).collect()
    )
    assert counts == {
        "purchases": 3,
        "purchase_prices": 3,
        "store_sales": 2,
        "vendor_invoice": 2,
    }
    assert explore.vendor_trail(shop_raw, vendor=77).isEmpty()


def test_approx_profile_is_within_error_bounds(raw):
    tables = {
        name: cast_decimals_to_double(df).toPandas()
        for name, df in raw.by_name().items()
    }
    profile = explore.approx_raw_profile(
        raw._make(df.repartition(5) for df in raw)
    ).collect()
    assert len(profile) == 12
    for row in profile:
        values = tables[row.table_name][row.column_name].dropna()
        assert row[2:5] == (len(values), values.min(), values.max())
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.03)
        for value, probability in zip(row[-4:], (0.25, 0.5, 0.75, 0.99), strict=True):
            assert is_near_quantile(value, values, probability)


def test_approx_vendor_reach_is_within_error_bounds(raw):
    sales = raw.store_sales.select("vendor_no", "brand", "store").toArrow().to_pandas()
    exact = {
        vendor: (
            len(group),
            *group[["brand", "store"]].nunique(),
            len(group.value_counts()),
        )
        for vendor, group in sales.groupby("vendor_no")
    }
    estimated = {
        row[0]: row[1:]
        for row in explore.approx_vendor_reach(raw.store_sales).collect()
    }
    assert estimated == {
        vendor: pytest.approx(counts, rel=0.03) for vendor, counts in exact.items()
    }


def test_approx_promotion_candidates_match_reported_thresholds(raw):
    summary_df = materialize(build_summary(raw))
    pairs = cast_decimals_to_double(
        performance.brand_performance(summary_df)
    ).toPandas()
    actual = cast_decimals_to_double(
        performance.approx_promotion_candidates(summary_df)
    ).toPandas()
    (sales,), (margin,) = pd.unique(actual.sales_threshold), pd.unique(
        actual.margin_threshold
    )
    assert is_near_quantile(sales, pairs.total_sales_dollars, 0.25)
    assert is_near_quantile(margin, pairs.profit_margin, 0.75)
    expected = pairs[
        (pairs.total_sales_dollars <= sales) & (pairs.profit_margin >= margin)
    ]
    assert_rows_equal(actual.iloc[:, :4].to_numpy(), expected.iloc[:, :4].to_numpy())


def test_summary_checks_distinguish_errors_from_warnings(shop_summary):
    def get_failure_counts(summary_df):
        failed_checks_df = quality.summary_checks(summary_df).where("failing_rows > 0")
        return dict(failed_checks_df.select("check_name", "failing_rows").collect())

    warnings = {
        "repeated_pair": 2,
        "unnamed_vendor": 1,
        "zero_denominator": 2,
        "sold_beyond_purchases": 2,
        "no_shelf_price": 1,
    }
    corrupted_columns = {
        "gross_profit": expr("if(brand = 10, gross_profit + 0.01, gross_profit)"),
        "freight_cost": expr("if(brand = 50, NULL, freight_cost)"),
    }
    errors = {"profit_mismatch": 1, "missing_value": 2}
    assert get_failure_counts(shop_summary) == warnings
    assert (
        get_failure_counts(shop_summary.withColumns(corrupted_columns))
        == warnings | errors
    )
