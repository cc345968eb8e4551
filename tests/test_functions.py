"""Check column expressions against Python's built-in arithmetic and formatting."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from marginwise.functions import arithmetic, statistics, text
from marginwise.schemas import INTEGER, MONEY, REAL, TEXT, make_schema
from marginwise.session import create_small_dataframe


def evaluate(spark, data_type, values, expression):
    rows = (
        create_small_dataframe(spark, zip(values), make_schema(x=data_type))
        .select(expression)
        .collect()
    )
    return [result for (result,) in rows]


def test_strip_matches_python_strip(spark):
    # Synthetic names padded with every code point up to U+3000 (ideographic space).
    names = [f"{char}a {char}b{char}{char}" for char in map(chr, range(0x3001))]
    assert evaluate(spark, TEXT, names, text.strip("x")) == [
        name.strip() for name in names
    ]


def test_number_formatting_matches_python(spark):
    amounts = [
        Decimal(t) for t in ("0", "0.5", "1.5", "2.5", "-0.3", "-1234.5", "1234567.89")
    ]
    assert evaluate(spark, MONEY, amounts, text.format_money("x")) == [
        f"${amount:,.0f}" for amount in amounts
    ]
    doubles = [0.0, 0.125, 2.675, -0.004, 37.45, -12345.678, 1e9 / 7]
    for expression, pattern in (
        (text.format_money("x", 2), "${:,.2f}"),
        (text.format_percent("x"), "{:.1f}%"),
        (text.format_multiple("x"), "{:.2f}x"),
    ):
        assert evaluate(spark, REAL, doubles, expression) == list(
            map(pattern.format, doubles)
        )


def test_equal_ratios_give_equal_doubles(spark):
    amounts = [Decimal(cents) / 100 for cents in range(1, 2000)]
    margins = evaluate(spark, MONEY, amounts, arithmetic.percent("x", col("x") * 5))
    assert set(margins) == {20.0}


def test_ratio_does_not_return_negative_zero(spark):
    formatted = text.format_multiple(arithmetic.ratio(lit(0), "x"))
    assert evaluate(spark, INTEGER, [-5, 0], formatted) == ["0.00x", "0.00x"]


@pytest.mark.parametrize("ansi", [True, False])
def test_money_sum_is_exact_at_max_decimal_precision(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    nines = [Decimal(10**digits - 1) / 100 for digits in range(19)]
    negatives = [Decimal(-(10**digits)) / 100 for digits in range(18)]
    for amounts in (
        nines[-1:] * 1000,
        [-nines[-1]] * 1000,
        nines,
        negatives,
        nines + negatives,
    ):
        assert evaluate(spark, MONEY, [*amounts, None], arithmetic.money_sum("x")) == [
            sum(amounts)
        ]
    assert evaluate(spark, MONEY, [None], arithmetic.money_sum("x")) == [None]


@pytest.mark.parametrize(
    "confidence, expected",
    [
        (
            0.95,
            {
                1: 12.70620474,
                2: 4.30265273,
                3: 3.18244631,
                9: 2.26215716,
                30: 2.04227246,
            },
        ),
        (
            0.95,
            {100: 1.98397152, 101: 1.98373100, 1000: 1.96233908, 10**12: 1.95996398},
        ),
        (0.99, {1: 63.65674116, 4: 4.60409487, 120: 2.61742115}),
    ],
)
def test_t_critical_values_match_published_tables(spark, confidence, expected):
    critical_value = statistics.t_critical_value(confidence, col("x"))
    *actual, zero_dof_result = evaluate(spark, INTEGER, [*expected, 0], critical_value)
    assert actual == pytest.approx(list(expected.values()), abs=1e-7)
    assert zero_dof_result is None
