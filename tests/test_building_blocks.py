"""Compare ranks, percentiles, lookups and components with brute-force results across partitions."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, md5, when

from marginwise.operators import components
from marginwise.operators.joins import lookup_join
from marginwise.operators.ordering import rank_all
from marginwise.operators.percentiles import (
    Percentile,
    compute_percentiles,
    compute_percentiles_by_column,
)
from marginwise.schemas import INTEGER, MONEY, MONEY_TOTAL, REAL, make_schema
from marginwise.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.physical_plans import get_physical_plan


def test_ranks_and_running_totals_span_partitions(spark, many_partitions):
    rng = random.Random(0)
    quarters = [rng.choice([5, 5, 5, rng.randrange(-99, 99)]) for _ in range(300)]
    rows = [(key, Decimal(count) / 4) for key, count in enumerate(quarters)]
    ranking = rank_all(
        create_small_dataframe(spark, rows, make_schema(key=INTEGER, amount=MONEY)),
        [desc("amount"), "key"],
        {"so_far": "amount"},
    )
    keys, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])), strict=True)
    assert_rows_equal(
        ranking.rows,
        zip(range(1, 301), keys, amounts, accumulate(amounts), strict=True),
    )
    assert (ranking.row_count, ranking.totals) == (300, {"amount": sum(amounts)})


def test_tied_rows_get_consecutive_ranks(spark, many_partitions):
    ranking = rank_all(spark.range(20).select(lit(1).alias("same")), ["same"])
    assert_rows_equal(ranking.rows, [(rank, 1) for rank in range(1, 21)])


@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_percentiles_match_numpy(spark, many_partitions, size):
    rng = random.Random(size)
    rows = [
        (rng.choice([0.0, rng.gauss(0, 50)]), rng.randrange(1, 5)) for _ in range(size)
    ]
    df = create_small_dataframe(
        spark, [*rows, (None, 9)], make_schema(x=REAL, times=INTEGER)
    )
    values, weights = zip(*rows, strict=True)
    fractions = [0, 0.1, 0.25, 0.5, 0.99, 1]
    for weight_col, data in ((None, values), ("times", np.repeat(values, weights))):
        actual = [
            float(p.exact) for p in compute_percentiles(df, "x", fractions, weight_col)
        ]
        assert actual == pytest.approx(np.quantile(data, fractions))


def test_percentiles_have_no_floating_point_error(spark):
    df = spark.range(91)
    p70, p25 = compute_percentiles(df, "id", [0.7, 0.25])
    assert p70 == Percentile(63, Fraction(63), 63)
    assert p25 == Percentile(22, Fraction(45, 2), 23)
    predicates = [p.covers("id") for p in (p70, p25)]
    predicates += [p.reached_by("id") for p in (p70, p25)]
    assert df.agg(*map(count_if, predicates)).first() == (64, 23, 28, 68)


@pytest.mark.parametrize(
    "kind, crowd, extremes",
    [
        (
            INTEGER,
            [2**62 + 9 + n * n for n in range(60)],
            [-(2**63), 0, 2**62 + 2**55, 2**63 - 1],
        ),
        (
            MONEY_TOTAL,
            [Decimal(10**24) + Decimal(n) / 100 for n in range(60)],
            [Decimal("-0.01")],
        ),
        (
            REAL,
            [-1.01 - n * 2**-52 for n in range(60)],
            [-1.7e308, -1.02, -5e-324, -0.0, 1.7e308],
        ),
    ],
)
def test_percentiles_distinguish_values_that_differ_in_the_last_digit(
    spark, many_partitions, kind, crowd, extremes
):
    values = sorted([*crowd, *[crowd[20]] * 30, *extremes])
    df = create_small_dataframe(spark, zip([*values, None]), make_schema(x=kind))
    fractions = [Fraction(step, 7) for step in range(8)]
    positions = [fraction * (len(values) - 1) for fraction in fractions]
    actual = [(p.below, p.above) for p in compute_percentiles(df, "x", fractions)]
    assert actual == [
        (values[math.floor(pos)], values[math.ceil(pos)]) for pos in positions
    ]


def test_percentiles_skip_nan_and_rows_without_weight(spark):
    rows = [(math.nan, 5), (1.0, 0), (2.0, None), (3.0, 1), (5.0, 1)]
    df = create_small_dataframe(spark, rows, make_schema(x=REAL, times=INTEGER))
    assert [p.exact for p in compute_percentiles(df, "x", [0, 0.5, 1], "times")] == [
        3,
        4,
        5,
    ]


def test_percentiles_by_column_support_mixed_types(spark):
    df = spark.range(10**6, 10**6 + 901).selectExpr(
        "id",
        "if(id % 2 = 0, -id / 4, NULL) AS even",
        "cast(NULL AS decimal(9, 2)) AS none",
    )
    result = compute_percentiles_by_column(
        df, {"id": [0.25, 0.5], "even": [0.5], "none": [0.5]}
    )
    actual = {
        name: [p.exact for p in percentiles] for name, percentiles in result.items()
    }
    assert actual == {
        "id": [1_000_225, 1_000_450],
        "even": [-250_112.5],
        "none": [None],
    }


def test_skew_join_applies_between_aggregations_on_the_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), md5(F.bin("id")).alias("text")
    )
    counts_df = df.groupBy("key").count()
    result = (
        lookup_join(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("text"))
    )
    assert {row[0]: row[1] for row in result.collect()}[-1] == 20_000**2
    assert "skew=true" in get_physical_plan(result)


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_df = spark.range(3).selectExpr("int(id) AS key")
    bigint_df = spark.sql(
        "VALUES (1L, 'one'), (1099511627776L, 'huge') AS names(key, name)"
    )
    assert_rows_equal(
        lookup_join(int_df, bigint_df, ["key"]), [(0, None), (1, "one"), (2, None)]
    )


def reference_connected_components(edges):
    groups = {}
    for edge in edges:
        merged = set(edge).union(*[groups.get(node, ()) for node in edge])
        groups.update(dict.fromkeys(merged, merged))
    return [(node, min(group)) for node, group in groups.items() if node != min(group)]


def test_connected_components_of_chains_stars_and_random_edges(spark, monkeypatch):
    rng = random.Random(0)
    edges = [
        *pairwise(range(500)),
        *pairwise(rng.sample(range(1000, 1500), 500)),
        *[(2999, leaf) for leaf in range(2000, 2200)],
        *[(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)],
        *[(5000, 5000), (6000, 6001), (6001, 6000)],
    ]
    calls = []
    large_star = components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda df: calls.append(1) or large_star(df)
    )
    edges_df = create_small_dataframe(spark, edges, make_schema(a=INTEGER, b=INTEGER))
    assert_rows_equal(
        components.connected_components(edges_df), reference_connected_components(edges)
    )
    assert len(calls) <= 12
